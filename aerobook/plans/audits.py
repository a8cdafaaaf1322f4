"""Data-quality audits of the booking tables: oversold seats, seats outside
any class, tickets that disagree with their reservation, paid reservations
without a ticket, seats promised twice at a time, fleet mismatches and routes beyond their aircraft's range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobook.operators import upkeep
from aerobook.operators.joins import bounded_broadcast
from aerobook.plans.common import aircraft_capacity, flights
from aerobook.tables import Tables


def double_sold_seats(spark, source) -> DataFrame:
    """Seats held by two or more distinct unreturned tickets on one flight.

    Grouping by (flight_id, place) runs inside the flight_id partitioning of
    the deduplicated tickets, so it adds no shuffle. A seat's list holds only
    the tickets sold for that one seat.
    """
    t = Tables.of(spark, source)
    tickets = (t.rows("ticket", "ticket_id", "flight_id", "place", "is_returned", by="flight_id")
               .where(~F.col("is_returned")))
    return (tickets.groupBy("flight_id", "place")
            .agg(F.count("*").alias("tickets"), F.array_sort(F.collect_list("ticket_id")).alias("ticket_ids"))
            .where(F.col("tickets") >= 2))


DOUBLE_SOLD_SEATS_SQL = """
SELECT flight_id, place, COUNT(DISTINCT ticket_id)::BIGINT AS tickets, list_sort(list(DISTINCT ticket_id)) AS ticket_ids
FROM ticket WHERE NOT is_returned GROUP BY flight_id, place HAVING COUNT(DISTINCT ticket_id) >= 2
"""


def unclassified_seat_tickets(spark, source) -> DataFrame:
    """Tickets whose place is outside the flown aircraft's capacity or in no seat class.

    Returned tickets are checked too. Tickets of unknown flights, aircraft or
    types are left out.
    """
    t = Tables.of(spark, source)
    ranges = bounded_broadcast(t.rows("aircraft_places").select(
        F.col("aircraft_type_id").alias("range_type_id"), "range_start", "range_end"))
    flight_caps = flights(t, "aircraft_id").join(aircraft_capacity(t), "aircraft_id")
    tickets = (t.rows("ticket", "ticket_id", "flight_id", "place", by="flight_id")
               .join(flight_caps, "flight_id"))
    outside = (F.col("place") < 1) | (F.col("place") > F.col("places_number"))
    in_class = (F.col("aircraft_type_id") == F.col("range_type_id")) & F.col("place").between(F.col("range_start"), F.col("range_end"))
    return (tickets.where(outside.isNotNull()).join(ranges, ~outside & in_class, "left_anti")
            .select("ticket_id", "flight_id", "place",
                    F.when(outside, F.lit("out_of_capacity")).otherwise(F.lit("no_class")).alias("issue")))


UNCLASSIFIED_SEAT_TICKETS_SQL = """
WITH t AS (SELECT DISTINCT t.ticket_id, t.flight_id, t.place, a.aircraft_type_id, typ.places_number
           FROM ticket t JOIN flight f USING (flight_id) JOIN aircraft a ON a.aircraft_id = f.aircraft_id
           JOIN aircraft_type typ ON typ.aircraft_type_id = a.aircraft_type_id)
SELECT ticket_id, flight_id, place,
       CASE WHEN place < 1 OR place > places_number THEN 'out_of_capacity' ELSE 'no_class' END AS issue
FROM t
WHERE place < 1 OR place > places_number
   OR NOT EXISTS (SELECT 1 FROM aircraft_places p WHERE p.aircraft_type_id = t.aircraft_type_id
                  AND t.place BETWEEN p.range_start AND p.range_end)
"""


def reservation_ticket_mismatch(spark, source) -> DataFrame:
    """Tickets that disagree with the reservation they name.

    The first issue that holds is reported: another flight, another or a
    missing customer, a cancelled reservation, an unpaid one.
    """
    t = Tables.of(spark, source)
    tickets = (t.rows("ticket", "ticket_id", "reservation_id", "flight_id", "customer_id")
               .where(F.col("reservation_id").isNotNull()))
    res = t.rows("reservation", "reservation_id", "flight_id", "customer_id", "is_cancelled", "state") \
        .select("reservation_id", F.col("flight_id").alias("r_flight"),
                F.col("customer_id").alias("r_customer"), "is_cancelled", "state")
    joined = tickets.join(res, "reservation_id")
    same_customer = F.col("customer_id").isNotNull() & F.col("r_customer").isNotNull() \
        & (F.col("customer_id") == F.col("r_customer"))
    issue = (F.when(F.col("flight_id") != F.col("r_flight"), F.lit("other_flight"))
             .when(~same_customer, F.lit("other_customer"))
             .when(F.col("is_cancelled"), F.lit("cancelled"))
             .when(F.col("state").isNull() | (F.col("state") != F.lit("redeemed")), F.lit("not_redeemed")))
    return joined.select("ticket_id", "reservation_id", issue.alias("issue")).where(F.col("issue").isNotNull())


RESERVATION_TICKET_MISMATCH_SQL = """
SELECT DISTINCT t.ticket_id, t.reservation_id,
  CASE WHEN t.flight_id <> r.flight_id THEN 'other_flight'
       WHEN t.customer_id IS NULL OR r.customer_id IS NULL OR t.customer_id <> r.customer_id THEN 'other_customer'
       WHEN r.is_cancelled THEN 'cancelled'
       WHEN r.state IS DISTINCT FROM 'redeemed' THEN 'not_redeemed' END AS issue
FROM ticket t JOIN reservation r ON r.reservation_id = t.reservation_id
WHERE t.flight_id <> r.flight_id OR t.customer_id IS NULL OR r.customer_id IS NULL
   OR t.customer_id <> r.customer_id OR r.is_cancelled OR r.state IS DISTINCT FROM 'redeemed'
"""


def unticketed_redemptions(spark, source) -> DataFrame:
    """Paid, uncancelled reservations that no ticket names, returned tickets included."""
    t = Tables.of(spark, source)
    named = t.ticket.select("reservation_id").where(F.col("reservation_id").isNotNull()).distinct()
    return (t.rows("reservation", "reservation_id", "customer_id", "flight_id", "is_cancelled", "state")
            .where((F.col("state") == "redeemed") & ~F.col("is_cancelled"))
            .join(named, "reservation_id", "left_anti")
            .select("reservation_id", "customer_id", "flight_id"))


UNTICKETED_REDEMPTIONS_SQL = """
SELECT DISTINCT reservation_id, customer_id, flight_id FROM reservation
WHERE state = 'redeemed' AND NOT is_cancelled
  AND reservation_id NOT IN (SELECT reservation_id FROM ticket WHERE reservation_id IS NOT NULL)
"""


def aircraft_type_mismatch_flights(spark, source) -> DataFrame:
    """Flights whose aircraft's type differs from the type planned for the voyage."""
    t = Tables.of(spark, source)
    fleet = t.rows("aircraft", "aircraft_id", "aircraft_type_id")
    planned = t.rows("voyage").select("voyage_id", F.col("aircraft_type_id").alias("voyage_type_id"))
    return (flights(t, "voyage_id", "aircraft_id")
            .join(fleet, "aircraft_id").join(planned, "voyage_id")
            .where(F.col("aircraft_type_id") != F.col("voyage_type_id"))
            .select("flight_id", "voyage_id", "aircraft_id", "voyage_type_id", "aircraft_type_id"))


AIRCRAFT_TYPE_MISMATCH_FLIGHTS_SQL = """
SELECT DISTINCT f.flight_id, f.voyage_id, f.aircraft_id, v.aircraft_type_id AS voyage_type_id, a.aircraft_type_id
FROM flight f JOIN aircraft a ON a.aircraft_id = f.aircraft_id JOIN voyage v ON v.voyage_id = f.voyage_id
WHERE a.aircraft_type_id <> v.aircraft_type_id
"""


def route_range_violations(spark, source) -> DataFrame:
    """Voyages longer than the range of the aircraft type planned for them."""
    t = Tables.of(spark, source)
    types = t.rows("aircraft_type").select("aircraft_type_id", F.col("max_flight_range").alias("type_range"))
    return (t.rows("voyage").select("voyage_id", "aircraft_type_id", F.col("max_flight_range").alias("route_range"))
            .distinct()
            .join(types, "aircraft_type_id")
            .where(F.col("route_range") > F.col("type_range"))
            .select("voyage_id", "aircraft_type_id", "route_range", "type_range"))


ROUTE_RANGE_VIOLATIONS_SQL = """
SELECT DISTINCT v.voyage_id, v.aircraft_type_id, v.max_flight_range AS route_range, typ.max_flight_range AS type_range
FROM voyage v JOIN aircraft_type typ USING (aircraft_type_id) WHERE v.max_flight_range > typ.max_flight_range
"""


def overlapping_seat_holds(spark, source) -> DataFrame:
    """Seats that two reservations held at the same time, and from when to when.

    A reservation holds its seat while it is open or paid and not cancelled. The holds of a seat, sorted
    by their start, fall into stretches without a gap; only holds of one stretch are paired, so a seat that
    many reservations held one after the other costs one row for each.
    """
    versions = upkeep.reservation_history(spark, source)
    held = (versions.where(~F.col("is_cancelled") & F.col("state").isin("not_redeemed", "redeemed") & F.col("place").isNotNull()
                           & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
            .select("flight_id", "place", "reservation_id", "valid_from", "valid_to"))
    in_order = Window.partitionBy("flight_id", "place").orderBy("valid_from", "reservation_id")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    goes_on = F.bool_or(F.col("valid_to").isNull()).over(earlier) | (F.max("valid_to").over(earlier) > F.col("valid_from"))
    held = (held.withColumn("_goes_on", F.coalesce(goes_on, F.lit(False)))
            .withColumn("stretch", F.count_if(~F.col("_goes_on")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    one, other = held.alias("one"), held.alias("other")
    both = (one.join(other, ["flight_id", "place", "stretch"])
            .where("one.reservation_id < other.reservation_id")
            .where("other.valid_to IS NULL OR one.valid_from < other.valid_to")
            .where("one.valid_to IS NULL OR other.valid_from < one.valid_to")
            .select("flight_id", "place", "one.reservation_id", F.col("other.reservation_id").alias("other_reservation_id"),
                    F.greatest("one.valid_from", "other.valid_from").alias("starts"),
                    F.least("one.valid_to", "other.valid_to").alias("ends")))
    return (both.groupBy("flight_id", "place", "reservation_id", "other_reservation_id")
            .agg(F.min("starts").alias("overlap_from"),
                 F.when(F.count("ends") == F.count("*"), F.max("ends")).alias("overlap_to")))


OVERLAPPING_SEAT_HOLDS_SQL = f"""
WITH h AS (SELECT *, coalesce(valid_to, 'infinity') AS until FROM ({upkeep.RESERVATION_HISTORY_SQL})
           WHERE NOT is_cancelled AND state IN ('not_redeemed', 'redeemed') AND place IS NOT NULL
             AND (valid_to IS NULL OR valid_to > valid_from))
SELECT a.flight_id, a.place, a.reservation_id, b.reservation_id AS other_reservation_id,
       min(greatest(a.valid_from, b.valid_from)) AS overlap_from,
       nullif(max(least(a.until, b.until)), 'infinity') AS overlap_to
FROM h a JOIN h b ON a.flight_id = b.flight_id AND a.place = b.place AND a.reservation_id < b.reservation_id
                 AND a.valid_from < b.until AND b.valid_from < a.until
GROUP BY ALL
"""
