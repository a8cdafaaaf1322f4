"""Flight operations reports: seats by class, free seats, unsold flights and
passenger manifests.

Ticket rows are deduplicated inside the flight_id partitioning and joined to
flights on the same partitioning, so each report shuffles the ticket table
once. Seat ranges by class form a fixed, small table and are broadcast after
a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.operators.joins import HOT_KEY_ROWS, bounded_broadcast, join_splitting_hot_keys
from aerobook.plans.common import aircraft_capacity, flights
from aerobook.tables import Tables


def _unreturned(t: Tables, *columns: str) -> DataFrame:
    rows = t.rows("ticket", "ticket_id", "flight_id", "is_returned", *columns, by="flight_id")
    return rows.where(~F.col("is_returned")).drop("is_returned")


def _flight_types(t: Tables, *columns: str) -> DataFrame:
    """Distinct flights whose aircraft exists, with that aircraft's type id."""
    fleet = t.rows("aircraft", "aircraft_id", "aircraft_type_id")
    return flights(t, "aircraft_id", *columns).join(fleet, "aircraft_id")


def service_class_occupancy(spark, source) -> DataFrame:
    """Seats and unreturned tickets per flight and service class.

    Classes come from the seat ranges of the type of the aircraft flown. A
    place outside every range counts nowhere; a place in ranges of two
    classes counts in both. Classes without sales show zero.
    """
    t = Tables.of(spark, source)
    ranges = bounded_broadcast(t.rows("aircraft_places").select(
        F.col("aircraft_type_id").alias("range_type_id"), "service_class", "range_start", "range_end"))
    class_seats = (t.rows("aircraft_places").groupBy("aircraft_type_id", "service_class")
                   .agg(F.sum(F.col("range_end") - F.col("range_start") + 1).cast("bigint").alias("seats")))
    flight_types = _flight_types(t)
    per_place = (_unreturned(t, "place").groupBy("flight_id", "place")
                 .agg(F.count("*").alias("sold")))
    sold = (per_place.join(flight_types, "flight_id")
            .join(ranges, (F.col("aircraft_type_id") == F.col("range_type_id"))
                  & F.col("place").between(F.col("range_start"), F.col("range_end")))
            .select("flight_id", "service_class", "place", "sold").distinct()
            .groupBy("flight_id", "service_class").agg(F.sum("sold").alias("tickets_sold")))
    return (flight_types.join(bounded_broadcast(class_seats), "aircraft_type_id")
            .select("flight_id", "service_class", "seats")
            .join(sold, ["flight_id", "service_class"], "left")
            .select("flight_id", "service_class", "seats",
                    F.coalesce("tickets_sold", F.lit(0)).cast("bigint").alias("tickets_sold")))


SERVICE_CLASS_OCCUPANCY_SQL = """
WITH f AS (SELECT DISTINCT f.flight_id, a.aircraft_type_id FROM flight f JOIN aircraft a USING (aircraft_id)),
t AS (SELECT DISTINCT ticket_id, flight_id, place FROM ticket WHERE NOT is_returned),
seats AS (SELECT aircraft_type_id, service_class, SUM(range_end - range_start + 1) AS seats
          FROM aircraft_places GROUP BY ALL)
SELECT f.flight_id, s.service_class, s.seats::BIGINT AS seats,
       (SELECT COUNT(DISTINCT t.ticket_id) FROM t JOIN aircraft_places p
          ON p.aircraft_type_id = f.aircraft_type_id AND p.service_class = s.service_class
         AND t.place BETWEEN p.range_start AND p.range_end
        WHERE t.flight_id = f.flight_id)::BIGINT AS tickets_sold
FROM f JOIN seats s ON s.aircraft_type_id = f.aircraft_type_id
"""


def free_seats_per_flight(spark, source) -> DataFrame:
    """Capacity of the aircraft flown minus the seats held by unreturned tickets.

    A seat sold twice is held once; places outside 1..capacity hold nothing.
    """
    t = Tables.of(spark, source)
    capacity = flights(t, "aircraft_id").join(aircraft_capacity(t), "aircraft_id") \
        .select("flight_id", F.col("places_number").alias("capacity"))
    held = (_unreturned(t, "place").select("flight_id", "place").distinct()
            .join(capacity, "flight_id")
            .where(F.col("place").between(F.lit(1), F.col("capacity")))
            .groupBy("flight_id").agg(F.count("*").alias("occupied")))
    return (capacity.join(held, "flight_id", "left")
            .select("flight_id", "capacity",
                    F.coalesce("occupied", F.lit(0)).cast("bigint").alias("occupied"))
            .withColumn("free", (F.col("capacity") - F.col("occupied")).cast("bigint")))


FREE_SEATS_PER_FLIGHT_SQL = """
WITH f AS (SELECT DISTINCT f.flight_id, typ.places_number AS capacity FROM flight f
           JOIN aircraft a USING (aircraft_id) JOIN aircraft_type typ USING (aircraft_type_id)),
h AS (SELECT f.flight_id, COUNT(DISTINCT t.place) AS occupied FROM f JOIN ticket t
      ON t.flight_id = f.flight_id AND NOT t.is_returned AND t.place BETWEEN 1 AND f.capacity GROUP BY 1)
SELECT f.flight_id, f.capacity, COALESCE(h.occupied, 0)::BIGINT AS occupied,
       (f.capacity - COALESCE(h.occupied, 0))::BIGINT AS free
FROM f LEFT JOIN h USING (flight_id)
"""


def unsold_flights(spark, source) -> DataFrame:
    """Flights without any unreturned ticket: candidates for cancellation."""
    t = Tables.of(spark, source)
    sold = _unreturned(t).select("flight_id")
    return (flights(t, "voyage_id", "departure_datetime")
            .join(sold, "flight_id", "left_anti")
            .join(t.rows("voyage", "voyage_id", "title"), "voyage_id", "left")
            .select("flight_id", "voyage_id", "title", "departure_datetime"))


UNSOLD_FLIGHTS_SQL = """
SELECT DISTINCT f.flight_id, f.voyage_id, v.title, f.departure_datetime
FROM flight f LEFT JOIN voyage v USING (voyage_id)
WHERE f.flight_id NOT IN (SELECT flight_id FROM ticket WHERE NOT is_returned)
"""


def flight_manifest(spark, source, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Every unreturned ticket of an existing flight with holder, seat and class.

    The class is that of the lowest-id seat range of the flown type holding
    the place. Picking it groups within the flight_id partitioning, so no
    extra shuffle is needed. The join to passengers is on customer_id, where
    one block-booking account can hold a large share of tickets: customers
    with more than ``hot_rows`` tickets are joined against a broadcast of
    their own passenger rows, and the rest take the ordinary join.
    """
    t = Tables.of(spark, source)
    ranges = bounded_broadcast(t.rows("aircraft_places").select(
        "aircraft_places_id", "service_class", "range_start", "range_end",
        F.col("aircraft_type_id").alias("range_type_id")))
    fleet = t.rows("aircraft", "aircraft_id", "aircraft_type_id")
    flight_info = flights(t, "aircraft_id", "departure_datetime").join(fleet, "aircraft_id", "left")
    tickets = _unreturned(t, "customer_id", "place").join(flight_info, "flight_id")
    classed = (tickets.join(ranges, (F.col("aircraft_type_id") == F.col("range_type_id"))
                            & F.col("place").between(F.col("range_start"), F.col("range_end")), "left")
               .groupBy("flight_id", "ticket_id", "departure_datetime", "place", "customer_id")
               .agg(F.min_by("service_class", "aircraft_places_id").alias("service_class")))
    people = t.rows("passenger", "customer_id", "surname", "firstname")
    return (join_splitting_hot_keys(classed, people, "customer_id", "left", hot_rows, counted=t.ticket)
            .select("ticket_id", "flight_id", "departure_datetime", "place", "customer_id",
                    "surname", "firstname", "service_class"))


FLIGHT_MANIFEST_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticket WHERE NOT is_returned),
p AS (SELECT DISTINCT customer_id, surname, firstname FROM passenger),
f AS (SELECT DISTINCT flight_id, aircraft_id, departure_datetime FROM flight)
SELECT t.ticket_id, t.flight_id, f.departure_datetime, t.place, t.customer_id, p.surname, p.firstname,
       (SELECT arg_min(ap.service_class, ap.aircraft_places_id) FROM aircraft a JOIN aircraft_places ap
          ON ap.aircraft_type_id = a.aircraft_type_id
        WHERE a.aircraft_id = f.aircraft_id AND t.place BETWEEN ap.range_start AND ap.range_end) AS service_class
FROM t JOIN f ON f.flight_id = t.flight_id LEFT JOIN p ON p.customer_id = t.customer_id
"""


def expand_flight_seats(spark, source) -> DataFrame:
    """One row per seat number 1..capacity of the aircraft flown on each flight.

    Flights of an unknown aircraft or type, and types with fewer than one
    seat, give no rows (``sequence(1, 0)`` would otherwise count down).
    """
    t = Tables.of(spark, source)
    cap = flights(t, "aircraft_id").join(aircraft_capacity(t), "aircraft_id") \
        .where(F.col("places_number") >= 1)
    return cap.select("flight_id", F.explode(F.sequence(F.lit(1), F.col("places_number"))).alias("place"))


EXPAND_FLIGHT_SEATS_SQL = """
SELECT DISTINCT f.flight_id, s.place::INT AS place
FROM flight f JOIN aircraft a USING (aircraft_id) JOIN aircraft_type typ USING (aircraft_type_id),
     LATERAL (SELECT unnest(range(1, typ.places_number + 1)) AS place) s
"""


def aircraft_flying_distance(spark, source) -> DataFrame:
    """Distance flown per aircraft, summed from its flights, beside the recorded figure.

    Each distinct flight of an existing voyage adds the voyage's range. Every
    existing aircraft gets a row; one that never flew shows zero. The
    recorded ``total_flying_distance`` is shown for comparison.
    """
    t = Tables.of(spark, source)
    ranges = t.rows("voyage").select("voyage_id", F.col("max_flight_range").cast("bigint").alias("range"))
    flown = (flights(t, "voyage_id", "aircraft_id").join(ranges, "voyage_id")
             .groupBy("aircraft_id").agg(F.count("*").alias("flights"), F.sum("range").alias("distance_flown")))
    return (t.rows("aircraft").select("aircraft_id", F.col("total_flying_distance").alias("recorded_distance")).distinct()
            .join(flown, "aircraft_id", "left")
            .select("aircraft_id", F.coalesce("flights", F.lit(0)).cast("bigint").alias("flights"),
                    F.coalesce("distance_flown", F.lit(0)).cast("bigint").alias("distance_flown"),
                    "recorded_distance"))


AIRCRAFT_FLYING_DISTANCE_SQL = """
WITH f AS (SELECT DISTINCT flight_id, voyage_id, aircraft_id FROM flight)
SELECT a.aircraft_id, COUNT(v.voyage_id)::BIGINT AS flights,
       COALESCE(SUM(v.max_flight_range), 0)::BIGINT AS distance_flown, a.total_flying_distance AS recorded_distance
FROM aircraft a LEFT JOIN f ON f.aircraft_id = a.aircraft_id LEFT JOIN voyage v ON v.voyage_id = f.voyage_id
GROUP BY a.aircraft_id, a.total_flying_distance
"""
