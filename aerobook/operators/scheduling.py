"""Scheduling rules over the flight tables: which aircraft serves a voyage,
which candidate flights survive clashes, who finally holds a seat after
several booking attempts, and customers booked twice on one day.

An explicit ordering column (ids) replaces any reliance on read order.
Every rule is a grouped aggregation or a window partitioned by a small key,
so no step gathers a whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobook.plans.common import flights
from aerobook.schema import FLIGHT
from aerobook.tables import Tables


def assign_aircraft(spark, source) -> DataFrame:
    """For each voyage, the highest-id aircraft of the voyage's planned type.

    Voyages whose type has no aircraft, or is unknown, are absent; several
    voyages may share one aircraft.
    """
    t = Tables.of(spark, source)
    per_type = t.aircraft.groupBy("aircraft_type_id").agg(F.max("aircraft_id").alias("aircraft_id"))
    return (t.voyage.select("voyage_id", "aircraft_type_id").distinct()
            .join(per_type, "aircraft_type_id").select("voyage_id", "aircraft_id"))


ASSIGN_AIRCRAFT_SQL = """
SELECT DISTINCT v.voyage_id, m.aircraft_id
FROM voyage v JOIN (SELECT aircraft_type_id, MAX(aircraft_id) AS aircraft_id FROM aircraft GROUP BY 1) m
  USING (aircraft_type_id)
"""


def resolve_daily_schedule(spark, source) -> DataFrame:
    """Keep each voyage at most once a day, then each aircraft at most once a day.

    Candidates are the flight rows; the lowest flight_id wins each clash.
    Both steps are grouped ``min_by`` aggregations, which combine map-side.
    """
    t = Tables.of(spark, source)
    cols = FLIGHT.column_names
    cand = t.rows("flight").withColumn("day", F.to_date("departure_datetime"))
    row = F.struct(*cols)
    by_voyage = (cand.groupBy("day", "voyage_id").agg(F.min_by(row, F.col("flight_id")).alias("f"))
                 .select("day", "f.*"))
    by_aircraft = (by_voyage.groupBy("day", "aircraft_id").agg(F.min_by(F.struct(*cols), F.col("flight_id")).alias("f"))
                   .select("f.*"))
    return by_aircraft.select(*cols)


RESOLVE_DAILY_SCHEDULE_SQL = """
WITH c AS (SELECT DISTINCT *, CAST(departure_datetime AS DATE) AS day FROM flight),
s1 AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY day, voyage_id ORDER BY flight_id) = 1),
s2 AS (SELECT * FROM s1 QUALIFY row_number() OVER (PARTITION BY day, aircraft_id ORDER BY flight_id) = 1)
SELECT flight_id, voyage_id, aircraft_id, raw_estimated_cost, departure_datetime FROM s2
"""


def first_redeemed_attempt(spark, source, attempts_per_seat: int = 4) -> DataFrame:
    """Who finally holds each seat that saw booking attempts.

    An attempt is a reservation with an insert change carrying a seat (the
    earliest such insert names the seat, on the reservation's flight). Per
    seat, only the first ``attempts_per_seat`` attempts by reservation_id
    count. The first paid, uncancelled one gives the holder and reservation;
    otherwise the last counted attempt's customer holds it without one.
    """
    t = Tables.of(spark, source)
    seats = (t.reservation_change.where((F.col("op") == "insert") & F.col("place").isNotNull())
             .groupBy("reservation_id")
             .agg(F.min_by("place", "change_id").alias("place")))
    res = t.rows("reservation", "reservation_id", "customer_id", "flight_id", "is_cancelled", "state")
    attempts = res.join(seats, "reservation_id")
    order = Window.partitionBy("flight_id", "place").orderBy("reservation_id")
    counted = attempts.withColumn("n", F.row_number().over(order)).where(F.col("n") <= attempts_per_seat)
    paid = (F.col("state") == "redeemed") & ~F.col("is_cancelled")
    per_seat = counted.groupBy("flight_id", "place").agg(
        F.min(F.when(paid, F.struct("reservation_id", "customer_id"))).alias("winner"),
        F.max_by("customer_id", "reservation_id").alias("last_customer"))
    return per_seat.select(
        "flight_id", "place",
        F.when(F.col("winner").isNotNull(), F.col("winner.customer_id"))
         .otherwise(F.col("last_customer")).alias("customer_id"),
        F.col("winner.reservation_id").alias("reservation_id"))


FIRST_REDEEMED_ATTEMPT_SQL = """
WITH s AS (SELECT reservation_id, arg_min(place, change_id) AS place FROM reservation_change
           WHERE op = 'insert' AND place IS NOT NULL GROUP BY 1),
a AS (SELECT DISTINCT r.reservation_id, r.customer_id, r.flight_id, r.is_cancelled, r.state, s.place
      FROM reservation r JOIN s USING (reservation_id)),
c AS (SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY flight_id, place ORDER BY reservation_id) <= 4)
SELECT flight_id, place,
       CASE WHEN COUNT(*) FILTER (WHERE state = 'redeemed' AND NOT is_cancelled) > 0
            THEN arg_min(customer_id, reservation_id) FILTER (WHERE state = 'redeemed' AND NOT is_cancelled)
            ELSE arg_max(customer_id, reservation_id) END AS customer_id,
       MIN(reservation_id) FILTER (WHERE state = 'redeemed' AND NOT is_cancelled) AS reservation_id
FROM c GROUP BY flight_id, place
"""


def same_day_booking_conflicts(spark, source) -> DataFrame:
    """Customers holding more than one reservation for flights departing the same day.

    Cancelled and unpaid reservations count. Counting combines map-side, so
    a customer with many reservations is spread over many tasks.
    """
    t = Tables.of(spark, source)
    res = (t.rows("reservation", "reservation_id", "customer_id", "flight_id", by="flight_id")
           .where(F.col("customer_id").isNotNull()))
    days = flights(t, "departure_datetime").select("flight_id", F.to_date("departure_datetime").alias("day"))
    return (res.join(days, "flight_id")
            .groupBy("day", "customer_id").agg(F.count("*").alias("reservations"))
            .where(F.col("reservations") > 1))


SAME_DAY_BOOKING_CONFLICTS_SQL = """
SELECT CAST(f.departure_datetime AS DATE) AS day, r.customer_id, COUNT(DISTINCT r.reservation_id)::BIGINT AS reservations
FROM reservation r JOIN flight f USING (flight_id)
WHERE r.customer_id IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(DISTINCT r.reservation_id) > 1
"""


def plan_next_quarter(spark, source) -> DataFrame:
    """Next quarter's flights, repeated from last year's on the same weekday and time (364 days on).

    The quarter is the one after that of the latest departure. A voyage flies once a day at most, and
    so does an aircraft; aircraft come from the voyage's planned type. Earlier departures go first,
    then smaller flight ids. Since no aircraft gets free again on a day, the n-th voyage of a type on
    a day takes the n-th aircraft of that type, and flights beyond the fleet are left out.
    """
    t = Tables.of(spark, source)
    begin = F.add_months(F.trunc(t.flight.agg(F.max("departure_datetime")).scalar(), "quarter"), 3)
    year = F.expr("INTERVAL 364 DAYS")
    old = F.col("departure_datetime")
    repeated = (flights(t, "voyage_id", "raw_estimated_cost", "departure_datetime")
                .where((old >= begin.cast("timestamp_ntz") - year) & (old < F.add_months(begin, 3).cast("timestamp_ntz") - year))
                .withColumn("departure_datetime", old + year).withColumn("day", F.to_date("departure_datetime"))
                .join(t.rows("voyage", "voyage_id", "aircraft_type_id"), "voyage_id"))
    turn = ["departure_datetime", "flight_id"]
    daily = (repeated.withColumn("_nth", F.row_number().over(Window.partitionBy("voyage_id", "day").orderBy(*turn)))
             .where("_nth = 1")
             .withColumn("_nth", F.row_number().over(Window.partitionBy("aircraft_type_id", "day").orderBy(*turn))))
    fleet = t.rows("aircraft", "aircraft_id", "aircraft_type_id").withColumn(
        "_nth", F.row_number().over(Window.partitionBy("aircraft_type_id").orderBy("aircraft_id")))
    return daily.join(fleet, ["aircraft_type_id", "_nth"]).select(
        F.col("flight_id").alias("source_flight_id"), "voyage_id", "aircraft_id", "raw_estimated_cost", "departure_datetime")
