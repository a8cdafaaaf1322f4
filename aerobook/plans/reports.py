"""The booking reports: occupancy, cancellations and estimated-cost rankings.

"Profit" in these reports is the sum of ``raw_estimated_cost``, the estimated
cost of each flight; the name is kept because report readers know it.
Exactly repeated rows in any input count once. Each report first reduces its
fact table to one row per flight (shuffling on flight_id once) and only then
joins the small dimension tables, so the joins see one row per flight or per
voyage instead of one per ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.functions.expressions import (CALENDAR_SEASON_ORDER, REPORT_SEASON_ORDER,
                                            list_position, ratio_float4, season)
from aerobook.plans.common import aircraft_capacity, flights, tickets_per_flight, ticketed_flights
from aerobook.tables import Tables


def _counted_flights(t: Tables) -> DataFrame:
    """Flights that join an existing aircraft, its type and voyage, and sold a ticket.

    Returns (flight_id, voyage_id, departure_datetime, raw_estimated_cost,
    places_number, tickets_sold), one row per flight.
    """
    sold = tickets_per_flight(t).withColumnRenamed("tickets", "tickets_sold")
    per_flight = (flights(t, "voyage_id", "aircraft_id", "raw_estimated_cost", "departure_datetime")
                  .join(sold, "flight_id")
                  .join(aircraft_capacity(t).drop("aircraft_type_id"), "aircraft_id"))
    return per_flight.join(t.voyage.select("voyage_id"), "voyage_id", "left_semi")


def _occupancy(per_flight: DataFrame, keys: list[str]) -> DataFrame:
    return (per_flight.groupBy(*keys)
            .agg(F.sum("places_number").cast("bigint").alias("seats_offered"),
                 F.sum("tickets_sold").cast("bigint").alias("tickets_sold"))
            .withColumn("load_factor", ratio_float4("tickets_sold", "seats_offered")))


def voyage_occupancy(spark, source) -> DataFrame:
    """Seats offered, tickets sold and load factor per voyage, best filled first.

    Only flights that sold a ticket count (returned tickets included), with
    the seats of the aircraft actually flown, counted once per flight. The
    load factor is a ratio of sums and may exceed 1 when seats are oversold.
    """
    t = Tables.of(spark, source)
    per_voyage = _occupancy(_counted_flights(t), ["voyage_id"])
    return (per_voyage.join(t.rows("voyage", "voyage_id", "title"), "voyage_id")
            .select("voyage_id", "title", "seats_offered", "tickets_sold", "load_factor")
            .orderBy(F.desc_nulls_first("load_factor"), "voyage_id"))


def monthly_voyage_occupancy(spark, source) -> DataFrame:
    """The occupancy report per voyage and departure year and month."""
    t = Tables.of(spark, source)
    per_flight = (_counted_flights(t)
                  .withColumn("departure_year", F.year("departure_datetime"))
                  .withColumn("departure_month", F.month("departure_datetime")))
    return (_occupancy(per_flight, ["voyage_id", "departure_year", "departure_month"])
            .select("voyage_id", "departure_year", "departure_month",
                    "seats_offered", "tickets_sold", "load_factor"))


MONTHLY_VOYAGE_OCCUPANCY_SQL = """
SELECT q.voyage_id, q.y::INT AS departure_year, q.m::INT AS departure_month,
       SUM(q.places_number)::BIGINT AS seats_offered,
       SUM(q.sold)::BIGINT AS tickets_sold,
       (SUM(q.sold)::FLOAT / SUM(q.places_number)::FLOAT)::FLOAT AS load_factor
FROM (SELECT f.flight_id, f.voyage_id, year(f.departure_datetime) AS y, month(f.departure_datetime) AS m,
             typ.places_number, COUNT(DISTINCT tk.ticket_id) AS sold
      FROM (SELECT DISTINCT * FROM flight) f
      JOIN aircraft a ON a.aircraft_id = f.aircraft_id
      JOIN aircraft_type typ ON typ.aircraft_type_id = a.aircraft_type_id
      JOIN ticket tk ON tk.flight_id = f.flight_id
      JOIN voyage v ON v.voyage_id = f.voyage_id
      GROUP BY ALL) q
GROUP BY q.voyage_id, q.y, q.m
"""


def _reservations_per_flight(t: Tables) -> DataFrame:
    """(flight_id, voyage_id, cancelled, total) for flights that exist and whose voyage exists."""
    per_flight = (t.rows("reservation", "reservation_id", "flight_id", "is_cancelled", by="flight_id")
                  .groupBy("flight_id")
                  .agg(F.count_if("is_cancelled").alias("cancelled"), F.count("*").alias("total")))
    return (per_flight.join(flights(t, "voyage_id"), "flight_id")
            .join(t.voyage.select("voyage_id"), "voyage_id", "left_semi"))


def voyage_cancellation_rate(spark, source) -> DataFrame:
    """Cancelled and all reservations per voyage, for voyages with a cancellation.

    One pass over the reservations with conditional counts replaces two
    grouped scans; voyages without a cancellation are absent, not zero.
    """
    t = Tables.of(spark, source)
    return (_reservations_per_flight(t).groupBy("voyage_id")
            .agg(F.sum("cancelled").cast("bigint").alias("cancelled"),
                 F.sum("total").cast("bigint").alias("total"))
            .where(F.col("cancelled") > 0)
            .withColumn("cancelled_share", ratio_float4("cancelled", "total")))


def aircraft_type_profit(spark, source) -> DataFrame:
    """Summed estimated cost per aircraft type flown, largest first.

    Every flight counts, sold or not. Flights are summed per aircraft before
    the fleet tables are joined. Flights with an unknown aircraft, or an
    aircraft of an unknown type, form one group with a null type.
    """
    t = Tables.of(spark, source)
    per_aircraft = (flights(t, "aircraft_id", "raw_estimated_cost")
                    .groupBy("aircraft_id").agg(F.sum("raw_estimated_cost").alias("cost")))
    types = t.rows("aircraft_type", "aircraft_type_id", "model", "manufacturer")
    joined = (per_aircraft
              .join(t.rows("aircraft").select("aircraft_id", F.col("aircraft_type_id").alias("type_ref")),
                    "aircraft_id", "left")
              .join(types, F.col("type_ref") == types["aircraft_type_id"], "left"))
    return (joined.groupBy("aircraft_type_id", "model", "manufacturer")
            .agg(F.sum("cost").cast("bigint").alias("profit"))
            .orderBy(F.desc_nulls_first("profit"), F.asc_nulls_last("aircraft_type_id")))


def voyage_season_profit(spark, source, calendar_order: bool = False) -> DataFrame:
    """Summed estimated cost per voyage title and season, all years together.

    Voyages sharing a title merge. Rows sort by title, then by season in the
    report's order: winter, summer, autumn, then spring, because the
    report's season list misspells spring. ``calendar_order`` sorts seasons
    winter, spring, summer, autumn instead. One season expression replaces
    four filtered branches, so flights are read once.
    """
    t = Tables.of(spark, source)
    per_voyage = (flights(t, "voyage_id", "raw_estimated_cost", "departure_datetime")
                  .withColumn("season", season(F.month("departure_datetime")))
                  .where(F.col("season").isNotNull())
                  .groupBy("voyage_id", "season")
                  .agg(F.sum("raw_estimated_cost").alias("cost")))
    order = CALENDAR_SEASON_ORDER if calendar_order else REPORT_SEASON_ORDER
    return (per_voyage.join(t.rows("voyage", "voyage_id", "title"), "voyage_id")
            .groupBy("title", "season")
            .agg(F.sum("cost").cast("bigint").alias("season_profit"))
            .orderBy("title", list_position(order, F.col("season")).asc_nulls_last()))


def voyage_profit_ranking(spark, source) -> DataFrame:
    """Flights that sold a ticket and their summed estimated cost, per voyage.

    A semi-join to the ticketed flights counts each flight once however many
    tickets it sold; flights without tickets drop out.
    """
    t = Tables.of(spark, source)
    per_flight = (flights(t, "voyage_id", "aircraft_id", "raw_estimated_cost")
                  .join(ticketed_flights(t), "flight_id", "left_semi")
                  .join(aircraft_capacity(t).select("aircraft_id"), "aircraft_id", "left_semi"))
    per_voyage = (per_flight.groupBy("voyage_id")
                  .agg(F.count("*").alias("flight_count"),
                       F.sum("raw_estimated_cost").cast("bigint").alias("profit")))
    return (per_voyage.join(t.rows("voyage", "voyage_id", "title"), "voyage_id")
            .select("voyage_id", "title", "flight_count", "profit")
            .orderBy(F.desc_nulls_first("profit"), "voyage_id"))


def ticketed_flight_reservations(spark, source) -> DataFrame:
    """One row per reservation on a ticketed flight, with per-reservation counts.

    Counting per reservation gives every row the counts 1 and 1 and the
    ratio 1.0; the reservation id is not shown, so identical rows are kept.
    """
    t = Tables.of(spark, source)
    qualifying = (flights(t, "voyage_id", "aircraft_id")
                  .join(ticketed_flights(t), "flight_id", "left_semi")
                  .join(t.aircraft.select("aircraft_id"), "aircraft_id", "left_semi")
                  .join(t.rows("voyage", "voyage_id", "title"), "voyage_id"))
    res = t.rows("reservation", "reservation_id", "flight_id", by="flight_id")
    return (res.join(qualifying, "flight_id")
            .select("voyage_id", "title",
                    F.lit(1).cast("bigint").alias("reservations"),
                    F.lit(1).cast("bigint").alias("flags_counted"),
                    F.lit(1.0).cast("float").alias("ratio")))


TICKETED_FLIGHT_RESERVATIONS_SQL = """
SELECT v.voyage_id, v.title, COUNT(DISTINCT r.reservation_id)::BIGINT AS reservations,
       COUNT(DISTINCT r.reservation_id)::BIGINT AS flags_counted,
       (COUNT(DISTINCT r.reservation_id)::FLOAT / COUNT(DISTINCT r.reservation_id)::FLOAT)::FLOAT AS ratio
FROM reservation r
JOIN (SELECT DISTINCT * FROM flight) f ON f.flight_id = r.flight_id
JOIN voyage v ON v.voyage_id = f.voyage_id
WHERE f.aircraft_id IN (SELECT aircraft_id FROM aircraft)
  AND f.flight_id IN (SELECT flight_id FROM ticket)
GROUP BY v.voyage_id, v.title, r.reservation_id
"""


def overall_cancellation_rate(spark, source) -> DataFrame:
    """One row: cancelled and all distinct reservations, and the cancelled share.

    A table-wide share has no flight, so no flight column is shown. The
    share is null on an empty table.
    """
    t = Tables.of(spark, source)
    return (t.rows("reservation", "reservation_id", "is_cancelled")
            .agg(F.count_if("is_cancelled").alias("cancelled"), F.count("*").alias("total"))
            .withColumn("cancelled_share", ratio_float4("cancelled", "total", null_on_zero=True)))


OVERALL_CANCELLATION_RATE_SQL = """
SELECT COUNT(DISTINCT CASE WHEN is_cancelled THEN reservation_id END)::BIGINT AS cancelled,
       COUNT(DISTINCT reservation_id)::BIGINT AS total,
       (COUNT(DISTINCT CASE WHEN is_cancelled THEN reservation_id END)::FLOAT
        / NULLIF(COUNT(DISTINCT reservation_id), 0)::FLOAT)::FLOAT AS cancelled_share
FROM reservation
"""


def flight_cancellation_rate(spark, source) -> DataFrame:
    """Cancelled and all reservations per flight with a cancellation, with its voyage.

    Reservations of unknown flights, or of flights of unknown voyages, drop.
    """
    t = Tables.of(spark, source)
    return (_reservations_per_flight(t).where(F.col("cancelled") > 0)
            .select("voyage_id", "flight_id", "cancelled", "total",
                    ratio_float4("cancelled", "total").alias("cancelled_share")))


FLIGHT_CANCELLATION_RATE_SQL = """
WITH r AS (SELECT DISTINCT reservation_id, flight_id, is_cancelled FROM reservation),
f AS (SELECT DISTINCT flight_id, voyage_id FROM flight)
SELECT f.voyage_id, f.flight_id, COUNT(*) FILTER (WHERE r.is_cancelled)::BIGINT AS cancelled,
       COUNT(*)::BIGINT AS total,
       ((COUNT(*) FILTER (WHERE r.is_cancelled))::FLOAT / COUNT(*)::FLOAT)::FLOAT AS cancelled_share
FROM r JOIN f ON f.flight_id = r.flight_id JOIN voyage v ON v.voyage_id = f.voyage_id
GROUP BY f.voyage_id, f.flight_id
HAVING COUNT(*) FILTER (WHERE r.is_cancelled) > 0
"""


def global_cancelled_per_flight_load(spark, source) -> DataFrame:
    """Global cancelled count divided by each flight's reservation count.

    The table-wide number of cancelled reservations is divided by one
    flight's count; flights of a voyage with equal counts give one row. The
    global count is a scalar subquery, not a join.
    """
    t = Tables.of(spark, source)
    res = t.rows("reservation", "reservation_id", "flight_id", "is_cancelled", by="flight_id")
    cancelled = t.rows("reservation", "reservation_id", "is_cancelled") \
        .agg(F.count_if("is_cancelled")).scalar()
    per_flight = res.groupBy("flight_id").agg(F.count("*").alias("reserve"))
    return (per_flight.join(flights(t, "voyage_id"), "flight_id")
            .join(t.rows("voyage", "voyage_id", "title"), "voyage_id")
            .select("voyage_id", "title", "reserve").distinct()
            .select("voyage_id", "title", cancelled.alias("cancelled"), "reserve",
                    ratio_float4(cancelled, F.col("reserve")).alias("ratio")))


GLOBAL_CANCELLED_PER_FLIGHT_LOAD_SQL = """
WITH r AS (SELECT DISTINCT reservation_id, flight_id, is_cancelled FROM reservation),
c AS (SELECT COUNT(*) FILTER (WHERE is_cancelled) AS cancelled FROM (SELECT DISTINCT reservation_id, is_cancelled FROM reservation)),
pf AS (SELECT flight_id, COUNT(*) AS reserve FROM r GROUP BY flight_id)
SELECT DISTINCT v.voyage_id, v.title, c.cancelled::BIGINT AS cancelled, pf.reserve::BIGINT AS reserve,
       (c.cancelled::FLOAT / pf.reserve::FLOAT)::FLOAT AS ratio
FROM pf JOIN (SELECT DISTINCT flight_id, voyage_id FROM flight) f ON f.flight_id = pf.flight_id
JOIN voyage v ON v.voyage_id = f.voyage_id, c
"""


def voyage_cancellation_counts(spark, source) -> DataFrame:
    """Cancelled and all distinct reservations per voyage, zero cancellations included.

    The per-voyage counts that a pairing of voyages would combine, listed
    once per voyage instead of once per pair of voyages.
    """
    t = Tables.of(spark, source)
    return (_reservations_per_flight(t).groupBy("voyage_id")
            .agg(F.sum("cancelled").cast("bigint").alias("cancelled"),
                 F.sum("total").cast("bigint").alias("total")))


VOYAGE_CANCELLATION_COUNTS_SQL = """
SELECT f.voyage_id, COUNT(*) FILTER (WHERE r.is_cancelled)::BIGINT AS cancelled, COUNT(*)::BIGINT AS total
FROM (SELECT DISTINCT reservation_id, flight_id, is_cancelled FROM reservation) r
JOIN (SELECT DISTINCT flight_id, voyage_id FROM flight) f ON f.flight_id = r.flight_id
JOIN voyage v ON v.voyage_id = f.voyage_id
GROUP BY f.voyage_id
"""
