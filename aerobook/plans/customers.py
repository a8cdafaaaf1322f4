"""Customer and sales reports: top holders, travel summaries, daily sales,
returns, booking lead times and approximate dashboard figures.

Aggregations keyed by customer run with map-side partial aggregation, so a
block-booking account holding a large share of the tickets adds rows to no
single task. Per-voyage figures are first reduced per flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerobook.functions.expressions import ratio_float4
from aerobook.plans.common import flights
from aerobook.tables import Tables


def top_customers_by_tickets(spark, source, k: int = 100) -> DataFrame:
    """The ``k`` customers holding the most unreturned tickets.

    Ties go to the lower customer_id. The limit is a top-k selection, so
    no task sorts the whole customer list.
    """
    t = Tables.of(spark, source)
    counts = (t.rows("ticket", "ticket_id", "customer_id", "is_returned")
              .where(~F.col("is_returned") & F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.count("*").alias("tickets")))
    top = counts.orderBy(F.desc("tickets"), F.asc("customer_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("tickets"), F.asc("customer_id")))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "tickets")


TOP_CUSTOMERS_BY_TICKETS_SQL = """
SELECT (row_number() OVER (ORDER BY tickets DESC, customer_id))::INT AS rank, customer_id, tickets
FROM (SELECT customer_id, COUNT(DISTINCT ticket_id)::BIGINT AS tickets FROM ticket
      WHERE NOT is_returned AND customer_id IS NOT NULL GROUP BY customer_id)
ORDER BY tickets DESC, customer_id LIMIT 100
"""


def customer_travel_summary(spark, source) -> DataFrame:
    """Tickets, returns, distinct flights and first and last departure per customer.

    A first aggregation per (flight, customer), inside the flight_id
    partitioning, makes the distinct flight count a plain count at the
    second level and spreads a large account across many tasks.
    """
    t = Tables.of(spark, source)
    tickets = (t.rows("ticket", "ticket_id", "customer_id", "flight_id", "is_returned", by="flight_id")
               .where(F.col("customer_id").isNotNull()))
    per_flight = (tickets.join(flights(t, "departure_datetime"), "flight_id", "left")
                  .groupBy("flight_id", "customer_id")
                  .agg(F.count("*").alias("n"), F.count_if("is_returned").alias("r"),
                       F.min("departure_datetime").alias("dep")))
    return (per_flight.groupBy("customer_id")
            .agg(F.sum("n").cast("bigint").alias("tickets"),
                 F.sum("r").cast("bigint").alias("returned"),
                 F.count("*").alias("flights"),
                 F.min("dep").alias("first_departure"),
                 F.max("dep").alias("last_departure")))


CUSTOMER_TRAVEL_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM ticket WHERE customer_id IS NOT NULL),
f AS (SELECT DISTINCT flight_id, departure_datetime FROM flight)
SELECT t.customer_id, COUNT(DISTINCT t.ticket_id)::BIGINT AS tickets,
       COUNT(DISTINCT CASE WHEN t.is_returned THEN t.ticket_id END)::BIGINT AS returned,
       COUNT(DISTINCT t.flight_id)::BIGINT AS flights,
       MIN(f.departure_datetime) AS first_departure, MAX(f.departure_datetime) AS last_departure
FROM t LEFT JOIN f ON f.flight_id = t.flight_id
GROUP BY t.customer_id
"""


def daily_ticket_sales(spark, source, days: int = 7) -> DataFrame:
    """Tickets bought per day and over the trailing ``days`` calendar days.

    Each day's count is sent to itself and the following days, then summed
    per receiving day: a distributed trailing sum that needs no
    single-partition window and treats days without sales as zero.
    """
    t = Tables.of(spark, source)
    daily = (t.rows("ticket", "ticket_id", "bought_at")
             .groupBy(F.col("bought_at").alias("sale_date")).agg(F.count("*").alias("tickets")))
    spread = (daily.select("sale_date", "tickets",
                           F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"))
              .select(F.date_add("sale_date", F.col("k")).alias("sale_date"), "tickets"))
    trailing = spread.groupBy("sale_date").agg(F.sum("tickets").cast("bigint").alias("tickets_7d"))
    return daily.join(trailing, "sale_date").select("sale_date", "tickets", "tickets_7d")


DAILY_TICKET_SALES_SQL = """
WITH d AS (SELECT bought_at AS sale_date, COUNT(DISTINCT ticket_id) AS tickets FROM ticket GROUP BY 1)
SELECT a.sale_date, a.tickets::BIGINT AS tickets,
       (SELECT SUM(b.tickets) FROM d b WHERE b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date)::BIGINT AS tickets_7d
FROM d a
"""


def return_rate_by_voyage(spark, source) -> DataFrame:
    """Distinct tickets, returned tickets and their share per voyage."""
    t = Tables.of(spark, source)
    per_flight = (t.rows("ticket", "ticket_id", "flight_id", "is_returned", by="flight_id")
                  .groupBy("flight_id")
                  .agg(F.count("*").alias("n"), F.count_if("is_returned").alias("r")))
    return (per_flight.join(flights(t, "voyage_id"), "flight_id")
            .join(t.voyage.select("voyage_id"), "voyage_id", "left_semi")
            .groupBy("voyage_id")
            .agg(F.sum("n").cast("bigint").alias("tickets"), F.sum("r").cast("bigint").alias("returned"))
            .withColumn("return_share", ratio_float4("returned", "tickets")))


RETURN_RATE_BY_VOYAGE_SQL = """
SELECT f.voyage_id, COUNT(DISTINCT t.ticket_id)::BIGINT AS tickets,
       COUNT(DISTINCT CASE WHEN t.is_returned THEN t.ticket_id END)::BIGINT AS returned,
       (COUNT(DISTINCT CASE WHEN t.is_returned THEN t.ticket_id END)::FLOAT
        / COUNT(DISTINCT t.ticket_id)::FLOAT)::FLOAT AS return_share
FROM ticket t JOIN flight f ON f.flight_id = t.flight_id JOIN voyage v ON v.voyage_id = f.voyage_id
GROUP BY f.voyage_id
"""


def _lead_days(t: Tables) -> DataFrame:
    """(voyage_id, lead_days) per distinct ticket of an existing flight."""
    tickets = t.rows("ticket", "ticket_id", "flight_id", "bought_at", by="flight_id")
    return (tickets.join(flights(t, "voyage_id", "departure_datetime"), "flight_id")
            .select("voyage_id",
                    F.datediff(F.to_date("departure_datetime"), F.col("bought_at")).alias("lead_days")))


def booking_lead_time(spark, source) -> DataFrame:
    """Average, minimum and maximum days between purchase and departure per voyage."""
    t = Tables.of(spark, source)
    return (_lead_days(t).groupBy("voyage_id")
            .agg(F.avg("lead_days").cast("double").alias("avg_lead_days"),
                 F.min("lead_days").cast("int").alias("min_lead_days"),
                 F.max("lead_days").cast("int").alias("max_lead_days")))


BOOKING_LEAD_TIME_SQL = """
WITH t AS (SELECT DISTINCT ticket_id, flight_id, bought_at FROM ticket),
f AS (SELECT DISTINCT flight_id, voyage_id, departure_datetime FROM flight),
l AS (SELECT f.voyage_id, (CAST(f.departure_datetime AS DATE) - t.bought_at) AS lead FROM t JOIN f USING (flight_id))
SELECT voyage_id, AVG(lead)::DOUBLE AS avg_lead_days, MIN(lead)::INT AS min_lead_days, MAX(lead)::INT AS max_lead_days
FROM l GROUP BY voyage_id
"""


def approx_distinct_passengers_per_voyage(spark, source, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ticket holders per voyage, for dashboards.

    One HyperLogLog sketch is built per flight, the flight sketches are
    unioned per voyage and only then estimated. Only sketches cross the
    network, and repeated rows cannot change a distinct count. Null
    customers are not counted, but their voyage still gets a row. With
    ``lg_config_k`` 14 the relative standard error is about 0.8%; small
    counts are exact in the sketch's list mode.
    """
    t = Tables.of(spark, source)
    per_flight = (t.ticket.groupBy("flight_id")
                  .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch")))
    return (per_flight.join(flights(t, "voyage_id"), "flight_id")
            .groupBy("voyage_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast("bigint").alias("passengers")))


APPROX_DISTINCT_PASSENGERS_EXACT_SQL = """
SELECT f.voyage_id, COUNT(DISTINCT t.customer_id)::BIGINT AS passengers
FROM ticket t JOIN (SELECT DISTINCT flight_id, voyage_id FROM flight) f ON f.flight_id = t.flight_id
GROUP BY f.voyage_id
"""


def approx_lead_time_quantiles(spark, source, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of lead days per voyage.

    ``percentile_approx`` merges bounded summaries map-side; its rank error
    is at most n / ``accuracy``, well inside one percent of n.
    """
    t = Tables.of(spark, source)
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    return (_lead_days(t).groupBy("voyage_id").agg(q.alias("q"))
            .select("voyage_id", F.col("q")[0].cast("int").alias("median_lead_days"),
                    F.col("q")[1].cast("int").alias("p90_lead_days")))


def inactive_passengers(spark, source) -> DataFrame:
    """Customers holding no ticket and no reservation, whatever their state."""
    t = Tables.of(spark, source)
    holders = (t.ticket.select("customer_id").distinct()
               .unionByName(t.reservation.select("customer_id").distinct())
               .where(F.col("customer_id").isNotNull()))
    return t.passenger.select("customer_id").distinct().join(holders, "customer_id", "left_anti")


INACTIVE_PASSENGERS_SQL = """
SELECT DISTINCT customer_id FROM passenger
WHERE customer_id NOT IN (SELECT customer_id FROM ticket WHERE customer_id IS NOT NULL)
  AND customer_id NOT IN (SELECT customer_id FROM reservation WHERE customer_id IS NOT NULL)
"""


def shared_passports(spark, source) -> DataFrame:
    """Passports recorded for two or more customers, with those customer ids ascending."""
    t = Tables.of(spark, source)
    return (t.passenger.select("passport_series", "passport_number", "customer_id").distinct()
            .groupBy("passport_series", "passport_number")
            .agg(F.count("*").alias("customers"), F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customers") >= 2))


SHARED_PASSPORTS_SQL = """
SELECT passport_series, passport_number, COUNT(DISTINCT customer_id)::BIGINT AS customers,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM passenger GROUP BY ALL HAVING COUNT(DISTINCT customer_id) >= 2
"""
