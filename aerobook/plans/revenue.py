"""Ticket money: sales per route and service class, and what each route earns after its costs.

Tickets meet their prices on ticket_id and are then summed per flight, so only one row per flight
(and seat, where the class matters) reaches the joins with flights, aircraft and routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.plans.common import flights
from aerobook.tables import Tables


def _priced_tickets(t: Tables, *columns: str) -> DataFrame:
    """Distinct tickets with their price; a missing or null price counts as 0."""
    prices = t.rows("ticket_price", by="ticket_id")
    return (t.rows("ticket", "ticket_id", "flight_id", "is_returned", *columns, by="ticket_id")
            .join(prices, "ticket_id", "left").withColumn("price", F.coalesce("price", F.lit(0)).cast("bigint")))


def service_class_revenue(spark, source) -> DataFrame:
    """Tickets, sales and the returned part of the sales per voyage and service class.

    The class is that of the lowest-id seat range, of the type flown, that holds the place. Tickets of
    unknown flights have no voyage, and places outside every range no class; both keep their rows, so
    the tickets add up to all tickets sold.
    """
    t = Tables.of(spark, source)
    per_seat = _priced_tickets(t, "place").groupBy("flight_id", "place").agg(
        F.count("*").alias("tickets"), F.sum("price").alias("sales"),
        F.sum(F.when(F.col("is_returned"), F.col("price")).otherwise(0)).alias("returned_sales"))
    # One row per aircraft type, holding the few seat ranges of that type.
    ranges = t.rows("aircraft_places").groupBy("aircraft_type_id").agg(F.sort_array(F.collect_list(F.struct(
        "aircraft_places_id", "range_start", "range_end", "service_class"))).alias("ranges"))
    fleet = t.rows("aircraft", "aircraft_id", "aircraft_type_id").join(ranges, "aircraft_type_id", "left")
    flown = flights(t, "voyage_id", "aircraft_id").join(fleet, "aircraft_id", "left").select("flight_id", "voyage_id", "ranges")
    holding = F.filter("ranges", lambda r: F.col("place").between(r["range_start"], r["range_end"]))
    totals = (per_seat.join(flown, "flight_id", "left")
              .groupBy("voyage_id", F.get(holding, F.lit(0))["service_class"].alias("service_class"))
              .agg(*[F.sum(c).alias(c) for c in ("tickets", "sales", "returned_sales")]))
    return (totals.join(t.rows("voyage", "voyage_id", "title"), "voyage_id", "left")
            .select("voyage_id", "title", "service_class", "tickets", "sales", "returned_sales"))


SERVICE_CLASS_REVENUE_SQL = """
WITH t AS (SELECT DISTINCT ticket_id, flight_id, place, is_returned FROM ticket),
p AS (SELECT DISTINCT ticket_id, price FROM ticket_price),
f AS (SELECT DISTINCT flight_id, voyage_id, aircraft_id FROM flight),
sold AS (
  SELECT t.ticket_id, f.voyage_id, COALESCE(p.price, 0) AS price, t.is_returned,
         (SELECT arg_min(ap.service_class, ap.aircraft_places_id) FROM aircraft a JOIN aircraft_places ap
            ON ap.aircraft_type_id = a.aircraft_type_id
          WHERE a.aircraft_id = f.aircraft_id AND t.place BETWEEN ap.range_start AND ap.range_end) AS service_class
  FROM t LEFT JOIN p ON p.ticket_id = t.ticket_id LEFT JOIN f ON f.flight_id = t.flight_id)
SELECT s.voyage_id, v.title, s.service_class, COUNT(DISTINCT s.ticket_id) AS tickets, SUM(s.price)::BIGINT AS sales,
       COALESCE(SUM(s.price) FILTER (s.is_returned), 0)::BIGINT AS returned_sales
FROM sold s LEFT JOIN (SELECT DISTINCT voyage_id, title FROM voyage) v ON v.voyage_id = s.voyage_id
GROUP BY ALL
"""


def voyage_net_result(spark, source) -> DataFrame:
    """Ticket money kept minus estimated flight cost per voyage, best first.

    Each flight's cost counts once, however many tickets it sold; returned tickets bring nothing.
    """
    t = Tables.of(spark, source)
    earned = (_priced_tickets(t).where(~F.col("is_returned")).groupBy("flight_id")
              .agg(F.sum("price").alias("revenue")))
    totals = (flights(t, "voyage_id", "raw_estimated_cost").join(earned, "flight_id", "left").groupBy("voyage_id")
              .agg(F.count("*").alias("flights"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
                   F.coalesce(F.sum("raw_estimated_cost"), F.lit(0)).alias("cost")))
    return (t.rows("voyage", "voyage_id", "title").join(totals, "voyage_id")
            .select("voyage_id", "title", "flights", "revenue", "cost", (F.col("revenue") - F.col("cost")).alias("net_result"))
            .orderBy(F.desc("net_result")))


VOYAGE_NET_RESULT_SQL = """
WITH paid AS (
  SELECT t.flight_id, SUM(p.price) AS revenue
  FROM (SELECT DISTINCT ticket_id, flight_id FROM ticket WHERE NOT is_returned) t
  JOIN (SELECT DISTINCT ticket_id, price FROM ticket_price) p USING (ticket_id) GROUP BY ALL)
SELECT v.voyage_id, v.title, COUNT(*) AS flights, COALESCE(SUM(paid.revenue), 0)::BIGINT AS revenue,
       SUM(f.raw_estimated_cost)::BIGINT AS cost,
       (COALESCE(SUM(paid.revenue), 0) - SUM(f.raw_estimated_cost))::BIGINT AS net_result
FROM (SELECT DISTINCT voyage_id, title FROM voyage) v
JOIN (SELECT DISTINCT flight_id, voyage_id, raw_estimated_cost FROM flight) f USING (voyage_id)
LEFT JOIN paid ON paid.flight_id = f.flight_id
GROUP BY ALL
"""
