"""Frames shared by several reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.tables import Tables


def aircraft_capacity(t: Tables) -> DataFrame:
    """(aircraft_id, aircraft_type_id, places_number) for aircraft whose type exists."""
    types = t.rows("aircraft_type", "aircraft_type_id", "places_number")
    return t.rows("aircraft", "aircraft_id", "aircraft_type_id").join(types, "aircraft_type_id")


def flights(t: Tables, *columns: str) -> DataFrame:
    """Distinct flight rows, hash-partitioned on flight_id."""
    return t.rows("flight", "flight_id", *columns, by="flight_id")


def tickets_per_flight(t: Tables, unreturned_only: bool = False) -> DataFrame:
    """(flight_id, tickets): distinct ticket ids per flight.

    The deduplication and the count share the flight_id partitioning, so the
    ticket table is shuffled once (not at all when bucketed by flight_id).
    """
    rows = t.rows("ticket", "ticket_id", "flight_id", "is_returned", by="flight_id")
    if unreturned_only:
        rows = rows.where(~F.col("is_returned"))
    return rows.groupBy("flight_id").agg(F.count("*").alias("tickets"))


def ticketed_flights(t: Tables) -> DataFrame:
    """Distinct flight_id values that appear on at least one ticket.

    The distinct runs map-side first, so only one row per flight and input
    partition is shuffled.
    """
    return t.ticket.select("flight_id").distinct()
