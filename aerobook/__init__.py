"""Airline booking analytics on Spark.

Fleet, route, flight, reservation and ticket tables are loaded as DataFrames;
reports, integrity checks, bulk booking operations and change-feed jobs are
pure functions from one table snapshot to result DataFrames or a next
snapshot. All heavy work runs as Spark joins, aggregations, windows and
Structured Streaming queries.
"""

from aerobook.tables import Tables

__all__ = ["Tables"]
