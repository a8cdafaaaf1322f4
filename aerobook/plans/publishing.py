"""Publishing the finished reports, and where the next schedule load resumes."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.plans import reports
from aerobook.session import file_status, move, new_run_dir
from aerobook.tables import Tables

# The five finished reports, published together from one snapshot.
FINISHED_REPORTS = {
    "voyage_occupancy": reports.voyage_occupancy,
    "voyage_cancellation_rate": reports.voyage_cancellation_rate,
    "aircraft_type_profit": reports.aircraft_type_profit,
    "voyage_season_profit": reports.voyage_season_profit,
    "voyage_profit_ranking": reports.voyage_profit_ranking,
}


def publish_reports(spark, source, output_dir: str | None = None) -> DataFrame:
    """Run the five finished reports on one snapshot and publish each to ``<out>/<report>``.

    All reports are written aside first. Only then each one takes its place, and the result it
    replaces moves to ``<out>/_replaced``; a stop before that leaves the old results as they were.
    Returns the rows written per report, counted from the published folders.
    """
    t = Tables.of(spark, source)
    out = output_dir or new_run_dir(spark, "publish_reports")
    run = uuid.uuid4().hex
    for name, report in FINISHED_REPORTS.items():
        report(spark, t).write.parquet(f"{out}/_staged/{run}/{name}")
    counts = []
    for name in FINISHED_REPORTS:
        if file_status(spark, f"{out}/{name}") is not None:
            move(spark, f"{out}/{name}", f"{out}/_replaced/{run}/{name}")
        move(spark, f"{out}/_staged/{run}/{name}", f"{out}/{name}")
        counts.append(spark.read.parquet(f"{out}/{name}").agg(F.count("*").alias("rows_written"))
                      .select(F.lit(name).alias("report_name"), "rows_written"))
    return reduce(DataFrame.unionByName, counts)


def resume_point(spark, source, as_of=None) -> DataFrame:
    """The latest departure in the flight table, or ``as_of`` minus 300 days when it is empty.

    ``as_of`` is a wall-clock timestamp (now in the session time zone by
    default). The maximum is a plain aggregate, combined map-side.
    """
    t = Tables.of(spark, source)
    now = F.localtimestamp() if as_of is None else F.lit(str(as_of)).cast("timestamp_ntz")
    fallback = now - F.expr("INTERVAL 300 DAYS")
    return t.flight.agg(F.coalesce(F.max("departure_datetime"), fallback).alias("resume_from"))


RESUME_POINT_SQL = """
SELECT MAX(departure_datetime) AS resume_from FROM flight
"""
