"""Creating the booking namespace and its typed, empty tables."""

from __future__ import annotations

from aerobook.schema import BOOKING_TABLES


def create_tables(spark, database: str, location: str) -> list[str]:
    """Create ``database`` at ``location`` and the eight booking tables in it, empty and typed.

    Each table has a folder of its own below ``location``, which a load may replace by another. Existing
    tables are left as they are. Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = []
    for spec in BOOKING_TABLES:
        name = f"{database}.{spec.name}"
        if not spark.catalog.tableExists(name):
            spark.createDataFrame([], spec.struct).write.format("parquet").option("path", f"{location}/{spec.name}").saveAsTable(name)
        names.append(name)
    return names
