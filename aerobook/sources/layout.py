"""Physical layouts of the fact tables for joins and filters.

Bucketing flight, reservation and ticket by flight_id into the same number
of buckets, sorted within each bucket, lets Spark join and aggregate them
on flight_id without a shuffle: the role join-key indexes play in a row
store. Partitioning flights by departure year and month, and reservations
by the cancellation flag, lets filters on those columns skip whole folders.
Every row is kept as it is, repeats included.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.session import new_run_dir, stored_bytes
from aerobook.sources.snapshots import table_paths
from aerobook.tables import Tables

FACT_TABLES = ("flight", "reservation", "ticket")
LOOKUP = "customer_id"  # looked up besides the key that the tables are laid out by
FILE_BYTES = 256 * 1024 ** 2


def files_for(tables: Tables, *names: str, least: int = 1) -> int:
    """How many files of FILE_BYTES the largest of these stored tables fills; ``least`` if none is stored."""
    sizes = [stored_bytes(tables.spark, table_paths(tables, name)) for name in names if tables.root or tables.paths.get(name)]
    return max(least, -(-max(sizes, default=0) // FILE_BYTES))


def write_bucketed(df: DataFrame, table: str, path: str, key: str | None = "flight_id", buckets: int = 8,
                   lookup: str | None = None) -> None:
    """Write ``df`` as catalog table ``table`` at ``path``, bucketed and sorted on ``key``.

    Rows of one bucket meet before the write, so there is one file per bucket. With
    ``key=None`` the table is written plain, undoing the layout. Row groups carry a bloom filter of
    ``lookup``, so a search for one of its values reads only the row groups that may hold it.
    """
    if key is not None:
        df = df.repartition(buckets, key)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if lookup in df.columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{lookup}", "true")
    if key is not None:
        writer = writer.bucketBy(buckets, key).sortBy(key)
    writer.saveAsTable(table)


def bucketed_tables(spark, database: str) -> Tables:
    """A snapshot whose fact tables are the bucketed catalog tables of ``database``."""
    return Tables(spark, None, {name: spark.table(f"{database}.{name}") for name in FACT_TABLES})


def bucket_fact_tables(spark, source, buckets: int | None = None, key: str | None = "flight_id",
                       output_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Rewrite flight, reservation and ticket bucketed by flight_id into ``buckets`` buckets.

    By default there are as many as the largest table needs for files of FILE_BYTES, 8 at least; all tables
    have the same number, so joins on flight_id need no shuffle.
    The tables are registered in ``database`` (a fresh one by default),
    stored under the output folder. Returns the rows written per table.
    """
    t = Tables.of(spark, source)
    out = output_dir or new_run_dir(spark, "bucket_fact_tables")
    db = database or f"aerobook_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{out}/warehouse'")
    buckets = buckets or files_for(t, *FACT_TABLES, least=8)
    for name in FACT_TABLES:
        write_bucketed(t[name], f"{db}.{name}", f"{out}/{name}", key, buckets, LOOKUP)
    return reduce(DataFrame.unionByName,
                  [spark.table(f"{db}.{name}").agg(F.count("*").alias("rows_written"))
                   .select(F.lit(name).alias("table_name"), "rows_written") for name in FACT_TABLES])


def partition_flights_by_month(spark, source, output_dir: str | None = None) -> DataFrame:
    """Rewrite flights partitioned by departure year and month, reservations by cancellation.

    If the flights fill several files of FILE_BYTES, so many tasks share the rows of each month.
    Returns the flight rows per (departure_year, departure_month) partition,
    counted from the written table.
    """
    t = Tables.of(spark, source)
    out = output_dir or new_run_dir(spark, "partition_flights_by_month")
    flights = (t.flight.withColumn("departure_year", F.year("departure_datetime"))
               .withColumn("departure_month", F.month("departure_datetime")))
    share = F.pmod(F.xxhash64("flight_id"), F.lit(files_for(t, "flight")))
    (flights.repartition("departure_year", "departure_month", share)
     .write.mode("overwrite").partitionBy("departure_year", "departure_month").parquet(f"{out}/flight"))
    t.reservation.write.mode("overwrite").partitionBy("is_cancelled").parquet(f"{out}/reservation")
    written = spark.read.schema(flights.schema).parquet(f"{out}/flight")
    return (written.groupBy("departure_year", "departure_month").agg(F.count("*").alias("flight_rows"))
            .select(F.col("departure_year").cast("int"), F.col("departure_month").cast("int"), "flight_rows"))


PARTITION_FLIGHTS_BY_MONTH_SQL = """
SELECT year(departure_datetime)::INT AS departure_year, month(departure_datetime)::INT AS departure_month,
       COUNT(*)::BIGINT AS flight_rows
FROM flight GROUP BY 1, 2
"""
