"""Consecutive id assignment without a single-task window.

A global ``row_number()`` moves every row into one task. Instead, rows are
range-partitioned on the ordering key and sorted within each range; inside
a range, ``monotonically_increasing_id`` counts rows consecutively from the
range's base. The ranged rows are checkpointed to the shared checkpoint
folder, so counting them and numbering them read the same materialised
rows. The per-range counts (one row per range, so as many as partitions)
give each range its offset. For a unique ordering key the
result is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerobook.session import shared_root

_ROW_BITS = 33  # low bits of monotonically_increasing_id: row position in a partition


def assign_ids(df: DataFrame, order_by: list[str], id_column: str, start: Column | int = 0,
               partitions: int | None = None) -> DataFrame:
    """Add ``id_column`` = start + 1, start + 2, ... in ``order_by`` order.

    ``order_by`` must identify rows uniquely. ``start`` may be a literal or
    a scalar column such as the largest existing id.
    """
    shared_root(df.sparkSession)
    ranged = (df.repartitionByRange(partitions, *order_by) if partitions
              else df.repartitionByRange(*order_by)).sortWithinPartitions(*order_by)
    mid = F.monotonically_increasing_id()
    located = ranged.select("*", mid.alias("_mid")).select(
        "*", F.shiftright("_mid", _ROW_BITS).alias("_range"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", _ROW_BITS), _ROW_BITS)).alias("_pos")).checkpoint()
    ranges = located.groupBy("_range").agg(F.count("*").alias("_rows"))
    offsets = ranges.select("_range", (F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")).alias("_before"))
    base = start if isinstance(start, Column) else F.lit(start)
    return (located.join(F.broadcast(offsets), "_range")
            .withColumn(id_column, (base + F.col("_before") + F.col("_pos") + 1).cast("bigint"))
            .drop("_mid", "_range", "_pos", "_before"))
