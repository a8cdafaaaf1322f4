"""A snapshot of the booking tables as DataFrames."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerobook.schema import SPECS
from aerobook.session import stored_bytes

# Stored bytes that one task may group or join: about a million tickets.
TASK_BYTES = 16 * 1024 ** 2


def file_bytes(rows: DataFrame) -> int:
    """Size of the stored files behind ``rows``; 0 if they don't come from files."""
    return stored_bytes(rows.sparkSession, [unquote(f) for f in rows.inputFiles()])


def is_small(rows: DataFrame) -> bool:
    """Whether ``rows`` come from files that a single task may group or join, so that a column of them can be broadcast."""
    return 0 < file_bytes(rows) <= TASK_BYTES


def parts_needed(rows: DataFrame) -> int:
    """Number of parts of bounded size for a large table; 0 if a part for each core is small enough."""
    spark = rows.sparkSession
    parts = -(-file_bytes(rows) // TASK_BYTES)
    return 0 if parts <= spark.sparkContext.defaultParallelism else max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread(rows: DataFrame, by: str) -> DataFrame:
    """Rows hash-partitioned on a column, those of large tables into parts of bounded size.

    Adaptive execution merges partitions by their size in the shuffle; in the hash tables and sorts of a task,
    the same rows take many times that. It leaves a given number of partitions as it is, so that number grows
    with the stored files behind ``rows``.
    """
    parts = parts_needed(rows)
    return rows.repartition(parts, by) if parts else rows.repartition(by)


class Tables:
    """One snapshot of the booking tables and feeds.

    Frames are read lazily from ``<root>/<table>.parquet`` with the declared
    schema, or supplied directly. ``replace`` returns a new snapshot that
    shares every frame except the replaced ones, so a job can hand its next
    snapshot to the following job without rereading anything.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict | None = None,
                 paths: dict | None = None, top_ids: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})
        self.paths = dict(paths or {})
        self.top_ids = dict(top_ids or {})

    @classmethod
    def of(cls, spark: SparkSession, source: "Tables | str") -> "Tables":
        """Accept a snapshot or the folder holding one."""
        return source if isinstance(source, Tables) else cls(spark, source)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} is not part of this snapshot")
            reader = self.spark.read
            if name in SPECS:
                reader = reader.schema(SPECS[name].struct)
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SPECS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        paths = dict(self.paths)
        paths.update({k: None for k in frames})  # replaced frames have no stored location
        return Tables(self.spark, self.root, merged, paths, {k: v for k, v in self.top_ids.items() if k not in frames})

    def top_id(self, name: str) -> int:
        """The highest id of a table (0 if empty), read from its rows only if the snapshot doesn't state it."""
        if name not in self.top_ids:
            self.top_ids[name] = self[name].agg(F.max(SPECS[name].id_column)).first()[0] or 0
        return self.top_ids[name]

    def rows(self, name: str, *columns: str, by: str | None = None) -> DataFrame:
        """Distinct rows of a table, projected on ``columns`` (all when empty).

        Exactly repeated rows count once. The projection must keep the id
        column, so projecting cannot merge different rows. With ``by``, the
        rows are hash-partitioned on that column first: the deduplication and
        any later join or aggregation on the same column then share one
        shuffle (none at all on a table bucketed by it).
        """
        spec = SPECS[name]
        cols = list(columns) or spec.column_names
        if spec.id_column not in cols:
            raise ValueError(f"projection of {name} must keep {spec.id_column}")
        df = self[name].select(*cols)
        if by is not None:
            df = spread(df, by)
        return df.distinct()

    def register_views(self, names=None, prefix: str = "") -> None:
        """Register tables as temporary views for ``spark.sql``."""
        for name in names or SPECS:
            self[name].createOrReplaceTempView(prefix + name)


def union_all(frames) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, frames)
