"""Committed table snapshots.

A snapshot is a folder with a manifest that names, per table, the Parquet
folders holding its rows. A job writes changed tables (or only the rows it
appends) into a fresh folder and writes the manifest last; a snapshot
without a manifest is incomplete and never read. Unchanged tables are not
copied: the manifest points at the previous snapshot's folders. It also states
the highest id of tables that rows were numbered for, so the next job that adds
rows needn't look for it. A job that
changes single rows writes just these; they take the place of the rows with
the same id when the table is read, until ``compact`` writes it out whole.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from aerobook.schema import SPECS
from aerobook.session import file_status
from aerobook.tables import Tables

MANIFEST = "_manifest"
MANIFEST_COLUMNS = "table_name string, paths array<string>, top_id bigint"
CHANGED = "_changed.parquet"  # end of the name of a folder whose rows replace earlier ones


def table_paths(t: Tables, name: str) -> list[str]:
    """The Parquet folders that hold one table of a snapshot."""
    if t.paths.get(name):
        return list(t.paths[name])
    if t.root is None or name in t.paths:
        raise ValueError(f"table {name!r} of this snapshot has no stored location")
    return [t.path(name)]


class SnapshotWriter:
    """Writes the next snapshot of ``base`` into ``out`` and commits it."""

    def __init__(self, spark: SparkSession, base: Tables, out: str):
        self.spark, self.base, self.out = spark, base, out.rstrip("/")
        self.entries: dict[str, list[str]] = {}
        self.kept: dict[str, int] = {}  # how many folders of a table hold rows with the ids of the base

    def replace(self, name: str, df: DataFrame, folder: str | None = None, same_ids: bool = False) -> str:
        """Write a table anew; ``same_ids`` says that no id is new."""
        path = f"{self.out}/{folder or name}.parquet"
        df.select(*SPECS[name].column_names).write.mode("overwrite").parquet(path)
        self.entries[name] = [path]
        self.kept[name] = int(same_ids)
        return path

    def _keep(self, name: str) -> None:
        """Begin the next table with the folders of the current one."""
        if name not in self.entries:
            try:
                self.entries[name] = table_paths(self.base, name)
                self.kept[name] = len(self.entries[name])
            except ValueError:
                # The base rows live only in memory: store them once beside the new rows.
                self.replace(name, self.base[name], same_ids=True)

    def append(self, name: str, rows: DataFrame) -> str:
        """Add rows to a table: the new rows get their own folder."""
        self._keep(name)
        path = f"{self.out}/{name}_appended.parquet"
        rows.select(*SPECS[name].column_names).write.mode("overwrite").parquet(path)
        self.entries[name] = self.entries[name] + [path]
        return path

    def change(self, name: str, rows: DataFrame) -> str:
        """Give rows of a table new values: only these rows are written, whatever the table's size."""
        self._keep(name)
        path = f"{self.out}/{name}{CHANGED}"
        rows.select(*SPECS[name].column_names).write.mode("overwrite").parquet(path)
        self.entries[name] = self.entries[name] + [path]
        return path

    def write_side(self, name: str, df: DataFrame) -> str:
        """A side output of the job (statuses, rejects), outside the tables."""
        path = f"{self.out}/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        return path

    def _top_id(self, name: str, paths: list[str]) -> int | None:
        """The highest id of a changed table, from that of the base and the added rows; None if unknown."""
        top, kept = self.base.top_ids.get(name), self.kept[name]
        added = [path for path in paths[kept:] if not path.endswith(CHANGED)]
        if top is None or not kept or not added:
            return top if kept else None
        return max(top, Tables(self.spark, None, {name: read_table(self.spark, name, added)}).top_id(name))

    def commit(self) -> Tables:
        """Write the manifest, which makes the snapshot visible, and return it."""
        rows = [(name, paths, self._top_id(name, paths)) for name, paths in sorted(self.entries.items())]
        for name in SPECS:
            if name not in self.entries:
                try:
                    paths = table_paths(self.base, name)
                except ValueError:
                    continue
                if file_status(self.spark, paths[0]) is not None:  # not every folder holds every table
                    rows.append((name, paths, self.base.top_ids.get(name)))
        manifest = self.spark.createDataFrame(rows, MANIFEST_COLUMNS)
        manifest.coalesce(1).write.mode("overwrite").json(f"{self.out}/{MANIFEST}")
        return read_snapshot(self.spark, self.out)


def read_table(spark: SparkSession, name: str, paths: list[str]) -> DataFrame:
    """A table from its folders in the order of the manifest, with later changes in place of earlier rows."""
    spec, table = SPECS[name], None
    for changed, group in groupby(paths, key=lambda path: path.endswith(CHANGED)):
        for part in ([path] for path in group) if changed else [list(group)]:
            rows = spark.read.schema(spec.struct).parquet(*part)
            if changed:
                table = table.join(rows.select(spec.id_column).distinct(), spec.id_column, "left_anti")
            table = table.unionByName(rows) if table else rows
    return table


def read_snapshot(spark: SparkSession, folder: str) -> Tables:
    """Open a committed snapshot by its manifest."""
    folder = folder.rstrip("/")
    entries = spark.read.schema(MANIFEST_COLUMNS).json(f"{folder}/{MANIFEST}").collect()
    paths = {row.table_name: list(row.paths) for row in entries}
    return Tables(spark, None, {name: read_table(spark, name, p) for name, p in paths.items()}, paths=paths,
                  top_ids={row.table_name: row.top_id for row in entries if row.top_id is not None})


def compact(spark: SparkSession, snapshot: Tables, out: str) -> Tables:
    """The same snapshot with every table that has changed rows beside it written out whole."""
    w = SnapshotWriter(spark, snapshot, out)
    for name, paths in snapshot.paths.items():
        if any(path.endswith(CHANGED) for path in paths or []):
            w.replace(name, snapshot[name], same_ids=True)
    return w.commit()
