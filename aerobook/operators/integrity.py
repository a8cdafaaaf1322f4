"""Integrity rules of the booking schema, run as table-wide Spark jobs.

Parquet enforces no constraint, so required columns, unique ids, foreign
keys, enumerations and text lengths are checked as data. Row-level rules
are evaluated in one scan per table; key rules are grouped aggregations and
anti-joins against distinct parent ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerobook.operators.joins import bounded_broadcast
from aerobook.schema import BOOKING_TABLES, SPECS, TableSpec
from aerobook.session import new_run_dir, shared_root
from aerobook.tables import Tables, file_bytes, is_small, parts_needed, spread, union_all

VIOLATION_COLUMNS = ["table_name", "rule", "column_name", "row_id"]
# A table so many times the stored size of its parent has many rows for each parent row.
CHILDREN_EACH = 3


def _row_rules(spec: TableSpec) -> list[tuple[str, str, object]]:
    """(rule, column, failing condition) for the not_null, enum and length rules."""
    rules = [("not_null", c, F.col(c).isNull()) for c in spec.required]
    rules += [("enum", c, F.col(c).isNotNull() & ~F.col(c).isin(*values)) for c, values in spec.enums.items()]
    rules += [("length", c, F.char_length(F.col(c)) > n) for c, n in spec.max_length.items()]
    return rules


def _failed_rules(spec: TableSpec):
    """Array of (rule, column_name) structs that a row breaks; empty when none."""
    checks = [F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
              for rule, col, cond in _row_rules(spec)]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def row_rule_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """not_null, enum and length violations of one table, in one scan.

    Rows breaking no rule, nearly all of them, are dropped by a plain filter
    before the failed rules of the rest are listed.
    """
    broken = reduce(lambda a, b: a | b, [F.coalesce(cond, F.lit(False)) for _, _, cond in _row_rules(spec)])
    return (df.where(broken)
            .select(F.col(spec.id_column).alias("row_id"), F.explode(_failed_rules(spec)).alias("v"))
            .select(F.lit(spec.name).alias("table_name"), "v.rule", "v.column_name", "row_id"))


def primary_key_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Ids found on more than one row, exact repeats included.

    Nearly all ids differ, so with a large table, counting them before they are shuffled would only fill memory.
    """
    key = spec.id_column
    ids = df.select(key).where(F.col(key).isNotNull())
    if parts_needed(ids):
        ids = spread(ids, key)
    return (ids.groupBy(key).count().where(F.col("count") > 1)
            .select(F.lit(spec.name).alias("table_name"), F.lit("primary_key").alias("rule"),
                    F.lit(key).alias("column_name"), F.col(key).alias("row_id")))


def orphan_rows(child: DataFrame, column: str, parent_ids: DataFrame) -> DataFrame:
    """Child rows whose non-null ``column`` value is missing from ``parent_ids``.

    The ids of a small parent table are broadcast to the rows. For a large one,
    distinct child values are compared first, then the few orphan values select
    rows. If parents have many rows each, the values are combined map-side, so a
    hot value costs one row per task; else that would only fill memory.
    """
    known = parent_ids.toDF("_v")
    if is_small(known):
        return child.where(F.col(column).isNotNull()).join(F.broadcast(known), F.col(column) == F.col("_v"), "left_anti")
    values, size = child.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()), file_bytes(known)
    if file_bytes(child) < CHILDREN_EACH * size:
        values = spread(values, "_v")
    orphans = values.distinct().join(known, "_v", "left_anti")
    if size:
        shared_root(child.sparkSession)
        orphans = bounded_broadcast(orphans.checkpoint())
    return child.join(orphans, F.col(column) == F.col("_v"), "left_semi")


def foreign_key_violations(t: Tables, spec: TableSpec) -> list[DataFrame]:
    out = []
    for column, (parent, parent_key) in spec.foreign_keys.items():
        bad = orphan_rows(t[spec.name], column, t[parent].select(parent_key))
        out.append(bad.select(F.lit(spec.name).alias("table_name"), F.lit("foreign_key").alias("rule"),
                              F.lit(column).alias("column_name"), F.col(spec.id_column).alias("row_id")))
    return out


def validate_booking_tables(spark, source) -> DataFrame:
    """Every violation of the schema rules in the eight booking tables.

    One row per distinct (table_name, rule, column_name, row_id), row_id
    being the row's id. Clean tables give no rows.
    """
    t = Tables.of(spark, source)
    parts = []
    for spec in BOOKING_TABLES:
        df = t[spec.name]
        parts.append(row_rule_violations(df, spec))
        parts.append(primary_key_violations(df, spec))
        parts.extend(foreign_key_violations(t, spec))
    return reduce(DataFrame.unionByName, parts).distinct()


def _sql_for_validation() -> str:
    parts = []
    for spec in BOOKING_TABLES:
        n, key = spec.name, spec.id_column
        for c in spec.required:
            parts.append(f"SELECT '{n}', 'not_null', '{c}', {key} FROM {n} WHERE {c} IS NULL")
        for c, values in spec.enums.items():
            allowed = ", ".join(f"'{v}'" for v in values)
            parts.append(f"SELECT '{n}', 'enum', '{c}', {key} FROM {n} WHERE {c} NOT IN ({allowed})")
        for c, m in spec.max_length.items():
            parts.append(f"SELECT '{n}', 'length', '{c}', {key} FROM {n} WHERE length({c}) > {m}")
        parts.append(f"SELECT '{n}', 'primary_key', '{key}', {key} FROM {n} WHERE {key} IS NOT NULL "
                     f"GROUP BY {key} HAVING COUNT(*) > 1")
        for c, (parent, pkey) in spec.foreign_keys.items():
            parts.append(f"SELECT '{n}', 'foreign_key', '{c}', {key} FROM {n} WHERE {c} IS NOT NULL "
                         f"AND {c} NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


VALIDATE_BOOKING_TABLES_SQL = _sql_for_validation()


# Child tables and the columns that refer to each parent table.
REFERENCES = {
    "aircraft_type": [("aircraft", "aircraft_type_id"), ("aircraft_places", "aircraft_type_id"),
                      ("voyage", "aircraft_type_id")],
    "aircraft": [("flight", "aircraft_id")],
    "voyage": [("flight", "voyage_id")],
    "flight": [("reservation", "flight_id"), ("ticket", "flight_id")],
    "passenger": [("reservation", "customer_id"), ("ticket", "customer_id")],
    "reservation": [("ticket", "reservation_id")],
}


def delete_blocked_parents(spark, source) -> DataFrame:
    """For every parent row, whether deleting it would be refused.

    A parent is blocked while any referring column of any child holds its
    id; null references block nothing. Referenced and parent ids are made
    distinct and joined in one partitioning, in parts of bounded size.
    """
    t = Tables.of(spark, source)
    parts = []
    for parent, refs in REFERENCES.items():
        key = SPECS[parent].id_column
        values = union_all([t[child].select(F.col(col).alias("row_id")) for child, col in refs]).where("row_id IS NOT NULL")
        used = spread(values, "row_id").distinct().withColumn("is_blocked", F.lit(True))
        ids = spread(t[parent].select(F.col(key).alias("row_id")), "row_id").distinct()
        parts.append(ids.join(used, "row_id", "left")
                     .select(F.lit(parent).alias("table_name"), "row_id",
                             F.coalesce("is_blocked", F.lit(False)).alias("is_blocked")))
    return reduce(DataFrame.unionByName, parts)


def _sql_for_delete_blocked() -> str:
    parts = []
    for parent, refs in REFERENCES.items():
        key = SPECS[parent].id_column
        cond = " OR ".join(f"p.{key} IN (SELECT {col} FROM {child} WHERE {col} IS NOT NULL)" for child, col in refs)
        parts.append(f"SELECT DISTINCT '{parent}' AS table_name, p.{key} AS row_id, ({cond}) AS is_blocked FROM {parent} p")
    return "\nUNION ALL\n".join(parts)


DELETE_BLOCKED_PARENTS_SQL = _sql_for_delete_blocked()


def _mark_table(table: DataFrame, spec: TableSpec, parents: dict) -> DataFrame:
    """Distinct rows of one table with a ``reasons`` array, empty for a row that is kept.

    ``parents`` maps each parent table to its kept rows. Exact repeats
    collapse first, in the partitioning by id that finds shared ids too. The
    rows stay in it unless a foreign key has very many orphan values: the ids of
    a small parent table are brought to the rows. For a large one, the key is read
    as a single column first, and only the orphans found are brought to the rows.
    """
    key = spec.id_column
    same_id = F.count("*").over(Window.partitionBy(key))
    marked = spread(table, key).distinct().withColumn("_shared", F.col(key).isNotNull() & (same_id > 1))
    reasons = F.concat(
        F.transform(_failed_rules(spec), lambda v: F.concat_ws(":", v["rule"], v["column_name"])),
        F.when(F.col("_shared"), F.array(F.lit(f"primary_key:{key}"))).otherwise(F.array().cast("array<string>")))
    marked = marked.withColumn("reasons", reasons).drop("_shared")
    for column, (parent, pkey) in spec.foreign_keys.items():
        ids = parents[parent].select(F.col(pkey).alias("_v"))
        if is_small(ids):
            found, orphan = F.broadcast(ids.distinct()), F.col(column).isNotNull() & F.col("_v").isNull()
        else:
            values = spread(table.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull()), "_v").distinct()
            shared_root(table.sparkSession)
            found = bounded_broadcast(values.join(ids, "_v", "left_anti").checkpoint())
            orphan = F.col("_v").isNotNull()
        marked = (marked.join(found, F.col(column) == F.col("_v"), "left")
                  .withColumn("reasons", F.when(orphan, F.array_append("reasons", F.lit(f"foreign_key:{column}")))
                              .otherwise(F.col("reasons")))
                  .drop("_v"))
    return marked


def _split_table(rows: DataFrame, spec: TableSpec, parents: dict) -> tuple[DataFrame, DataFrame]:
    """(kept rows, rejected rows with a ``reasons`` array) of one table."""
    marked = _mark_table(rows, spec, parents)
    return marked.where(F.size("reasons") == 0).select(*spec.column_names), marked.where(F.size("reasons") > 0)


def split_valid_rows(t: Tables) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table, (kept rows, rejected rows with reasons); only orphans are looked up at once.

    A row is rejected for a broken not_null, enum or length rule, for an id
    shared with a different row, or for a non-null foreign key naming no
    kept parent row; tables are taken parents first, so rejections cascade.
    """
    kept: dict[str, DataFrame] = {}
    out = {}
    for spec in BOOKING_TABLES:
        good, bad = _split_table(t[spec.name], spec, kept)
        kept[spec.name] = good
        out[spec.name] = (good, bad)
    return out


def quarantine_invalid_rows(spark, source, output_dir: str | None = None) -> DataFrame:
    """Write a clean snapshot and the quarantined rows with their reasons.

    Each table is checked and written once, partitioned by ``row_status``:
    kept rows land in ``<out>/<table>/row_status=clean`` and rejected ones,
    with their ``reasons``, in ``<out>/<table>/row_status=rejected``. Tables
    are taken parents first, and each child is checked against its parents'
    kept rows as written, which keeps every plan short. Returns rows_kept
    and rows_rejected per table, counted from the written output.
    """
    t = Tables.of(spark, source)
    out = output_dir or new_run_dir(spark, "quarantine")
    kept: dict[str, DataFrame] = {}
    counts = []
    for spec in BOOKING_TABLES:
        path = f"{out}/{spec.name}"
        marked = _mark_table(t[spec.name], spec, kept).withColumn(
            "row_status", F.when(F.size("reasons") == 0, F.lit("clean")).otherwise(F.lit("rejected")))
        marked.write.mode("overwrite").partitionBy("row_status").parquet(path)
        written = spark.read.schema(marked.schema).parquet(path)
        kept[spec.name] = written.where(F.col("row_status") == "clean").select(*spec.column_names)
        counts.append(written.agg(F.count_if(F.col("row_status") == "clean").alias("rows_kept"),
                                  F.count_if(F.col("row_status") == "rejected").alias("rows_rejected"))
                      .select(F.lit(spec.name).alias("table_name"), "rows_kept", "rows_rejected"))
    return reduce(DataFrame.unionByName, counts)


def clean_tables(spark, folder: str) -> Tables:
    """The kept rows of a finished ``quarantine_invalid_rows`` run, as a snapshot."""
    frames = {}
    for spec in BOOKING_TABLES:
        stored = T.StructType([*spec.struct, T.StructField("row_status", T.StringType())])
        frames[spec.name] = (spark.read.schema(stored).parquet(f"{folder}/{spec.name}")
                             .where(F.col("row_status") == "clean").select(*spec.column_names))
    return Tables(spark, None, frames)
