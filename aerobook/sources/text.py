"""Loading headerless delimited text into typed tables.

Two formats are read. Text mode: one row per line, fields split on commas
with no quoting, ``\\N`` for null, a backslash before a comma or backslash of
the text, an empty field kept as empty text and the word NULL kept as text.
Quoted CSV: fields may be double-quoted to hold commas, quotes and line
breaks; an empty field is null, but an empty quoted one is empty text.
Schemas are always given, never inferred (inference would turn a phone such as +7900 into a number). Lines that do not fit the
schema are either refused (all or nothing) or quarantined with their file
and line number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerobook.operators.ids import assign_ids
from aerobook.schema import SPECS, TableSpec
from aerobook.sources.catalog import create_tables
from aerobook.sources.snapshots import SnapshotWriter
from aerobook.tables import Tables, union_all

TEXT_NULL = r"\N"
TEXT_FIELD = r"(?s),((?:[^\\,]++|\\.?)*+)"  # a comma and the field behind it
CSV_FIELD = r',("(?:[^"]++|"")*+"|[^",]*+)'  # the same in quoted CSV


def text_value(raw: Column) -> Column:
    """A field of text mode; pairs of backslashes are set apart first, so no escape starts inside one."""
    plain = F.split(raw, r"\\\\")
    for escaped, character in ((r"\n", "\n"), (r"\r", "\r"), (r"\t", "\t"), (r"\,", ",")):
        plain = F.transform(plain, lambda x: F.replace(x, F.lit(escaped), F.lit(character)))
    return F.when(~raw.contains("\\"), raw).when(raw != F.lit(TEXT_NULL), F.array_join(plain, "\\"))


def csv_value(raw: Column) -> Column:
    """A field of quoted CSV; an unquoted empty one is null."""
    quoted = F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    return F.when(raw.startswith('"'), quoted).when(raw != "", raw)


def _raw_lines(spark, path: str, **options) -> DataFrame:
    """Lines of text files with their split of the file and a number that is consecutive inside a split."""
    return (spark.read.options(**options).text(path)
            .select("value", F.col("_metadata.file_path").alias("file_path"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.monotonically_increasing_id().alias("_mid")))


def _lines_by_split(spark, path: str, **options) -> DataFrame:
    """Lines of text files with their split of the file and their 0-based position in it."""
    return (_raw_lines(spark, path, **options)
            .withColumn("_pos", F.col("_mid") - F.min("_mid").over(Window.partitionBy("file_path", "block_start"))).drop("_mid"))


def _with_line_numbers(some: DataFrame, lines: DataFrame) -> DataFrame:
    """Add the 1-based line number in the file to a few of the ``lines`` that ``_raw_lines`` read.

    Only these few are joined with the counts of the splits; no other line is shuffled. The files are read
    again for the counts, in the same splits as long as the session's parallelism stays the same.
    """
    splits = lines.groupBy("file_path", "block_start").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy("file_path").orderBy("block_start")) - F.col("_n")
    shifts = splits.select("file_path", "block_start", (before - F.col("_first") + 1).alias("_shift"))
    return some.join(shifts, ["file_path", "block_start"]).withColumn("line_number", F.col("_mid") + F.col("_shift"))


def read_lines(spark, path: str) -> DataFrame:
    """Lines of text files with their file and 1-based line number.

    Splits of one file are numbered in file order: the line counts of earlier
    splits of the same file are added to the position within a split. No
    step gathers a file in one task.
    """
    placed = _lines_by_split(spark, path)
    sizes = placed.groupBy("file_path", "block_start").agg(F.count("*").alias("_n"))
    earlier = sizes.select("file_path", "block_start",
                           (F.sum("_n").over(Window.partitionBy("file_path").orderBy("block_start"))
                            - F.col("_n")).alias("_before"))
    return (placed.join(earlier, ["file_path", "block_start"])
            .select("value", "file_path", (F.col("_before") + F.col("_pos") + 1).alias("line_number")))


def read_quoted_records(spark, path: str) -> DataFrame:
    """Records of quoted CSV files, line breaks inside quotes kept, with their file and first line number.

    A line begins a record if the quotes before it in the file are even in number. Each split counts its
    quotes and notes its last beginning for either case; the counts of earlier splits tell which case holds.
    So a large file is read by many tasks, and only lines of broken records are brought together.
    """
    in_split = Window.partitionBy("file_path", "block_start").orderBy("_pos")
    in_file = Window.partitionBy("file_path").orderBy("block_start")
    lines = (_lines_by_split(spark, path, lineSep="\n")
             .withColumn("_quotes", F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
             .withColumn("_open", (F.sum("_quotes").over(in_split) - F.col("_quotes")) % 2))
    last_start = lambda case: F.max(F.when(F.col("_open") == case, F.col("_pos"))).alias(f"_last_{case}")
    splits = (lines.groupBy("file_path", "block_start")
              .agg(F.count("*").alias("_n"), F.sum("_quotes").alias("_q"), last_start(0), last_start(1))
              .withColumns({"_before": F.sum("_n").over(in_file) - F.col("_n"),
                            "_case": (F.sum("_q").over(in_file) - F.col("_q")) % 2})
              .withColumn("_last", F.col("_before") + F.when(F.col("_case") == 0, F.col("_last_0")).otherwise(F.col("_last_1")))
              .select("file_path", "block_start", "_before", "_case",
                      F.max("_last").over(in_file.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried")))
    begins = F.col("_open") == F.col("_case")
    lines = (lines.join(splits, ["file_path", "block_start"]).withColumn("_line", F.col("_before") + F.col("_pos"))
             .withColumn("_whole", begins & (F.col("_quotes") % 2 == 0))
             .withColumn("_first", F.coalesce(F.max(F.when(begins, F.col("_line"))).over(in_split), "_carried")))
    broken = (lines.where(~F.col("_whole")).groupBy("file_path", "_first")
              .agg(F.array_sort(F.collect_list(F.struct("_line", "value"))).alias("_parts"))
              .select(F.array_join("_parts.value", "\n").alias("value"), "file_path", "_first"))
    return (lines.where("_whole").select("value", "file_path", "_first").unionByName(broken)
            .select(F.regexp_replace("value", r"\r\z", "").alias("value"), "file_path", (F.col("_first") + 1).alias("line_number"))
            .where("value <> ''"))


def _typed(lines: DataFrame, values: Column, spec: TableSpec, columns: list[str] | None = None,
           null_value: str | None = None) -> DataFrame:
    """The fields of each line as typed columns, plus an ``_error`` reason."""
    cols = columns or spec.column_names
    types = dict(spec.columns)
    # Exploding an array of one element keeps the optimizer from splitting the line again for each column.
    lines = lines.select("*", F.explode(F.array(values)).alias("_fields"))
    fields = []
    for i, c in enumerate(cols):
        raw = F.get("_fields", F.lit(i))
        if null_value is not None:
            raw = F.when(raw == F.lit(null_value), F.lit(None)).otherwise(raw)
        fields.append((c, raw))
    typed = [raw.try_cast(types[c]).alias(c) for c, raw in fields]
    failures = [F.when(raw.isNotNull() & raw.try_cast(types[c]).isNull(), F.lit(f"cast:{c}"))
                for c, raw in fields]
    error = F.when(F.size("_fields") != len(cols), F.lit("field_count")).otherwise(F.coalesce(*failures))
    return lines.select("*", *typed, error.alias("_error")).drop("_fields")


def parse_text_lines(lines: DataFrame, spec: TableSpec, columns: list[str] | None = None,
                     null_value: str | None = None) -> DataFrame:
    """Split text-mode lines into typed columns plus an ``_error`` reason.

    ``_error`` is null for a good line, else ``field_count`` or
    ``cast:<column>``. ``null_value`` adds a second text that means null,
    for files that write NULL instead of the marker.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(TEXT_FIELD), F.lit(1))
    # Most lines escape no comma; they and their fields take the plain way.
    fields = F.when(F.col("value").contains("\\,"), fields).otherwise(F.split("value", ","))
    return _typed(lines, F.transform(fields, text_value), spec, columns, null_value)


def _refuse_bad_lines(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    bad = parsed.where(F.col("_error").isNotNull()).select("file_path", "line_number", "_error").limit(5).collect()
    if bad:
        raise ValueError(f"{spec.name}: lines do not match the schema: {[tuple(r) for r in bad]}")
    return parsed


def load_delimited(spark, path: str, spec: TableSpec, columns: list[str] | None = None,
                   null_value: str | None = None) -> DataFrame:
    """Read a text-mode file into the columns of ``spec`` (all columns by default).

    Raises if any line has the wrong field count or a field that does not
    cast to its type, so a bad file loads nothing.
    """
    parsed = _refuse_bad_lines(parse_text_lines(read_lines(spark, path), spec, columns, null_value=null_value), spec)
    return parsed.select(*(columns or spec.column_names), "file_path", "line_number")


def load_quoted_csv(spark, path: str, spec: TableSpec) -> DataFrame:
    """Read quoted CSV files (fields may hold commas, doubled quotes and line breaks) into the columns of ``spec``.

    Raises if a record has the wrong field count, a field that does not cast to its type, or a quote
    outside a quoted field. Blank lines between records are skipped.
    """
    records = read_quoted_records(spark, path)
    raw = F.regexp_extract_all(F.concat(F.lit(","), "value"), F.lit(CSV_FIELD), F.lit(1))
    parsed = _typed(records, F.transform(raw, csv_value), spec)
    # The fields and their commas make up the whole record, unless a quote stands where none may.
    covered = F.length(F.array_join(raw, ",")) == F.length("value")
    parsed = parsed.withColumn("_error", F.when(covered, F.col("_error")).otherwise(F.lit("quote")))
    return _refuse_bad_lines(parsed, spec).select(*spec.column_names)


def load_column_subset(spark, path: str, spec: TableSpec, columns: list[str],
                       existing_max: int = 0, null_value: str | None = None) -> DataFrame:
    """Read a text-mode file that omits the id; ids are generated in line order.

    Omitted columns other than the id take the table's defaults.
    """
    rows = load_delimited(spark, path, spec, columns, null_value=null_value)
    numbered = assign_ids(rows, ["file_path", "line_number"], spec.id_column, start=existing_max)
    return apply_defaults(numbered, spec)


def apply_defaults(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Fill columns missing from ``rows`` with the table's defaults (null when none).

    Only omitted columns are filled; an explicit null in a given column stays.
    """
    types = dict(spec.columns)
    out = []
    for c in spec.column_names:
        if c in rows.columns:
            out.append(F.col(c).cast(types[c]).alias(c))
        else:
            out.append(F.lit(spec.defaults.get(c)).cast(types[c]).alias(c))
    return rows.select(*out)


def import_text_tables(spark, files: dict[str, str], specs: dict[str, TableSpec], out: str,
                       base: Tables | None = None) -> DataFrame:
    """Append text-mode extracts to the tables of ``base``, quarantining lines that do not fit.

    ``files`` maps table name to a file or folder of text-mode lines. The tables
    with the good lines added (to empty ones without ``base``) are committed as a
    snapshot in ``out``, a folder of its own for each import; bad lines go, as raw
    text with file and line number, to ``<out>/quarantine.parquet``. Returns
    rows_loaded and rows_rejected per table.
    """
    empty = {name: spark.createDataFrame([], specs[name].struct) for name in files}
    writer = SnapshotWriter(spark, base or Tables(spark, None, empty), out)
    added, refused = {}, []
    for name, path in files.items():
        lines = _raw_lines(spark, path)
        parsed = parse_text_lines(lines, specs[name])
        added[name] = writer.append(name, parsed.where("_error IS NULL"))
        refused.append(_with_line_numbers(parsed.where("_error IS NOT NULL"), lines)
                       .select(F.lit(name).alias("table_name"), "file_path", "line_number",
                               F.col("value").alias("raw_line"), F.col("_error").alias("reason")))
    refused = spark.read.schema(refused[0].schema).parquet(writer.write_side("quarantine", union_all(refused)))
    writer.commit()
    loaded = union_all([spark.read.schema(specs[name].struct).parquet(path).agg(F.count("*").alias("rows_loaded"))
                        .select(F.lit(name).alias("table_name"), "rows_loaded") for name, path in added.items()])
    rejected = refused.groupBy("table_name").agg(F.count("*").alias("rows"))
    return (loaded.join(rejected, "table_name", "left")
            .select("table_name", "rows_loaded", F.coalesce("rows", F.lit(0)).alias("rows_rejected")))


# Seed files of the fleet, seat classes, routes and customers: file name,
# whether it carries the id column, and whether it is quoted CSV.
SEED_FILES = {
    "aircraft_type": ("aircraft_types.csv", True, False),
    "aircraft_places": ("aircraft_places.csv", False, False),
    "aircraft": ("aircrafts.csv", True, False),
    "voyage": ("voyages.csv", True, True),
    "passenger": ("customers.csv", False, False),
}


def load_seed_tables(spark, folder: str, out: str, null_value: str | None = None,
                     database: str | None = None) -> DataFrame:
    """Load the five seed files of ``folder`` into typed tables, all or nothing.

    Every file is read with its schema; a file that does not parse stops
    the load before anything is written. Files without ids get ids 1, 2, 3
    ... in line order. The loaded tables are validated (violations are
    written to ``<out>/violations.parquet``), then written parents first
    into ``<out>`` and committed together by one manifest. The typed tables of
    ``database`` (a new one by default) are made first, empty, and show the loaded
    rows once these are committed. Returns the number of lines read per table.
    """
    from aerobook.operators.integrity import validate_booking_tables

    database = database or f"aerobook_{uuid.uuid4().hex[:12]}"
    create_tables(spark, database, f"{out}/{database}")
    frames = {}
    for name, (file_name, has_id, quoted) in SEED_FILES.items():
        spec = SPECS[name]
        path = f"{folder.rstrip('/')}/{file_name}"
        if quoted:
            frames[name] = load_quoted_csv(spark, path, spec)
        elif has_id:
            frames[name] = load_delimited(spark, path, spec, null_value=null_value).select(*spec.column_names)
        else:
            frames[name] = load_column_subset(spark, path, spec, spec.column_names[1:], null_value=null_value)
        # Parse every file up front: a bad line must stop the load before any write.
        frames[name] = frames[name].checkpoint()
    empty = {name: spark.createDataFrame([], SPECS[name].struct) for name in ("flight", "reservation", "ticket")}
    loaded = Tables(spark, None, {**frames, **empty})
    writer = SnapshotWriter(spark, loaded, out)
    writer.write_side("violations", validate_booking_tables(spark, loaded))
    for name in SEED_FILES:
        writer.replace(name, frames[name])
    committed = writer.commit()
    for name in SEED_FILES:
        spark.sql(f"ALTER TABLE {database}.{name} SET LOCATION '{committed.paths[name][0]}'")
    return union_all([spark.table(f"{database}.{name}").agg(F.count("*").alias("rows_loaded"))
                      .select(F.lit(name).alias("table_name"), "rows_loaded") for name in SEED_FILES])
