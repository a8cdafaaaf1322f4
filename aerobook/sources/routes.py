r"""Import of new routes from delivered text files.

A file arrives as one row with its whole content, in one of two formats. Text: fields hold ``\,``,
``\\``, ``\n`` and ``\t`` for a comma, a backslash, a line feed and a tab, and ``\N`` is null. CSV:
quoted fields may hold commas, line feeds and doubled quotes, and an unquoted empty field is null.
Files are taken apart by expressions inside Spark, each in its own row, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerobook.operators.ids import assign_ids
from aerobook.schema import VOYAGE
from aerobook.session import new_run_dir
from aerobook.sources.snapshots import SnapshotWriter
from aerobook.sources.text import csv_value, text_value
from aerobook.tables import Tables

COLUMNS = [c for c in VOYAGE.column_names if c != VOYAGE.id_column]
# One field and the comma or line feed behind it.
TEXT_FIELD = r"((?:[^\\,\n]++|\\.)*+)([,\n])"
CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",\n]*+)([,\n])'
SHAPES = {"int": r"^\s*[+-]?[0-9]+\s*$", "bigint": r"^\s*[+-]?[0-9]+\s*$", "date": r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*$"}


def parse_route_files(files: DataFrame, known_types: Column) -> DataFrame:
    """Per file: its ``records``, and the ``reason`` why it is refused (null for a good file).

    ``known_types`` is an array of the existing aircraft types. An empty file has no records.
    """
    whole = F.when(F.col("content").endswith("\n") | (F.col("content") == ""), F.col("content")) \
        .otherwise(F.concat("content", F.lit("\n")))
    width = len(COLUMNS)
    is_csv = F.col("format") == "csv"
    found = lambda group: F.when(is_csv, F.regexp_extract_all("whole", F.lit(CSV_FIELD), F.lit(group))) \
        .otherwise(F.regexp_extract_all("whole", F.lit(TEXT_FIELD), F.lit(group)))
    tokens = (files.withColumn("whole", whole)
              .select("file_id", "format", "whole", found(1).alias("raw"), found(2).alias("ends")))
    values = F.when(is_csv, F.transform("raw", csv_value)).otherwise(F.transform("raw", text_value))
    size = F.size("raw")
    # Fields and the characters behind them make up the whole file, unless a quote was never closed.
    covered = F.length(F.array_join("raw", "")) + size == F.length("whole")
    in_rows = F.forall(F.transform("ends", lambda e, i: (e == "\n") == (i % width == width - 1)), lambda x: x) & (size % width == 0)
    parsed = tokens.select("file_id", "format", covered.alias("covered"), in_rows.alias("in_rows"), values.alias("v"))

    def record(number: Column) -> Column:
        fields = []
        for i, name in enumerate(COLUMNS):
            kind = dict(VOYAGE.columns)[name].simpleString()
            value = F.get(F.col("v"), number * width + i)
            typed = F.when(value.rlike(SHAPES[kind]), F.trim(value).try_cast(kind)) if kind in SHAPES else value
            fields.append(typed.alias(name))
        return F.struct((number + 1).cast("int").alias("record_no"), *fields)

    count = F.floor(F.size("v") / width).cast("int")
    numbers = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    records = F.when(F.col("covered") & F.col("in_rows"), F.transform(numbers, record))
    texts = [c for c in COLUMNS if c in VOYAGE.max_length]
    missing = lambda name: F.exists("records", lambda r: r[name].isNull())
    too_long = lambda name: F.exists("records", lambda r: F.char_length(r[name]) > VOYAGE.max_length[name])
    reason = (F.when(~F.col("format").isin("text", "csv"), F.lit("format"))
              .when(~F.col("covered"), F.lit("unclosed_quote"))
              .when(~F.col("in_rows"), F.lit("field_count"))
              .when(F.exists("v", lambda x: x.isNull()), F.lit("null_value")))
    for name in COLUMNS:
        reason = reason.when(missing(name), F.lit(f"type:{name}"))
    for name in texts:
        reason = reason.when(too_long(name), F.lit(f"length:{name}"))
    unknown = F.exists("records", lambda r: ~F.array_contains(known_types, r["aircraft_type_id"]))
    reason = reason.when(unknown, F.lit("unknown_aircraft_type"))
    return parsed.select("file_id", "format", "v", "covered", "in_rows", records.alias("records")) \
        .select("file_id", "records", reason.alias("reason"))


def import_route_files(spark, source, output_dir: str | None = None) -> DataFrame:
    """Add the routes of all faultless files to the voyage table, with new ids.

    A file loads whole or not at all; refused files are listed with the reason in
    ``<out>/refused_files.parquet``. Returns one row per loaded record, numbered within its file.
    """
    t = Tables.of(spark, source)
    w = SnapshotWriter(spark, t, output_dir or new_run_dir(spark, "import_route_files"))
    known = [r[0] for r in t.aircraft_type.select("aircraft_type_id").distinct().collect()]  # the fixed list of models
    files = parse_route_files(t.rows("route_file"), F.array(*map(F.lit, known)).cast("array<bigint>"))
    files = spark.read.parquet(w.write_side("parsed_files", files))
    w.write_side("refused_files", files.where("reason IS NOT NULL").select("file_id", "reason"))
    loaded = files.where("reason IS NULL").select("file_id", F.explode("records").alias("r")).select("file_id", "r.*")
    w.append("voyage", assign_ids(loaded, ["file_id", "record_no"], "voyage_id", start=t.top_id("voyage")))
    w.commit()
    return loaded
