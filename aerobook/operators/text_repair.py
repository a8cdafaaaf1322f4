"""Repair of badly written text in the booking tables, so that equal values match and fewer rows are refused."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aerobook.functions.expressions import format_phone
from aerobook.schema import SPECS
from aerobook.session import new_run_dir
from aerobook.sources.snapshots import SnapshotWriter
from aerobook.tables import Tables

REPAIRED = ("passenger", "aircraft_type", "aircraft_places", "voyage", "reservation")
# Columns where the word NULL stands for a missing value.
MAY_SAY_NULL = ("patronymic", "phone_number")


def repaired(table: str, column: str) -> Column:
    """A text column as it should be written.

    White space goes at both ends and becomes one space inside. Phone numbers and the values of
    enumerations take their usual form if they can be recognised; anything else stays.
    """
    text = F.regexp_replace(F.regexp_replace(column, r"\p{IsWhite_Space}+", " "), "^ | $", "")
    if column in MAY_SAY_NULL:
        text = F.when(text != "NULL", text)
    if column == "phone_number":
        text = F.coalesce(format_phone(text), text)
    if allowed := SPECS[table].enums.get(column):
        known = F.lower(F.replace(text, F.lit(" "), F.lit("_")))
        text = F.when(known.isin(*allowed), known).otherwise(text)
    return text


def repair_booking_tables(spark, source, output_dir: str | None = None) -> DataFrame:
    """Repair every text column of REPAIRED and list each value that changed.

    Writes the repaired tables as the next snapshot; a run on that one finds nothing. Returns table_name,
    row_id, column_name, old_value and new_value, rows repeated exactly counted once.
    """
    t = Tables.of(spark, source)
    w = SnapshotWriter(spark, t, output_dir or new_run_dir(spark, "repair_booking_tables"))
    found = []
    for name in REPAIRED:
        columns = [c for c, kind in SPECS[name].columns if isinstance(kind, StringType)]
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), repaired(name, c).alias("new_value"))
                           for c in columns])
        found.append(t.rows(name).select(F.lit(name).alias("table_name"), F.col(SPECS[name].id_column).alias("row_id"), F.explode(values).alias("v"))
                     .select("table_name", "row_id", "v.*").where("NOT old_value <=> new_value"))
        w.replace(name, t[name].withColumns({c: repaired(name, c) for c in columns}))
    w.commit()
    return reduce(DataFrame.union, found)
