"""Registering new passengers: generated ids and column defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerobook.operators.ids import assign_ids
from aerobook.schema import PASSENGER
from aerobook.session import new_run_dir
from aerobook.sources.snapshots import SnapshotWriter
from aerobook.sources.text import apply_defaults
from aerobook.tables import Tables


def register_passengers(spark, source, new_rows: DataFrame, order_by: list[str],
                        output_dir: str | None = None) -> DataFrame:
    """Append ``new_rows`` to passenger and return the inserted rows.

    Each new row gets the next customer_id above the largest existing one,
    in ``order_by`` order (which must identify rows uniquely). Columns the
    new rows omit take their defaults (null for patronymic and phone); an
    explicit null stays null. Existing rows are untouched: the new rows are
    appended as their own folder of the next snapshot.
    """
    t = Tables.of(spark, source)
    given = [c for c in new_rows.columns if c != PASSENGER.id_column]
    numbered = assign_ids(new_rows.select(*given, *[c for c in order_by if c not in given]),
                          order_by, PASSENGER.id_column, start=t.top_id("passenger"))
    inserted = apply_defaults(numbered, PASSENGER)
    w = SnapshotWriter(spark, t, output_dir or new_run_dir(spark, "register_passengers"))
    path = w.append("passenger", inserted)
    w.commit()
    return spark.read.schema(PASSENGER.struct).parquet(path)
