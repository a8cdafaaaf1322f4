"""What the corpus operators share: stored intermediate results and batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aerobook.session import new_run_dir


class Workspace:
    """Folder of one run under the shared checkpoint folder, for results that later steps read again.

    A stored result cuts the lineage: after the loss of an executor, only the running step repeats.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = new_run_dir(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete results of this run that no later step reads."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(conf).delete(path, True)


def encoded(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes, null as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def groups_of_bytes(texts: list[bytes], most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Cut a batch into stretches of about ``most`` bytes, one text at least."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most:
            yield begin, i
            begin, held = i, 0
        held += len(text)
    if begin < len(texts):
        yield begin, len(texts)


def arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    """Arrow schema of what a function given to mapInArrow returns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))
