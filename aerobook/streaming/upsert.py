"""Merging the reservation change feed into the reservation table.

Per reservation the change with the latest ``changed_at`` wins, ties going
to the higher ``change_id``; arrival order never matters. The batch merge is
an aggregation plus an anti-join; the streaming merge folds each micro-batch
into the table written by the previous one, keeping each row's winning
(changed_at, change_id) so that a late, older change cannot overwrite a
newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.schema import RESERVATION
from aerobook.session import file_status, new_run_dir
from aerobook.sources.snapshots import SnapshotWriter, table_paths
from aerobook.streaming.redeem import change_stream
from aerobook.tables import Tables, spread

COLUMNS = RESERVATION.column_names
VERSION = ["_changed_at", "_change_id"]


def winning_changes(changes: DataFrame) -> DataFrame:
    """The latest change per reservation_id as reservation rows plus its version."""
    order = F.struct(F.col("changed_at"), F.col("change_id"))
    row = F.struct(*[F.col(c) for c in COLUMNS], F.col("changed_at").alias("_changed_at"),
                   F.col("change_id").alias("_change_id"))
    return (changes.groupBy("reservation_id").agg(F.max_by(row, order).alias("w"))
            .select("w.*"))


def merge_versions(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Keep, per reservation_id, the row with the newest version.

    Rows of the starting table have a null version and lose to any change.
    """
    both = current.select(*COLUMNS, *VERSION).unionByName(incoming.select(*COLUMNS, *VERSION))
    order = F.struct(F.coalesce(F.unix_micros("_changed_at"), F.lit(-(2 ** 62))),
                     F.coalesce(F.col("_change_id"), F.lit(-(2 ** 62))))
    row = F.struct(*[F.col(c) for c in COLUMNS + VERSION])
    return both.groupBy("reservation_id").agg(F.max_by(row, order).alias("w")).select("w.*")


def reservation_state_upsert(spark, source, output_dir: str | None = None) -> DataFrame:
    """Merge the whole change feed into the reservation snapshot.

    Reservations with a change take customer, flight, cancellation and state
    from the winning change; others stay as they are, dirty states
    included; reservations only in the feed are added. Applying the same
    feed again gives the same table. Changes delivered twice cannot alter
    which one wins. Writes and returns the merged table.
    """
    t = Tables.of(spark, source)
    winners = winning_changes(spread(t.reservation_change, "reservation_id"))
    base = t.rows("reservation", by="reservation_id")
    merged = base.join(winners.select("reservation_id"), "reservation_id", "left_anti") \
        .unionByName(winners.select(*COLUMNS))
    w = SnapshotWriter(spark, t, output_dir or new_run_dir(spark, "reservation_state_upsert"))
    w.replace("reservation", merged)
    return w.commit().reservation


RESERVATION_STATE_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT * FROM reservation_change),
w AS (SELECT reservation_id, customer_id, flight_id, is_cancelled, state FROM c
      QUALIFY row_number() OVER (PARTITION BY reservation_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT * FROM w
UNION ALL
SELECT DISTINCT * FROM reservation WHERE reservation_id NOT IN (SELECT reservation_id FROM w)
"""


def bucket_of(column: str, buckets: int):
    """Hash bucket of a key: which part of the target table holds it."""
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def _manifests(spark, out: str, before: int | None = None) -> list:
    """Committed (epoch, manifest path) pairs, oldest first; epoch -1 is the starting table."""
    if file_status(spark, f"{out}/commits") is None:
        return []
    commits = spark.read.parquet(f"{out}/commits")
    if before is not None:
        commits = commits.where(F.col("epoch") < before)
    return sorted({(r.epoch, r.path) for r in commits.collect()})


def _read_manifest(spark, path: str) -> dict:
    """bucket -> folder; one small row per bucket."""
    return {r.bucket: r.path for r in spark.read.parquet(path).collect()}


def _commit_manifest(spark, out: str, epoch: int, entries: dict) -> None:
    path = f"{out}/manifests/{epoch}"
    spark.createDataFrame(sorted(entries.items()), "bucket int, path string") \
        .write.mode("overwrite").parquet(path)
    spark.createDataFrame([(epoch, path)], "epoch long, path string").write.mode("append").parquet(f"{out}/commits")


def _read_buckets(spark, entries: dict, buckets) -> DataFrame | None:
    paths = [entries[b] for b in buckets if b in entries]
    if not paths:
        return None
    return spark.read.parquet(*paths)


def start_reservation_upsert(spark, t: Tables, out: str, buckets: int = 64, trigger_once: bool = True):
    """Start the streaming merge of the change feed into the table kept under ``out``.

    The table is split into ``buckets`` hash buckets of reservation_id, one
    folder each. Micro-batch ``e`` finds the buckets its winning changes
    fall in, merges them with those buckets of the newest committed version
    and writes only those buckets anew; a manifest of bucket folders is then
    committed for epoch ``e``. Work per micro-batch follows the buckets it
    touches, not the table size. A replayed epoch recomputes the same
    buckets from the same inputs, so a restart neither loses nor doubles an
    effect; redelivered changes carry an equal version and change nothing.
    """
    if not _manifests(spark, out):
        base = (t.rows("reservation").select(*COLUMNS, F.lit(None).cast("timestamp").alias("_changed_at"),
                                             F.lit(None).cast("long").alias("_change_id"))
                .withColumn("_bucket", bucket_of("reservation_id", buckets)))
        base.write.mode("overwrite").partitionBy("_bucket").parquet(f"{out}/base")
        present = [r[0] for r in spark.read.schema(base.schema).parquet(f"{out}/base").select("_bucket").distinct().collect()]
        _commit_manifest(spark, out, -1, {b: f"{out}/base/_bucket={b}" for b in present})

    def merge(batch: DataFrame, epoch: int) -> None:
        _, manifest_path = _manifests(spark, out, before=epoch)[-1]
        entries = _read_manifest(spark, manifest_path)
        winners = winning_changes(batch).withColumn("_bucket", bucket_of("reservation_id", buckets))
        touched = sorted(r[0] for r in winners.select("_bucket").distinct().collect())
        if not touched:
            _commit_manifest(spark, out, epoch, entries)
            return
        current = _read_buckets(spark, entries, touched)
        incoming = winners.drop("_bucket")
        merged = merge_versions(current, incoming) if current is not None else \
            merge_versions(incoming.limit(0), incoming)
        path = f"{out}/epochs/{epoch}"
        (merged.withColumn("_bucket", bucket_of("reservation_id", buckets))
         .write.mode("overwrite").partitionBy("_bucket").parquet(path))
        entries.update({b: f"{path}/_bucket={b}" for b in touched})
        _commit_manifest(spark, out, epoch, entries)

    stream = change_stream(spark, table_paths(t, "reservation_change"))
    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", f"{out}/_checkpoints/upsert"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_reservations(spark, out: str) -> DataFrame | None:
    """The reservation table as of the newest committed epoch of a streaming merge."""
    committed = _manifests(spark, out)
    if not committed:
        return None
    entries = _read_manifest(spark, committed[-1][1])
    frame = _read_buckets(spark, entries, sorted(entries))
    if frame is None:
        return spark.createDataFrame([], RESERVATION.struct)
    return frame.select(*COLUMNS)


def stream_reservation_state_upsert(spark, source, output_dir: str | None = None) -> DataFrame:
    """Keep the reservation table current from the change feed as a stream.

    Consumes everything available, stops, and returns the merged table; a
    rerun with the same ``output_dir`` resumes from its checkpoint.
    """
    t = Tables.of(spark, source)
    out = output_dir or new_run_dir(spark, "stream_reservation_state_upsert")
    start_reservation_upsert(spark, t, out).awaitTermination()
    merged = current_reservations(spark, out)
    return merged if merged is not None else t.rows("reservation")
