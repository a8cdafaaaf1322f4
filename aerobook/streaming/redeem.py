"""Ticket issuing on redemption, from the reservation change feed.

A change fires when an update turns a reservation into ``redeemed`` (an
insert never fires, nor does re-saving an already redeemed row). A firing
change with a customer and a seat yields one ticket; one lacking either
goes to the rejects output. The batch functions and the streaming queries
share one stateless transformation, so the stream's final sink equals the
batch result. Tickets and rejects are kept by ranges of change ids; a
micro-batch drops redelivered changes by comparing itself with the ranges it
touches, so the stream has no state of its own that grows, nor a watermark
that would silently drop a redemption that arrives late, and with it a ticket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerobook.schema import RESERVATION_CHANGE
from aerobook.session import file_status, new_run_dir
from aerobook.sources.snapshots import table_paths
from aerobook.tables import Tables

TICKET_COLUMNS = ["change_id", "reservation_id", "customer_id", "flight_id", "place", "bought_at", "is_returned"]
REJECT_COLUMNS = ["change_id", "reservation_id", "reason"]
IDS_IN_RANGE = 1_000_000  # change ids follow event time, so a micro-batch touches few ranges


def utc_date(ts) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def is_firing(op="op", state="state", old_state="old_state") -> Column:
    """An update that turns a reservation into ``redeemed``; text compared exactly."""
    return ((F.col(op) == "update") & (F.col(state) == "redeemed")
            & (F.col(old_state).isNull() | (F.col(old_state) != "redeemed")))


def redeem_tickets(changes: DataFrame) -> DataFrame:
    """Tickets from firing changes that carry a customer and a seat (stateless)."""
    return (changes.where(is_firing() & F.col("customer_id").isNotNull() & F.col("place").isNotNull())
            .select("change_id", "reservation_id", "customer_id", "flight_id", "place",
                    utc_date("changed_at").alias("bought_at"), F.lit(False).alias("is_returned")))


def redeem_rejects(changes: DataFrame) -> DataFrame:
    """Firing changes that cannot make a ticket, with the reason (stateless)."""
    reason = F.when(F.col("customer_id").isNull(), F.lit("missing_customer")).otherwise(F.lit("missing_place"))
    return (changes.where(is_firing() & (F.col("customer_id").isNull() | F.col("place").isNull()))
            .select("change_id", "reservation_id", reason.alias("reason")))


def _firing_changes(changes: DataFrame) -> DataFrame:
    """Firing changes once each; the filter comes first, so only they are shuffled or kept in state."""
    return changes.where(is_firing()).dropDuplicates(["change_id"])


def tickets_on_redeem(spark, source) -> DataFrame:
    """One ticket per change that redeems a reservation; a redelivered change counts once."""
    t = Tables.of(spark, source)
    return redeem_tickets(_firing_changes(t.reservation_change))


TICKETS_ON_REDEEM_SQL = """
SELECT DISTINCT change_id, reservation_id, customer_id, flight_id, place,
       CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS bought_at, false AS is_returned
FROM reservation_change
WHERE op = 'update' AND state = 'redeemed' AND (old_state IS NULL OR old_state <> 'redeemed')
  AND customer_id IS NOT NULL AND place IS NOT NULL
"""


def rejected_redemptions(spark, source) -> DataFrame:
    """Redeeming changes that lack the customer or the seat, with the reason."""
    t = Tables.of(spark, source)
    return redeem_rejects(_firing_changes(t.reservation_change))


REJECTED_REDEMPTIONS_SQL = """
SELECT DISTINCT change_id, reservation_id,
       CASE WHEN customer_id IS NULL THEN 'missing_customer' ELSE 'missing_place' END AS reason
FROM reservation_change
WHERE op = 'update' AND state = 'redeemed' AND (old_state IS NULL OR old_state <> 'redeemed')
  AND (customer_id IS NULL OR place IS NULL)
"""


def file_stream(spark, schema, paths: list[str], max_files_per_trigger: int | None = None) -> DataFrame:
    """All Parquet files of a table as one stream, read with its declared schema.

    ``paths`` are the files and folders that hold the table. A stream watches folders, so a single
    file is read through its folder with a filter on its name.
    """
    streams = []
    for path in paths:
        reader = spark.readStream.schema(schema)
        status = file_status(spark, path)
        if status is not None and status.isFile():
            path, _, name = path.rpartition("/")
            reader = reader.option("pathGlobFilter", name)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        streams.append(reader.parquet(path))
    return reduce(DataFrame.unionByName, streams)


def change_stream(spark, paths: list[str]) -> DataFrame:
    """The reservation change feed as a stream."""
    return file_stream(spark, RESERVATION_CHANGE.struct, paths)


def _add_new(sink: str):
    """A writer of micro-batches that adds the rows whose change id ``sink`` doesn't hold yet.

    Rows go to ``id_range=<range>/epoch=<epoch>``. A micro-batch that is repeated after a failure
    replaces what it wrote the first time.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = (batch.dropDuplicates(["change_id"]).withColumn("id_range", F.floor(F.col("change_id") / IDS_IN_RANGE))
               .withColumn("epoch", F.lit(epoch)).persist())
        touched = [f"{sink}/id_range={r.id_range}" for r in new.select("id_range").distinct().collect()]
        held = [path for path in touched if file_status(spark, path) is not None]
        rows = new
        if held:
            known = spark.read.option("basePath", sink).parquet(*held).where(F.col("epoch") != epoch)
            rows = new.join(known.select("change_id"), "change_id", "left_anti")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("id_range", "epoch").parquet(sink))
        new.unpersist()

    return write


def start_tickets_on_redeem(spark, feed: list[str], out: str, trigger_once: bool = True):
    """Start the ticket and rejects streams; returns the two ``StreamingQuery`` handles.

    Each query adds every change once to its sink, ``<out>/tickets`` or ``<out>/rejects``, also across
    redelivery and restarts; checkpoints lie under ``<out>/_checkpoints``. ``read_issued`` reads a sink.
    """
    changes = change_stream(spark, feed)
    queries = []
    for name, frame in (("tickets", redeem_tickets(changes)), ("rejects", redeem_rejects(changes))):
        writer = (frame.writeStream.foreachBatch(_add_new(f"{out}/{name}"))
                  .option("checkpointLocation", f"{out}/_checkpoints/{name}"))
        writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def read_issued(spark, out: str, name: str = "tickets") -> DataFrame:
    """The tickets (or ``rejects``) that the stream with this output folder has written."""
    shape = (redeem_tickets if name == "tickets" else redeem_rejects)(spark.createDataFrame([], RESERVATION_CHANGE.struct))
    if file_status(spark, f"{out}/{name}") is None:  # no micro-batch so far
        return shape
    return spark.read.schema(shape.schema).parquet(f"{out}/{name}").select(*shape.columns)


def stream_tickets_on_redeem(spark, source, output_dir: str | None = None) -> DataFrame:
    """Run ticket issuing on redemption over the whole feed as a stream.

    Processes every available change, stops, and returns the ticket sink.
    Run again with the same ``output_dir`` it resumes from its checkpoints,
    neither losing nor repeating rows.
    """
    t = Tables.of(spark, source)
    out = output_dir or new_run_dir(spark, "stream_tickets_on_redeem")
    for q in start_tickets_on_redeem(spark, table_paths(t, "reservation_change"), out):
        q.awaitTermination()
    return read_issued(spark, out)


def redemptions_per_hour_query(spark, feed: list[str], out: str, trigger_once: bool = True):
    """Start the hourly redemption count; each micro-batch writes the full,
    current table of final counts to ``<out>/epochs/<epoch>`` and records
    the epoch in ``<out>/commits`` only after that write succeeded."""
    changes = _firing_changes(change_stream(spark, feed))
    counts = (changes.groupBy(F.window("changed_at", "1 hour").alias("w"))
              .agg(F.count("*").alias("redemptions"))
              .select(F.col("w.start").alias("window_start"), "redemptions"))

    def publish(batch: DataFrame, epoch: int) -> None:
        path = f"{out}/epochs/{epoch}"
        batch.write.mode("overwrite").parquet(path)
        spark.createDataFrame([(epoch, path)], "epoch long, path string") \
            .write.mode("append").parquet(f"{out}/commits")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{out}/_checkpoints/hourly"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_commit(spark, out: str) -> str | None:
    """Path of the newest committed epoch output under ``out``, if any."""
    if file_status(spark, f"{out}/commits") is None:
        return None
    row = spark.read.parquet(f"{out}/commits").orderBy(F.desc("epoch")).select("path").first()
    return row.path if row else None


def stream_redemptions_per_hour(spark, source, output_dir: str | None = None) -> DataFrame:
    """Redemptions per UTC hour of event time, counted from the change stream.

    No watermark: a change counts however late it arrives, and a change id
    counts once however often it is delivered. Returns the latest committed
    table of counts.
    """
    t = Tables.of(spark, source)
    out = output_dir or new_run_dir(spark, "stream_redemptions_per_hour")
    redemptions_per_hour_query(spark, table_paths(t, "reservation_change"), out).awaitTermination()
    path = latest_commit(spark, out)
    if path is None:
        return spark.createDataFrame([], "window_start timestamp, redemptions bigint")
    return spark.read.parquet(path)


REDEMPTIONS_PER_HOUR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, changed_at) AS window_start, COUNT(DISTINCT change_id)::BIGINT AS redemptions
FROM reservation_change
WHERE op = 'update' AND state = 'redeemed' AND (old_state IS NULL OR old_state <> 'redeemed')
GROUP BY 1
"""
