"""Applying booking requests as they arrive, as a stream.

Each micro-batch of the request log is judged against the starting snapshot
with the same rules as the batch job, so statuses equal the batch job's.
Issued tickets continue one id sequence above the starting maximum across
micro-batches. A micro-batch writes only its own part: the requests it
applied, their statuses and the tickets it issued, so its cost follows the
batch, not the tables. The current tables are the starting snapshot with
every committed epoch applied (returns, cancellations, reschedules and
issued tickets), read on demand; ``compact_booking_stream`` writes them out
as a committed snapshot. An epoch is recorded only after its outputs exist,
and a replayed epoch rewrites identical outputs, so a restart applies no
request twice.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.operators.bookings import (cancelled_reservations, group_ticket_candidates,
                                         request_statuses, rescheduled_flights, returned_tickets,
                                         single_ticket_candidates)
from aerobook.functions.expressions import stamp_date
from aerobook.operators.ids import assign_ids
from aerobook.schema import BOOKING_REQUEST
from aerobook.session import file_status, new_run_dir
from aerobook.sources.snapshots import SnapshotWriter, table_paths
from aerobook.streaming.redeem import file_stream
from aerobook.tables import Tables


COMMIT = "epoch long, path string, top_ticket long"


def _committed(spark, out: str) -> list:
    if file_status(spark, f"{out}/commits") is None:
        return []
    return sorted({(r.epoch, r.path) for r in spark.read.schema(COMMIT).parquet(f"{out}/commits").collect()})


def _top_ticket(spark, t: Tables, out: str, epoch: int) -> int:
    """The highest ticket id before this epoch, as the newest earlier commit states it."""
    if file_status(spark, f"{out}/commits") is not None:
        commits = spark.read.schema(COMMIT).parquet(f"{out}/commits").where(F.col("epoch") < epoch)
        if newest := commits.orderBy(F.desc("epoch")).first():
            return newest.top_ticket
    return t.top_id("ticket")


def start_booking_stream(spark, t: Tables, out: str, as_of=None, trigger_once: bool = True):
    """Start applying the request log of snapshot ``t`` as a stream into ``out``."""
    def apply_batch(batch: DataFrame, epoch: int) -> None:
        path = f"{out}/epochs/{epoch}"
        req = batch.dropDuplicates(["request_id"])
        req.write.mode("overwrite").parquet(f"{path}/requests")
        req = spark.read.parquet(f"{path}/requests")
        single = single_ticket_candidates(t, req)
        group_tickets, group_status = group_ticket_candidates(t, req)
        request_statuses(t, req, single, group_status).write.mode("overwrite").parquet(f"{path}/status")
        top = _top_ticket(spark, t, out, epoch)
        accepted = single.where("valid").unionByName(group_tickets)
        issued = assign_ids(accepted, ["request_id", "pos"], "ticket_id", start=top)
        (issued.select("request_id", "pos", "ticket_id", "customer_id", "flight_id", "reservation_id", "place",
                       stamp_date(as_of).alias("bought_at"), F.lit(False).alias("is_returned"))
         .write.mode("overwrite").parquet(f"{path}/issued"))
        added = spark.read.parquet(f"{path}/issued").agg(F.max("ticket_id")).first()[0]
        spark.createDataFrame([(epoch, path, added or top)], COMMIT) \
            .write.mode("append").parquet(f"{out}/commits")

    stream = file_stream(spark, BOOKING_REQUEST.struct, table_paths(t, "booking_request"))
    writer = (stream.writeStream.foreachBatch(apply_batch)
              .option("checkpointLocation", f"{out}/_checkpoints/requests"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def booking_stream_statuses(spark, out: str) -> DataFrame:
    """Statuses of every request applied so far by a booking stream."""
    folders = [p for _, p in _committed(spark, out)]
    if not folders:
        return spark.createDataFrame([], "request_id bigint, op string, status int")
    return spark.read.parquet(*[f"{p}/status" for p in folders])


def booking_stream_snapshot(spark, t: Tables, out: str) -> Tables:
    """The current tables of a booking stream started from snapshot ``t``.

    Every committed epoch's requests are applied to ``t`` as the batch job
    applies a log, and the tickets the epochs issued are appended.
    """
    folders = [p for _, p in _committed(spark, out)]
    if not folders:
        return t
    all_req = spark.read.parquet(*[f"{p}/requests" for p in folders])
    tickets, cancel = returned_tickets(t, all_req)
    issued = spark.read.parquet(*[f"{p}/issued" for p in folders]).drop("request_id", "pos")
    return t.replace(ticket=tickets.unionByName(issued),
                     reservation=cancelled_reservations(t, all_req, also=cancel),
                     flight=rescheduled_flights(t, all_req))


def compact_booking_stream(spark, t: Tables, out: str, target: str) -> Tables:
    """Write the current tables of a booking stream as a committed snapshot in ``target``."""
    current = booking_stream_snapshot(spark, t, out)
    w = SnapshotWriter(spark, t, target)
    for name in ("ticket", "reservation", "flight"):
        w.replace(name, current[name])
    return w.commit()


def stream_booking_requests(spark, source, as_of=None, output_dir: str | None = None) -> DataFrame:
    """Apply the booking request log as a stream; returns one status per request.

    Consumes everything available, stops, and compacts the resulting
    tables into ``<out>/snapshot``; a rerun with the same ``output_dir``
    resumes from the checkpoint.
    """
    t = Tables.of(spark, source)
    out = output_dir or new_run_dir(spark, "stream_booking_requests")
    start_booking_stream(spark, t, out, as_of).awaitTermination()
    compact_booking_stream(spark, t, out, f"{out}/snapshot")
    return booking_stream_statuses(spark, out)
