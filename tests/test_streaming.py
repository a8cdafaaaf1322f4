"""Change-feed jobs: batch results, stream equals batch, redelivery, late rows and restarts.

Change rows are made up for the tests.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from aerobook.schema import RESERVATION_CHANGE
from aerobook.streaming import redeem, upsert
from tests.golden import change, golden

UTC = dt.timezone.utc


def at(day, hour):
    return dt.datetime(2025, 1, day, hour, 0, tzinfo=UTC)


CHANGES = [
    change(1, "update", 6, "redeemed", old_state="not_redeemed", place=2, at=at(2, 23)),
    change(2, "insert", 7, "redeemed", place=3, at=at(2, 1)),
    change(3, "update", 1, "redeemed", old_state="redeemed", at=at(2, 2)),
    change(4, "update", 2, "redeemed", old_state="not_redeemed", customer_id=None, at=at(2, 3)),
    change(5, "update", 3, "redeemed", old_state=None, place=None, at=at(1, 3)),
    change(6, "update", 5, "Redeemed", old_state="not_redeemed", at=at(1, 4)),
]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tickets_on_redeem_fires_on_transition_only(spark):
    t = golden(spark, reservation_change=CHANGES + CHANGES[:1])
    assert rows(redeem.tickets_on_redeem(spark, t)) == [(1, 6, 1, 4, 2, dt.date(2025, 1, 2), False)]
    assert rows(redeem.rejected_redemptions(spark, t)) == [(4, 2, "missing_customer"), (5, 3, "missing_place")]


FEED_SCHEMA = pa.schema([("change_id", pa.int64()), ("changed_at", pa.timestamp("us", tz="UTC")),
                         ("op", pa.string()), ("reservation_id", pa.int64()), ("customer_id", pa.int64()),
                         ("flight_id", pa.int64()), ("is_cancelled", pa.bool_()), ("old_state", pa.string()),
                         ("state", pa.string()), ("place", pa.int32())])


def write_feed(spark, folder, batches):
    """Write the feed as one file per batch, in arrival order, as files land in a feed folder."""
    os.makedirs(folder, exist_ok=True)
    for i, batch in enumerate(batches):
        path = os.path.join(folder, f"part{i:03d}.parquet")
        if not os.path.exists(path):
            columns = list(zip(*batch)) if batch else [[] for _ in FEED_SCHEMA]
            pq.write_table(pa.table([list(c) for c in columns], schema=FEED_SCHEMA), path)


def test_stream_equals_batch_across_restarts_and_redelivery(spark, tmp_path):
    feed = str(tmp_path / "feed")
    out = str(tmp_path / "out")
    first, second = CHANGES[:3], CHANGES[3:] + CHANGES[:1]
    write_feed(spark, feed, [first])
    queries = redeem.start_tickets_on_redeem(spark, [feed], out)
    for q in queries:
        q.awaitTermination()
    write_feed(spark, feed, [first, second])
    late = [change(7, "update", 4, "redeemed", old_state="expired", place=9, at=at(1, 0))]
    write_feed(spark, feed, [first, second, late])
    for q in redeem.start_tickets_on_redeem(spark, [feed], out):
        q.awaitTermination()
    got = rows(redeem.read_issued(spark, out))
    t = golden(spark, reservation_change=CHANGES + late)
    assert got == rows(redeem.tickets_on_redeem(spark, t))
    assert rows(redeem.read_issued(spark, out, "rejects")) == rows(redeem.rejected_redemptions(spark, t))
    assert len(got) == 2


def test_repeated_micro_batches_write_their_rows_once(spark, tmp_path):
    """A batch that failed half-way runs again, changes come again later, and ids lie far apart."""
    far = 5 * redeem.IDS_IN_RANGE
    first = redeem.redeem_tickets(golden(spark, reservation_change=CHANGES + [change(far, "update", 8, "redeemed")] * 2).reservation_change)
    more = redeem.redeem_tickets(golden(spark, reservation_change=CHANGES + [change(far + 1, "update", 9, "redeemed")]).reservation_change)
    add = redeem._add_new(f"{tmp_path}/tickets")
    for batch, epoch in ((first, 0), (first, 0), (more, 1), (more, 1), (first.limit(0), 2)):
        add(batch, epoch)
    assert rows(redeem.read_issued(spark, str(tmp_path))) == sorted(set(rows(first) + rows(more)))


def test_tickets_stream_keeps_no_state(spark, sf001, tmp_path):
    redeem.stream_tickets_on_redeem(spark, sf001, str(tmp_path))
    assert (tmp_path / "_checkpoints" / "tickets" / "commits").exists()
    assert not (tmp_path / "_checkpoints" / "tickets" / "state").exists()


def test_hourly_redemptions_count_late_and_repeated_changes_once(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    write_feed(spark, feed, [CHANGES[:2], CHANGES[2:] + CHANGES[:1]])
    redeem.redemptions_per_hour_query(spark, [feed], out).awaitTermination()
    got = rows(spark.read.parquet(redeem.latest_commit(spark, out)))
    assert [(r[0].replace(tzinfo=None), r[1]) for r in got] == [
        (dt.datetime(2025, 1, 1, 3), 1), (dt.datetime(2025, 1, 2, 3), 1), (dt.datetime(2025, 1, 2, 23), 1)]


def test_upsert_latest_change_wins_whatever_the_arrival_order(spark, tmp_path):
    new = change(10, "update", 6, "redeemed", old_state="not_redeemed", at=at(5, 0), cancelled=True)
    old = change(11, "update", 6, "expired", old_state="not_redeemed", at=at(4, 0))
    tie = change(12, "update", 5, "expired", old_state="redeemed", at=at(4, 0))
    tie_low = change(9, "update", 5, "redeemed", old_state="redeemed", at=at(4, 0))
    fresh = change(13, "insert", 70, "not_redeemed", customer_id=None, at=at(4, 0))
    t = golden(spark, reservation_change=[new, old, tie, tie_low, fresh])
    merged = {r.reservation_id: r for r in upsert.reservation_state_upsert(spark, t, output_dir=str(tmp_path / "b")).collect()}
    assert merged[6].state == "redeemed" and merged[6].is_cancelled
    assert merged[5].state == "expired" and merged[70].customer_id is None and len(merged) == 7
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    write_feed(spark, feed, [[new, tie_low]])
    t_stream = golden(spark).replace(reservation_change=spark.read.schema(RESERVATION_CHANGE.struct).parquet(feed))
    t_stream.paths["reservation_change"] = [feed]
    upsert.start_reservation_upsert(spark, t_stream, out, buckets=4).awaitTermination()
    # A stop, then the older change and a redelivery arrive; the query restarts from its checkpoint.
    write_feed(spark, feed, [[new, tie_low], [old, tie, fresh, new]])
    upsert.start_reservation_upsert(spark, t_stream, out, buckets=4).awaitTermination()
    streamed = rows(upsert.current_reservations(spark, out))
    assert streamed == rows(spark.createDataFrame(list(merged.values()), upsert.RESERVATION.struct))
