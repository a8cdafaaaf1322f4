"""Streams over feeds stored in every way a table can be, strict payloads, and empty tables."""

import pytest

from aerobook.operators import bookings, integrity
from aerobook.schema import SPECS
from aerobook.sources import layout
from aerobook.sources.snapshots import SnapshotWriter
from aerobook.streaming import redeem, requests, upsert
from aerobook.tables import Tables
from tests.helpers import bag, spark_rows

FEEDS = ["reservation_change", "booking_request"]
STREAMS = [(redeem.stream_tickets_on_redeem, redeem.tickets_on_redeem),
           (upsert.stream_reservation_state_upsert, upsert.reservation_state_upsert),
           (requests.stream_booking_requests, bookings.apply_booking_requests)]


def stored(spark, t, kind, folder):
    """The tables with both feeds stored in two part files, two folders or a committed snapshot."""
    if kind == "file":
        return t
    writer = SnapshotWriter(spark, t, f"{folder}/snapshot")
    paths = dict(t.paths)
    for name in FEEDS:
        halves = t[name].repartition(2)
        if kind == "snapshot":
            writer.replace(name, halves)
        else:
            paths[name] = [f"{folder}/{name}"] if kind == "folder" else [f"{folder}/{name}/{i}" for i in (0, 1)]
            key = SPECS[name].id_column
            if kind == "folder":
                halves.write.parquet(paths[name][0])
            else:
                for i, path in enumerate(paths[name]):
                    t[name].where(f"{key} % 2 = {i}").write.parquet(path)
    if kind == "snapshot":
        return writer.commit()
    frames = {n: spark.read.schema(SPECS[n].struct).parquet(*paths[n]) for n in FEEDS}
    return Tables(spark, t.root, frames, paths)


@pytest.mark.parametrize("kind", ["file", "folder", "folders", "snapshot"])
def test_streams_read_the_whole_feed(spark, sf001, tmp_path, kind):
    t = stored(spark, Tables(spark, sf001), kind, tmp_path)
    for stream, batch in STREAMS:
        assert bag(spark_rows(stream(spark, t))) == bag(spark_rows(batch(spark, sf001))), stream.__name__
    hours = redeem.stream_redemptions_per_hour(spark, t).agg({"redemptions": "sum"}).first()[0]
    both = redeem.tickets_on_redeem(spark, sf001).count() + redeem.rejected_redemptions(spark, sf001).count()
    assert hours == both


# Made-up payloads: one whole object each, or an object with something wrong behind or inside it.
WHOLE = ['{"a": "3"}', ' {"a": 3}\n', '{"a": {"b": [1, "}"]}}\t', "{}"]
BROKEN = ['{"a": 3}}', '{"a": 3} junk}', '{"a": 3}{"x": 1}', '{"a": 3}]', '{"a": 3}],[{"a": 3}', '{"a": 3},{"a": 3}', '{"a": 3},"b":{}',
          "{'a': 3}", '{"a": 3', "[1]", "3", "", "null", None]


def test_payloads_are_whole_objects(spark):
    df = spark.createDataFrame([(x, True) for x in WHOLE] + [(x, False) for x in BROKEN], "text string, good boolean")
    parsed = bookings._json_fields(df["text"], ["a"])
    wrong = df.where(bookings._is_object(df["text"], parsed) != df["good"]).collect()
    assert not wrong
    numbers = spark.createDataFrame([("3",), ("-4",), ("3\n",), ("+3",), ("3.0",)], "n string")
    assert [r[0] for r in numbers.select(bookings._as_int(numbers["n"], "int")).collect()] == [3, -4, None, None, None]


@pytest.mark.parametrize("name", ["flight", "reservation", "ticket", "reservation_change"])
def test_jobs_survive_an_empty_table(spark, sf001, tmp_path, name):
    t = Tables(spark, sf001)
    frame = t[name].limit(0)
    frame.write.parquet(f"{tmp_path}/empty")
    t = Tables(spark, sf001, {name: spark.read.schema(frame.schema).parquet(f"{tmp_path}/empty")}, {name: [f"{tmp_path}/empty"]})
    assert integrity.quarantine_invalid_rows(spark, t).count() == 8
    assert (layout.partition_flights_by_month(spark, t).count() == 0) == (name == "flight")
    merged = upsert.stream_reservation_state_upsert(spark, t)
    assert bag(spark_rows(merged)) == bag(spark_rows(upsert.reservation_state_upsert(spark, t)))
