"""Comparison helpers shared by the tests."""

import json
import math
from collections import Counter
from datetime import datetime
from pathlib import Path


def norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 5)
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone().replace(tzinfo=None)  # local time, as Spark collects timestamps
    if isinstance(value, list):
        return tuple(norm(v) for v in value)
    return value


def bag(rows):
    return Counter(tuple(norm(v) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_bag(df, con, sql):
    got = bag(spark_rows(df))
    want = bag(con.execute(sql).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def shuffled_rows(spark, run):
    """Rows that the tasks started by ``run()`` wrote to shuffles, from the session's event log."""
    bus = spark.sparkContext._jsc.sc().listenerBus()
    bus.waitUntilEmpty(30_000)
    log = next(Path(spark.conf.get("spark.eventLog.dir").removeprefix("file://")).glob(f"{spark.sparkContext.applicationId}*"))
    before = log.stat().st_size
    run()
    bus.waitUntilEmpty(30_000)
    with log.open() as lines:
        lines.seek(before)
        ended = [json.loads(x) for x in lines if x.startswith('{"Event":"SparkListenerTaskEnd"')]
    return sum(x["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"] for x in ended)
