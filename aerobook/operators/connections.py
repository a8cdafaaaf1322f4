"""Timetable search: where passengers of a flight can get by changing planes.

A journey lasts a week at most, so the timetable is split by week: the flights that leave in a week need only
that week's and the next week's flights. Each week is read once, latest departure first, by as many tasks as its
destinations fill; no pairs of flights are formed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.plans.common import flights
from aerobook.tables import Tables

SECONDS_PER_KM = 4  # 900 km/h
CHANGE_MINUTES = 60
JOURNEY_DAYS = 7
# Destinations that one task follows at a time; its memory is that of a week's flights times these.
BLOCK_POINTS = 64
MICROS = 1_000_000
# Arrival and number of flights share one integer, so the smallest is the earliest arrival with the fewest flights.
LEGS = 1024
NEVER = 2 ** 62


def timetable(t: Tables) -> DataFrame:
    """Flights of known voyages with their points, departure (``departs``) and landing (``lands``)."""
    routes = (t.rows("voyage", "voyage_id", "departure_point", "destination_point", "max_flight_range")
              .where("max_flight_range >= 0"))
    flown = F.make_dt_interval(secs=F.col("max_flight_range").cast("bigint") * SECONDS_PER_KM)
    return (flights(t, "voyage_id", "departure_datetime").join(routes, "voyage_id")
            .select("flight_id", F.col("departure_point").alias("origin"), F.col("destination_point").alias("destination"),
                    F.col("departure_datetime").alias("departs"), (F.col("departure_datetime") + flown).alias("lands"))
            .where(F.col("lands") <= F.col("departs") + F.make_dt_interval(days=F.lit(JOURNEY_DAYS))))


def journeys_of_week(week: pa.Table) -> pa.Table:
    """Earliest arrivals of the flights marked ``starts`` at the points marked ``followed``.

    Later departures come first, so the best ways on from where a flight lands are known when it is read: for
    each point, the best arrivals of all who are there in time for its k latest departures.
    """
    week = week.sort_by([("departs", "descending")])
    targets = pc.unique(week["destination"].filter(week["followed"]))
    target = pc.fill_null(pc.index_in(week["destination"], value_set=targets), -1).to_pylist()
    first = week["departs"][-1].cast(pa.int64()).as_py()
    departs, lands = (week[c].cast(pa.int64()).to_numpy() - first for c in ("departs", "lands"))
    starting = np.flatnonzero(week["starts"].to_numpy())
    arrivals = np.full((len(starting), len(targets)), NEVER)
    row_of = dict(zip(starting.tolist(), arrivals))
    nowhere = np.full(len(targets), NEVER)
    onward = defaultdict(lambda: ([], [nowhere]))  # by point: departures, latest first, and the arrivals they allow
    change = CHANGE_MINUTES * 60 * MICROS
    for i, (leaves, left, lies, landed) in enumerate(zip(week["origin"].to_pylist(), departs.tolist(),
                                                         week["destination"].to_pylist(), lands.tolist())):
        times, best = onward[lies]
        reached = best[bisect_right(times, -(landed + change))] + 1
        if target[i] >= 0:
            reached[target[i]] = landed * LEGS + 1
        if i in row_of:
            row_of[i][:] = reached
        times, best = onward[leaves]
        times.append(-left)
        best.append(np.minimum(best[-1], reached))
    latest = departs[starting] + JOURNEY_DAYS * 24 * 3600 * MICROS
    flight, point = np.nonzero(arrivals // LEGS <= latest[:, None])
    found = arrivals[flight, point]
    starts = week.take(starting[flight])
    out = pa.table({"flight_id": starts["flight_id"], "destination": targets.take(pa.array(point)),
                    "arrival": pa.array(found // LEGS + first).cast(week.schema.field("departs").type),
                    "legs": pa.array((found % LEGS).astype("int32"))})
    return out.filter(pc.not_equal(starts["origin"], out["destination"]))


def onward_journeys(spark, source) -> DataFrame:
    """Every point that passengers of a flight can reach within a week, the earliest arrival and the fewest flights for it.

    A change takes an hour at least. The point that the flight left from is no destination, though journeys
    may lead through it. Each flight is sent to the week it leaves in, where journeys start with it, and to the
    week before, where they go on with it; once for each block of destinations.
    """
    t = Tables.of(spark, source)
    blocks = t.voyage.select("destination_point").distinct().count() // BLOCK_POINTS + 1
    week = F.floor(F.unix_date(F.col("departs").cast("date")) / F.lit(JOURNEY_DAYS))
    sent = (timetable(t).where("origin IS NOT NULL AND destination IS NOT NULL")
            .select("*", week.alias("own_week"), F.explode(F.array(week, week - 1)).alias("week"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
            .select("flight_id", "origin", "destination", "departs", "lands", "week", "block",
                    (F.col("week") == F.col("own_week")).alias("starts"),
                    (F.pmod(F.hash("destination"), F.lit(blocks)) == F.col("block")).alias("followed")))
    return sent.groupBy("week", "block").applyInArrow(
        journeys_of_week, "flight_id bigint, destination string, arrival timestamp_ntz, legs int")


ONWARD_JOURNEYS_SQL = """
WITH RECURSIVE f AS (
  SELECT DISTINCT flight_id, departure_point AS origin, destination_point AS destination, departure_datetime AS departs,
         departure_datetime + to_seconds(4 * v.max_flight_range::BIGINT) AS lands
  FROM flight JOIN voyage v USING (voyage_id) WHERE v.max_flight_range >= 0),
j AS (
  SELECT *, 1 AS legs FROM f WHERE lands <= departs + INTERVAL 7 DAY
  UNION
  SELECT j.flight_id, j.origin, f.destination, j.departs, f.lands, j.legs + 1
  FROM j JOIN f ON f.origin = j.destination AND f.departs >= j.lands + INTERVAL 1 HOUR AND f.lands <= j.departs + INTERVAL 7 DAY)
SELECT flight_id, destination, min(lands) AS arrival, arg_min(legs, (lands, legs)) AS legs
FROM j WHERE destination <> origin GROUP BY flight_id, destination
"""
