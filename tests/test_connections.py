"""Onward journeys and overlapping seat holds on made-up rows that the stored tables hold few of."""

import datetime as dt
import random

from aerobook.operators import connections
from aerobook.plans import audits
from tests.conftest import duck_over
from tests.golden import D, change, ts
from tests.helpers import assert_same_bag, shuffled_rows
from tests.test_upkeep import rows, stored

UTC = dt.timezone.utc


def test_dense_timetable_matches_listing_every_journey(spark, tmp_path):
    """Routes among five points, a loop and a route of no length among them, with several flights a day."""
    rng = random.Random(7)
    voyages = [(i, "odd", rng.choice("ABCDE"), rng.choice("ABCDE"), rng.choice([0, 450, 900, 9000, 90000, 200000, -1]), D, 1)
               for i in range(1, 25)]
    flights = [(i, rng.randint(1, 26), 1, 1, ts(2021, 1, 1, 0) + dt.timedelta(minutes=30 * rng.randint(0, 700)))
               for i in range(1, 61)]
    source = stored(spark, tmp_path, voyage=voyages + voyages[:5], flight=flights + flights[:9])
    got = connections.onward_journeys(spark, source)
    assert got.agg({"legs": "max"}).first()[0] > 3
    assert_same_bag(got, duck_over(source), connections.ONWARD_JOURNEYS_SQL)


def test_fewest_flights_among_equal_arrivals(spark, tmp_path):
    """From A, B is reached early by two flights and late by one; both catch the same flight to D."""
    voyages = [(1, "odd", "A", "B", 9000, D, 1), (2, "odd", "A", "C", 0, D, 1), (3, "odd", "C", "B", 0, D, 1),
               (4, "odd", "B", "D", 900, D, 1), (5, "odd", "A", "A", 0, D, 1)]
    flights = [(1, 5, 1, 1, ts(2021, 1, 1, 0)), (2, 1, 1, 1, ts(2021, 1, 1, 1)), (3, 2, 1, 1, ts(2021, 1, 1, 1)),
               (4, 3, 1, 1, ts(2021, 1, 1, 2)), (5, 4, 1, 1, ts(2021, 1, 1, 12))]
    got = {tuple(r) for r in connections.onward_journeys(spark, stored(spark, tmp_path, voyage=voyages, flight=flights)).collect()}
    assert {r for r in got if r[0] == 1} == {(1, "B", ts(2021, 1, 1, 2), 3), (1, "C", ts(2021, 1, 1, 1), 2),
                                            (1, "D", ts(2021, 1, 1, 13), 3)}
    assert (3, "D", ts(2021, 1, 1, 13), 3) in got


def test_busy_points_shuffle_few_rows_per_flight(spark, tmp_path):
    """Every point is reached from every other within the week; ways through each of them aren't formed one by one."""
    points = range(20)
    pairs = [(a, b) for a in points for b in points if a != b]
    source = stored(spark, tmp_path, voyage=[(i, "odd", f"P{a}", f"P{b}", 900, D, 1) for i, (a, b) in enumerate(pairs)],
                    flight=[(i, i % len(pairs), 1, 1, ts(2021, 1, 1, 0) + dt.timedelta(minutes=7 * i)) for i in range(2 * len(pairs))])
    rows_out = []
    shuffled = shuffled_rows(spark, lambda: rows_out.append(connections.onward_journeys(spark, source).count()))
    assert rows_out[0] > 10 * 2 * len(pairs)
    assert shuffled < 10 * 2 * len(pairs)


def test_no_flights_give_no_journeys(spark, tmp_path):
    assert rows(connections.onward_journeys(spark, stored(spark, tmp_path, flight=[]))) == []


def test_overlapping_holds_match_comparing_all_pairs(spark, tmp_path):
    """Few seats and times, so that holds touch, enclose each other, end and start again."""
    rng = random.Random(3)
    feed = [change(i, "update", rng.randint(1, 12), rng.choice(["redeemed", "not_redeemed", "expired", "Redeemed"]),
                   place=rng.choice([1, 1, 2, None]), cancelled=rng.random() < 0.2,
                   at=dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(hours=rng.randint(0, 60)))
            for i in range(150)]
    source = stored(spark, tmp_path, reservation_change=feed + feed[::7])
    got = audits.overlapping_seat_holds(spark, source)
    assert got.where("overlap_to IS NULL").count() and got.where("overlap_to IS NOT NULL").count()
    assert_same_bag(got, duck_over(source), audits.OVERLAPPING_SEAT_HOLDS_SQL)
