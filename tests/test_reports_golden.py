"""Report results on the hand-built snapshot, worked out by hand."""

import pytest

from aerobook.plans import reports as R
from tests.golden import golden


@pytest.fixture(scope="module")
def g(spark):
    return golden(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_voyage_occupancy_ordered_by_load_factor(spark, g):
    got = rows(R.voyage_occupancy(spark, g))
    assert [r[:4] for r in got] == [(1, "Alpha", 14, 3), (3, "Alpha", 10, 2), (2, "Beta", 10, 1)]
    assert got[0][4] == pytest.approx(3 / 14, rel=1e-6)
    assert got[1][4] == pytest.approx(0.2) and got[2][4] == pytest.approx(0.1)


def test_voyage_cancellation_rate_omits_voyages_without_cancellation(spark, g):
    assert rows(R.voyage_cancellation_rate(spark, g)) == [(1, 2, 4, 0.5)]


def test_aircraft_type_profit_counts_unsold_flights(spark, g):
    assert rows(R.aircraft_type_profit(spark, g)) == [(2, "M2", "Acme", 2600), (1, "M1", "Acme", 500)]


def test_season_profit_merges_titles_and_sorts_spring_last(spark, g):
    assert rows(R.voyage_season_profit(spark, g)) == [
        ("Alpha", "winter", 1700), ("Alpha", "summer", 400), ("Alpha", "spring", 200), ("Beta", "autumn", 800)]
    calendar = rows(R.voyage_season_profit(spark, g, calendar_order=True))
    assert [r[1] for r in calendar] == ["winter", "spring", "summer", "autumn"]


def test_profit_ranking_counts_each_ticketed_flight_once(spark, g):
    assert rows(R.voyage_profit_ranking(spark, g)) == [(3, "Alpha", 1, 1600), (2, "Beta", 1, 800), (1, "Alpha", 2, 300)]


def test_ticketed_flight_reservations_keeps_duplicates(spark, g):
    got = sorted(rows(R.ticketed_flight_reservations(spark, g)))
    assert got == [(1, "Alpha", 1, 1, 1.0)] * 3 + [(2, "Beta", 1, 1, 1.0)] * 2


def test_overall_cancellation_rate(spark, g):
    [(c, n, share)] = rows(R.overall_cancellation_rate(spark, g))
    assert (c, n) == (2, 6) and share == pytest.approx(1 / 3)


def test_overall_cancellation_rate_is_null_on_empty_table(spark):
    empty = golden(spark, reservation=[])
    assert rows(R.overall_cancellation_rate(spark, empty)) == [(0, 0, None)]


def test_flight_cancellation_rate(spark, g):
    assert sorted(rows(R.flight_cancellation_rate(spark, g))) == [(1, 1, 1, 2, 0.5), (1, 3, 1, 1, 1.0)]


def test_global_cancelled_per_flight_load_collapses_equal_counts(spark, g):
    got = sorted(rows(R.global_cancelled_per_flight_load(spark, g)))
    assert got == [(1, "Alpha", 2, 1, 2.0), (1, "Alpha", 2, 2, 1.0), (2, "Beta", 2, 2, 1.0)]


def test_repeated_rows_count_once(spark):
    from tests.golden import ROWS
    doubled = golden(spark, ticket=ROWS["ticket"] * 2, flight=ROWS["flight"] + ROWS["flight"][:1])
    assert rows(R.voyage_occupancy(spark, doubled))[0][:4] == (1, "Alpha", 14, 3)
    assert rows(R.aircraft_type_profit(spark, doubled))[0] == (2, "M2", "Acme", 2600)


def test_type_and_season_totals_agree_on_valid_data(spark, g):
    by_type = sum(r[3] for r in rows(R.aircraft_type_profit(spark, g)))
    by_season = sum(r[2] for r in rows(R.voyage_season_profit(spark, g)))
    assert by_type == by_season == 3100


def test_results_do_not_depend_on_shuffle_width(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for width in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results.append([sorted(map(tuple, job(spark, sf01).collect()))
                            for job in (R.voyage_occupancy, R.voyage_cancellation_rate, R.voyage_season_profit)])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
