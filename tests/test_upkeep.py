"""Jobs that keep the booking tables in order, checked against results worked out by hand."""

import datetime as dt
from collections import defaultdict

from aerobook.operators import scheduling, upkeep
from aerobook.plans import nightly
from aerobook.sources import routes
from aerobook.sources.snapshots import read_snapshot
from aerobook.tables import Tables
from tests.golden import D, ROWS, change, golden, ts


def stored(spark, folder, **overrides) -> str:
    """The hand-built snapshot as Parquet files."""
    t = golden(spark, **overrides)
    for name in {**ROWS, **overrides}:
        t[name].write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_unsold_flights_take_their_open_reservations_along(spark, tmp_path):
    source = stored(spark, tmp_path / "in", reservation=ROWS["reservation"] + [(7, None, 3, False, "odd")] * 2)
    got = rows(upkeep.cancel_unsold_flights(spark, source, str(tmp_path / "out")))
    assert got == [(7, 3, None, ts(2021, 7, 10))]
    after = read_snapshot(spark, str(tmp_path / "out"))
    assert rows(after.reservation) == rows(golden(spark, reservation=ROWS["reservation"] + [(7, None, 3, True, "odd")] * 2).reservation)
    assert rows(upkeep.cancel_unsold_flights(spark, after, str(tmp_path / "again"))) == []


def test_merged_passengers_keep_first_known_values(spark, tmp_path):
    source = stored(spark, tmp_path / "in", ticket=ROWS["ticket"] + [(7, None, 1, None, 3, D, False), (8, 77, 1, None, 4, D, False)])
    merged = rows(upkeep.merge_duplicate_passengers(spark, source, str(tmp_path / "out")))
    assert merged == [(1, "Ivanov", "Иван", "NULL", 1, 1, "+79000000001"), ROWS["passenger"][1]]
    after = read_snapshot(spark, str(tmp_path / "out"))
    owners = {r.ticket_id: r.customer_id for r in after.ticket.collect()}
    assert owners == {1: 1, 2: 1, 3: 2, 4: 1, 5: 1, 6: 2, 7: None, 8: 77}
    assert rows(upkeep.merge_duplicate_passengers(spark, after, str(tmp_path / "again"))) == merged


def test_history_has_one_version_per_real_change(spark):
    at = lambda hour: dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc)
    feed = [change(3, "update", 1, "redeemed", at=at(3)), change(1, "insert", 1, "not_redeemed", at=at(1)),
            change(2, "update", 1, "not_redeemed", at=at(2)), change(4, "update", 1, "redeemed", at=at(4), place=None),
            change(5, "update", 1, "redeemed", at=at(5), place=None), change(4, "update", 1, "redeemed", at=at(4), place=None)]
    got = upkeep.reservation_history(spark, golden(spark, reservation_change=feed)).orderBy("version").collect()
    assert [(r.version, r.state, r.place) for r in got] == [(1, "not_redeemed", 1), (2, "redeemed", 1), (3, "redeemed", None)]
    assert [r.valid_to for r in got] == [got[1].valid_from, got[2].valid_from, None]


def test_next_quarter_equals_one_by_one_planning(spark, sf01):
    t = Tables(spark, sf01)
    kinds = {r.voyage_id: r.aircraft_type_id for r in t.voyage.collect()}
    free = defaultdict(int)
    fleet = defaultdict(int)
    for r in t.aircraft.collect():
        fleet[r.aircraft_type_id] += 1
    flown = {(r.departure_datetime, r.flight_id, r.voyage_id) for r in t.flight.collect()}
    last = max(flown)[0]
    month = (last.month - 1) // 3 * 3 + 3
    begin = dt.datetime(last.year + month // 12, month % 12 + 1, 1)
    end = dt.datetime(begin.year + (begin.month + 2) // 12, (begin.month + 2) % 12 + 1, 1)
    planned, taken = set(), set()
    for old, flight, voyage in sorted(flown):
        new = old + dt.timedelta(364)
        day = new.date()
        if begin <= new < end and voyage in kinds and (voyage, day) not in taken and free[kinds[voyage], day] < fleet[kinds[voyage]]:
            taken.add((voyage, day))
            free[kinds[voyage], day] += 1
            planned.add((flight, voyage, new))
    got = scheduling.plan_next_quarter(spark, sf01).collect()
    assert planned and {(r.source_flight_id, r.voyage_id, r.departure_datetime) for r in got} == planned
    assert len({(r.aircraft_id, r.departure_datetime.date()) for r in got}) == len(got)
    types = {r.aircraft_id: r.aircraft_type_id for r in t.aircraft.collect()}
    assert all(types[r.aircraft_id] == kinds[r.voyage_id] for r in got)


def test_route_files_load_whole_or_not_at_all(spark, tmp_path):
    # Made-up deliveries, some of them damaged on purpose.
    good = r"A\, B,x\\,y\nz,100,2020-01-01,1" + "\n" + r' "q" ,NULL,,200,2020-01-02,2'
    quoted = '"a, ""b""","line\nbreak","",5,2020-01-01,3\n'
    bad = {
        3: ("text", r"\N,x,y,1,2020-01-01,1", "null_value"), 4: ("csv", ",x,y,1,2020-01-01,1\n", "null_value"),
        5: ("csv", '"open,x,y,1,2020-01-01,1\n', "unclosed_quote"), 6: ("text", "x,y,1,2020-01-01,1\n" + good, "field_count"),
        7: ("text", "t,x,y,12 km,2020-01-01,1\n", "type:max_flight_range"), 8: ("csv", "t,x,y,1,2020-02-30,1\n", "type:created_at"),
        9: ("csv", "t,x,y,1,2020-01-01,99\n", "unknown_aircraft_type"), 10: ("text", "Ж" * 65 + ",x,y,1,2020-01-01,1\n", "length:title")}
    source = stored(spark, tmp_path / "in", route_file=[(1, "text", good), (2, "csv", quoted), *((i, f, c) for i, (f, c, _) in bad.items())])
    got = rows(routes.import_route_files(spark, source, str(tmp_path / "out")))
    assert got == [(1, 1, "A, B", "x\\", "y\nz", 100, D, 1), (1, 2, ' "q" ', "NULL", "", 200, dt.date(2020, 1, 2), 2),
                   (2, 1, 'a, "b"', "line\nbreak", "", 5, D, 3)]
    assert dict(rows(spark.read.parquet(str(tmp_path / "out/refused_files.parquet")))) == {i: why for i, (_, _, why) in bad.items()}
    assert [r[0] for r in read_snapshot(spark, str(tmp_path / "out")).voyage.orderBy("voyage_id").collect()] == [1, 2, 3, 4, 5, 6, 7]


def test_nightly_run_passes_each_step_on(spark, tmp_path):
    source = stored(spark, tmp_path / "in", reservation=ROWS["reservation"] + [(7, 1, 1, False, "not_redeemed")],
                    reservation_change=[change(1, "update", 6, "redeemed", "not_redeemed", place=2)] * 2)
    want = [(1, 3, 3, 5, 2, 2), (2, 1, 2, 2, 0, 0), (3, 1, 2, 0, 0, 0), (4, 0, 0, 0, 0, 0)]
    assert rows(nightly.nightly_booking_run(spark, source, str(tmp_path / "out"))) == want
    assert rows(nightly.nightly_booking_run(spark, source, str(tmp_path / "again"))) == want
    assert spark.read.parquet(str(tmp_path / "out/reports/voyage_occupancy")).count() > 0
