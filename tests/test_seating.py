"""Seats after double sales and cancellations, against serving passengers one by one."""

from collections import Counter, defaultdict

from aerobook.operators.seating import rebook_cancelled_passengers, reseat_passengers
from aerobook.operators.upkeep import cancel_unsold_flights
from aerobook.plans.operations import free_seats_per_flight
from aerobook.sources.snapshots import read_snapshot
from aerobook.tables import Tables
from tests.golden import D, ROWS, golden, ts
from tests.test_upkeep import rows, stored


def test_reseated_passengers(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    moved = {r.ticket_id: r for r in reseat_passengers(spark, t, str(tmp_path / "out")).collect()}
    sizes = {r.aircraft_type_id: r.places_number for r in t.aircraft_type.collect()}
    sizes = {r.aircraft_id: sizes[r.aircraft_type_id] for r in t.aircraft.collect() if r.aircraft_type_id in sizes}
    sizes = {r.flight_id: sizes[r.aircraft_id] for r in t.flight.collect() if r.aircraft_id in sizes}
    held = defaultdict(list)
    for r in sorted(set(t.ticket.collect())):
        if not r.is_returned and r.flight_id in sizes:
            held[r.flight_id].append(r)
    expected = {}
    for flight, tickets in held.items():
        taken, homeless = set(), []
        for r in tickets:
            if 1 <= r.place <= sizes[flight] and r.place not in taken:
                taken.add(r.place)
            else:
                homeless.append(r.ticket_id)
        expected.update({x: n < sizes[flight] - len(taken) for n, x in enumerate(homeless)})
    assert {x: r.seated for x, r in moved.items()} == expected and any(expected.values())
    after = read_snapshot(spark, str(tmp_path / "out"))
    assert after.ticket.count() == t.ticket.count()
    again = {r.ticket_id for r in reseat_passengers(spark, after, str(tmp_path / "again")).collect()}
    assert again == {x for x, seated in expected.items() if not seated}


def check_rebooking(spark, source, out):
    t = Tables.of(spark, source)
    points = {r.voyage_id: (r.departure_point, r.destination_point) for r in t.voyage.collect()}
    flown = {r.flight_id: r for r in t.flight.collect()}
    waiting = cancel_unsold_flights(spark, t, f"{out}/first").collect()
    gone = {r.flight_id for r in spark.read.parquet(f"{out}/first/cancelled_flights.parquet").collect()}
    free = Counter({r.flight_id: r.free for r in free_seats_per_flight(spark, t).collect() if r.flight_id not in gone})
    route = lambda f: points.get(flown[f].voyage_id)
    expected = {}
    for r in sorted(waiting, key=lambda r: (r.departure_datetime, r.reservation_id)):
        options = [(flown[f].departure_datetime, f) for f, n in free.items() if n > 0 and route(f) and route(f) == route(r.flight_id)
                   and flown[f].departure_datetime > r.departure_datetime]
        at, flight = min(options, default=(None, None))
        free[flight] -= flight is not None
        expected[r.reservation_id] = (r.customer_id, r.flight_id, flight, at)
    got = {r[0]: tuple(r)[1:] for r in rebook_cancelled_passengers(spark, t, f"{out}/out").collect()}
    assert got == expected
    after = read_snapshot(spark, f"{out}/out")
    assert after.reservation.count() == t.reservation.count()
    assert rebook_cancelled_passengers(spark, after, f"{out}/again").count() == 0
    return got


def test_rebooked_passengers_on_stored_tables(spark, sf01, tmp_path):
    check_rebooking(spark, sf01, tmp_path)


def test_rebooked_passengers_wait_for_free_seats(spark, tmp_path):
    """Two flights of four seats with one or three sold, and three flights that sold nothing."""
    flights = [(1, 1, 1, 1, ts(2021, 1, 1)), (2, 1, 1, 1, ts(2021, 1, 3)), (3, 1, 1, 1, ts(2021, 1, 3)), (4, 1, 1, 1, ts(2021, 1, 5)),
               (5, 1, 1, 1, ts(2021, 1, 9)), (6, 2, 1, 1, ts(2021, 1, 1)), (7, 99, 1, 1, ts(2021, 1, 1))]
    tickets = [(i, 1, 3, None, i, D, False) for i in (1, 2, 3)] + [(i, 1, 4, None, i, D, False) for i in (4,)]
    open_ones = [(i, None, f, False, "odd") for i, f in enumerate([2, 1, 1, 2, 1, 1, 5, 6, 7, 2], 10)]
    source = stored(spark, tmp_path / "in", flight=flights, ticket=tickets, reservation=open_ones + open_ones[:2])
    got = check_rebooking(spark, source, tmp_path)
    assert sorted(str(r[2]) for r in got.values()) == ["3", "4", "4", "4"] + ["None"] * 6
