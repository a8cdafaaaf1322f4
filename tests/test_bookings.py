"""Booking operations on the hand-built snapshot; all requests are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from aerobook.operators import bookings as B
from aerobook.sources.snapshots import SnapshotWriter, read_snapshot
from aerobook.tables import Tables
from tests.golden import golden, request
from tests.test_upkeep import stored


def snapshot(spark, requests):
    return golden(spark, booking_request=requests)


def by_id(df, key):
    return {r[key]: r for r in df.collect()}


def test_return_tickets_marks_tickets_and_cancels_reservations(spark, tmp_path):
    t = snapshot(spark, [request(1, "return_ticket", ticket_id=1), request(2, "return_ticket", ticket_id=1),
                         request(3, "return_ticket", ticket_id=5), request(4, "return_ticket", ticket_id=99),
                         request(5, "return_ticket")])
    tickets = by_id(B.return_tickets(spark, t, output_dir=str(tmp_path / "a")), "ticket_id")
    assert len(tickets) == 6
    assert {k for k, r in tickets.items() if r.is_returned} == {1, 2, 5}
    snap = read_snapshot(spark, str(tmp_path / "a"))
    res = by_id(snap.reservation, "reservation_id")
    assert len(res) == 6 and res[1].is_cancelled and res[1].state == "redeemed"
    assert {k for k, r in res.items() if r.is_cancelled} == {1, 2, 4}


def test_return_tickets_twice_changes_nothing_more(spark, tmp_path):
    t = snapshot(spark, [request(1, "return_ticket", ticket_id=1)])
    first = B.return_tickets(spark, t, output_dir=str(tmp_path / "a"))
    again = read_snapshot(spark, str(tmp_path / "a")).replace(booking_request=t.booking_request)
    second = B.return_tickets(spark, again, output_dir=str(tmp_path / "b"))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_cancel_reservations_status_zero_even_for_unknown(spark, tmp_path):
    t = snapshot(spark, [request(1, "cancel_reservation", reservation_id=3),
                         request(2, "cancel_reservation", reservation_id=99)])
    res = by_id(B.cancel_reservations(spark, t, output_dir=str(tmp_path / "c")), "reservation_id")
    assert res[3].is_cancelled and len(res) == 6
    status = spark.read.parquet(str(tmp_path / "c" / "status.parquet")).collect()
    assert sorted(map(tuple, status)) == [(1, 0), (2, 0)]


PAYLOADS = {
    1: '{"customer_id":1,"flight_id":4,"reservation_id":6,"place":"2"}',
    2: '{"customer_id":1,"flight_id":4,"place":3}',
    3: '{"customer_id":1,"flight_id":4,"reservation_id":6}',
    4: '{"customer_id":1,"flight_id":4,"reservation_id":6,"place":1.5}',
    5: '{"customer_id":1,"flight_id":99,"place":1}',
    6: '{"customer_id":1,"flight_id":4,"reservation_id":"x","place":1}',
    7: '{"customer_id":1,"flight_id":4,"pla',
    8: "{'customer_id':1,'flight_id':4,'place':1}",
    9: '{"customer_id":null,"flight_id":4,"place":1}',
    10: '{"customer_id":"-1","flight_id":4,"place":1}',
    11: '{"customer_id":1,"flight_id":4,"reservation_id":null,"place":4,"extra":true}',
    12: '[{"customer_id":1,"flight_id":4,"place":1}]',
}


def test_issue_tickets_statuses_and_ids(spark, tmp_path):
    reqs = [request(i, "issue_ticket", payload=p) for i, p in PAYLOADS.items()]
    t = snapshot(spark, reqs)
    got = by_id(B.issue_tickets(spark, t, as_of="2025-02-01", output_dir=str(tmp_path / "i")), "request_id")
    assert {k for k, r in got.items() if r.status == 0} == {1, 2, 11}
    assert (got[1].ticket_id, got[2].ticket_id, got[11].ticket_id) == (7, 8, 9)
    assert got[1].place == 2 and got[1].reservation_id == 6 and got[2].reservation_id is None
    assert got[1].bought_at == dt.date(2025, 2, 1) and got[1].is_returned is False
    assert got[4].ticket_id is None and got[4].status == -1
    after = read_snapshot(spark, str(tmp_path / "i"))
    assert after.ticket.count() == 9 and after.top_ids == {"ticket": 9}


def test_snapshots_state_their_highest_ticket(spark, tmp_path):
    """Later jobs number tickets from the manifest, whatever the jobs between them changed."""
    log = [request(1, "issue_ticket", payload=PAYLOADS[1]), request(2, "return_ticket", ticket_id=1)]
    t = Tables(spark, stored(spark, tmp_path / "in", booking_request=log))
    for job, top in ((B.issue_tickets, 7), (B.return_tickets, 7), (B.apply_booking_requests, 8), (B.reschedule_flights, 8),
                     (B.issue_tickets, 9)):
        job(spark, t, output_dir=str(tmp_path / f"{job.__name__}{top}"))
        t = read_snapshot(spark, str(tmp_path / f"{job.__name__}{top}"))
        assert t.top_ids == {"ticket": top} and t.ticket.agg({"ticket_id": "max"}).first()[0] == top
    w = SnapshotWriter(spark, t, str(tmp_path / "fewer"))
    w.replace("ticket", t.ticket.where("ticket_id < 5"))
    assert w.commit().top_ids == {}


def test_issue_ticket_groups_all_or_nothing(spark, tmp_path):
    good = ['{"flight_id":4,"place":5}', '{"flight_id": 4, "place": "6"}']
    reqs = [request(1, "buy_group", customer_id=2, tickets=good),
            request(2, "buy_group", customer_id=2, tickets=['{"flight_id":4,"place":7}', '{"flight_id":99,"place":1}']),
            request(3, "buy_group", customer_id=2, tickets=[]),
            request(4, "buy_group", customer_id=2, tickets=None),
            request(5, "buy_group", customer_id=None, tickets=good),
            request(6, "buy_group", customer_id=42, tickets=good)]
    t = snapshot(spark, reqs)
    got = sorted(map(tuple, B.issue_ticket_groups(spark, t, as_of="2025-02-01", output_dir=str(tmp_path / "g")).collect()))
    assert got == [(1, 0, 2), (2, -1, 0), (3, 0, 0), (4, -1, 0), (5, -1, 0), (6, -1, 0)]
    new = read_snapshot(spark, str(tmp_path / "g")).ticket.where(F.col("ticket_id") > 6).collect()
    assert sorted((r.ticket_id, r.customer_id, r.place, r.reservation_id) for r in new) == [(7, 2, 5, None), (8, 2, 6, None)]


def test_reschedule_latest_request_wins(spark, tmp_path):
    t1, t2 = dt.datetime(2021, 2, 1, 8, 0), dt.datetime(2021, 3, 1, 9, 0)
    t = snapshot(spark, [request(2, "reschedule_flight", flight_id=1, new_departure=t2),
                         request(1, "reschedule_flight", flight_id=1, new_departure=t1),
                         request(3, "reschedule_flight", flight_id=2),
                         request(4, "reschedule_flight", flight_id=99, new_departure=t1)])
    flights = by_id(B.reschedule_flights(spark, t, output_dir=str(tmp_path / "r")), "flight_id")
    assert flights[1].departure_datetime == t2 and len(flights) == 5
    assert flights[2].departure_datetime == dt.datetime(2021, 4, 10, 10, 0)


def test_affected_customers(spark):
    when = dt.datetime(2021, 2, 1, 8, 0)
    t = snapshot(spark, [request(1, "reschedule_flight", flight_id=1, new_departure=when),
                         request(2, "reschedule_flight", flight_id=3, new_departure=when)])
    assert sorted(map(tuple, B.affected_customers(spark, t).collect())) == [(1, 1), (1, 2), (1, 3)]


def test_apply_booking_requests_matches_single_operations(spark, tmp_path):
    when = dt.datetime(2021, 2, 1, 8, 0)
    reqs = [request(1, "return_ticket", ticket_id=1), request(2, "cancel_reservation", reservation_id=3),
            request(3, "issue_ticket", payload=PAYLOADS[2]),
            request(4, "buy_group", customer_id=2, tickets=['{"flight_id":4,"place":5}']),
            request(5, "reschedule_flight", flight_id=1, new_departure=when),
            request(6, "reschedule_flight", flight_id=2), request(7, "upgrade_seat", ticket_id=1),
            request(8, "issue_ticket", payload=PAYLOADS[7])]
    t = snapshot(spark, reqs)
    out = str(tmp_path / "all")
    status = sorted(map(tuple, B.apply_booking_requests(spark, t, as_of="2025-02-01", output_dir=out).collect()))
    assert status == [(1, "return_ticket", 0), (2, "cancel_reservation", 0), (3, "issue_ticket", 0),
                      (4, "buy_group", 0), (5, "reschedule_flight", 0), (6, "reschedule_flight", -1),
                      (7, "upgrade_seat", -1), (8, "issue_ticket", -1)]
    snap = read_snapshot(spark, out)
    tickets = by_id(snap.ticket, "ticket_id")
    assert tickets[1].is_returned and tickets[7].customer_id == 1
    assert tickets[8].customer_id == 2 and len(tickets) == 8
    res = by_id(snap.reservation, "reservation_id")
    assert res[1].is_cancelled and res[3].is_cancelled
    assert by_id(snap.flight, "flight_id")[1].departure_datetime == when
    rerun = sorted(map(tuple, B.apply_booking_requests(spark, t, as_of="2025-02-01", output_dir=out).collect()))
    assert rerun == status
    assert read_snapshot(spark, out).ticket.count() == 8


def test_issue_statuses_match_python_rules(spark, sf01):
    """Statuses of issue_ticket requests in the log against a plain-Python reading of the rules."""
    import json
    import re
    t = Tables(spark, sf01)
    customers = {r[0] for r in t.passenger.select("customer_id").distinct().collect()}
    flights = {r[0] for r in t.flight.select("flight_id").distinct().collect()}
    reservations = {r[0] for r in t.reservation.select("reservation_id").distinct().collect()}

    def as_int(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, int):
            return v
        if isinstance(v, str) and re.fullmatch(r"-?[0-9]+", v):
            return int(v)
        return None

    def status(payload):
        try:
            obj = json.loads(payload)
        except (TypeError, ValueError):
            return -1
        if not isinstance(obj, dict):
            return -1
        c, f, p = (as_int(obj.get(k)) for k in ("customer_id", "flight_id", "place"))
        if c is None or f is None or p is None or c not in customers or f not in flights:
            return -1
        if "reservation_id" in obj and obj["reservation_id"] is not None:
            r = as_int(obj["reservation_id"])
            if r is None or r not in reservations:
                return -1
        return 0

    want = {r.request_id: status(r.payload)
            for r in t.booking_request.where(F.col("op") == "issue_ticket").collect()}
    got = {r.request_id: r.status for r in B.issue_tickets(spark, sf01).collect()}
    assert got == want


def test_booking_stream_equals_batch_across_a_restart(spark, tmp_path):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from aerobook.schema import BOOKING_REQUEST
    from aerobook.streaming import requests as S

    when = dt.datetime(2021, 2, 1, 8, 0)
    reqs = [request(1, "return_ticket", ticket_id=1), request(2, "issue_ticket", payload=PAYLOADS[2]),
            request(3, "buy_group", customer_id=2, tickets=['{"flight_id":4,"place":5}', '{"flight_id":4,"place":6}']),
            request(4, "cancel_reservation", reservation_id=3), request(5, "reschedule_flight", flight_id=1, new_departure=when),
            request(6, "issue_ticket", payload=PAYLOADS[1]), request(7, "upgrade_seat")]
    feed = tmp_path / "requests"
    os.makedirs(feed)
    arrow_schema = spark.createDataFrame([], BOOKING_REQUEST.struct).toArrow().schema

    def land(i, rows):
        pq.write_table(pa.Table.from_pylist([dict(zip(BOOKING_REQUEST.column_names, r)) for r in rows],
                                            schema=arrow_schema), str(feed / f"part{i}.parquet"))

    base = golden(spark)
    t = base.replace(booking_request=spark.createDataFrame(reqs, BOOKING_REQUEST.struct))
    t.paths["booking_request"] = [str(feed)]
    out = str(tmp_path / "stream")
    land(0, reqs[:3])
    S.start_booking_stream(spark, t, out, as_of="2025-02-01").awaitTermination()
    land(1, reqs[3:])
    S.start_booking_stream(spark, t, out, as_of="2025-02-01").awaitTermination()
    S.start_booking_stream(spark, t, out, as_of="2025-02-01").awaitTermination()
    streamed = sorted(map(tuple, S.booking_stream_statuses(spark, out).collect()))
    batch_out = str(tmp_path / "batch")
    batch = sorted(map(tuple, B.apply_booking_requests(spark, t, as_of="2025-02-01", output_dir=batch_out).collect()))
    assert streamed == batch
    current = S.compact_booking_stream(spark, t, out, str(tmp_path / "compacted"))
    expected = read_snapshot(spark, batch_out)
    for name in ("ticket", "reservation", "flight"):
        assert sorted(map(tuple, current[name].collect())) == sorted(map(tuple, expected[name].collect()))


def test_cancel_reservations_twice_changes_nothing_more(spark, tmp_path):
    t = snapshot(spark, [request(1, "cancel_reservation", reservation_id=3),
                         request(2, "cancel_reservation", reservation_id=3)])
    first = B.cancel_reservations(spark, t, output_dir=str(tmp_path / "a"))
    again = read_snapshot(spark, str(tmp_path / "a")).replace(booking_request=t.booking_request)
    second = B.cancel_reservations(spark, again, output_dir=str(tmp_path / "b"))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
