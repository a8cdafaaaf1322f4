"""Jobs that change single rows write these rows alone; reading puts them in place. All rows are made up."""

from aerobook.operators.bookings import cancel_reservations, return_tickets
from aerobook.sources.snapshots import CHANGED, compact, read_snapshot
from tests.golden import ROWS, request
from tests.test_upkeep import rows, stored


def test_changes_are_merged_on_reading_and_compacted(spark, tmp_path):
    requests = [request(1, "return_ticket", ticket_id=3), request(2, "return_ticket", ticket_id=99), request(3, "cancel_reservation", reservation_id=6)]
    source = stored(spark, tmp_path / "in", booking_request=requests, ticket=ROWS["ticket"] + ROWS["ticket"][:1])
    tickets = rows(return_tickets(spark, source, str(tmp_path / "a")))
    assert tickets == [(*r[:6], r[0] in (2, 3)) for r in ROWS["ticket"]]
    first = read_snapshot(spark, str(tmp_path / "a"))
    cancel_reservations(spark, first, str(tmp_path / "b"))
    after = read_snapshot(spark, str(tmp_path / "b"))
    expected = [(*r[:3], r[3] or r[0] in (3, 6), r[4]) for r in ROWS["reservation"]]
    assert rows(after.reservation) == sorted(expected, key=repr) and after.ticket.count() == len(ROWS["ticket"]) + 1
    written = {f"{run}/{name}": spark.read.parquet(f"{tmp_path}/{run}/{name}{CHANGED}").count()
               for run, name in (("a", "ticket"), ("a", "reservation"), ("b", "reservation"))}
    assert written == {"a/ticket": 1, "a/reservation": 1, "b/reservation": 1}
    whole = compact(spark, after, str(tmp_path / "c"))
    assert not any(p.endswith(CHANGED) for paths in whole.paths.values() for p in paths)
    assert rows(whole.reservation) == rows(after.reservation) and rows(whole.ticket) == rows(after.ticket)
