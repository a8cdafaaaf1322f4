"""Repaired text, value by value. All rows are made up for the test."""

from aerobook.operators.text_repair import repair_booking_tables
from aerobook.sources.snapshots import read_snapshot
from aerobook.tables import Tables
from tests.golden import ROWS
from tests.test_upkeep import rows, stored


def test_values_are_repaired_once(spark, tmp_path):
    passengers = [(1, " Ivanov \t Petrov ", "Иван", "NULL", 1, 1, "8 (900) 000-00-01"), (2, None, "null", " NULL ", 1, 1, "12"),
                  (3, "NULL", "", None, 1, 1, "NULL")]
    bookings = [(1, 1, 1, False, " Not  Redeemed "), (2, 1, 1, False, "paid "), (3, 1, 1, False, ""), (4, 1, 1, True, "EXPIRED")]
    source = stored(spark, tmp_path / "in", passenger=passengers + passengers[:1], reservation=bookings)
    assert rows(repair_booking_tables(spark, source, str(tmp_path / "out"))) == sorted([
        ("passenger", 1, "surname", " Ivanov \t Petrov ", "Ivanov Petrov"), ("passenger", 1, "patronymic", "NULL", None),
        ("passenger", 1, "phone_number", "8 (900) 000-00-01", "+79000000001"), ("passenger", 2, "patronymic", " NULL ", None),
        ("passenger", 3, "phone_number", "NULL", None), ("reservation", 1, "state", " Not  Redeemed ", "not_redeemed"),
        ("reservation", 2, "state", "paid ", "paid"), ("reservation", 4, "state", "EXPIRED", "expired")], key=repr)
    after = read_snapshot(spark, str(tmp_path / "out"))
    assert after.passenger.count() == 4 and rows(after.voyage) == ROWS["voyage"]
    assert rows(repair_booking_tables(spark, after, str(tmp_path / "again"))) == []


def test_a_second_run_finds_nothing_in_stored_tables(spark, sf01, tmp_path):
    assert repair_booking_tables(spark, Tables(spark, sf01), str(tmp_path / "out")).count() > 0
    assert repair_booking_tables(spark, read_snapshot(spark, str(tmp_path / "out")), str(tmp_path / "again")).count() == 0
