"""A small hand-built snapshot with known report results.

Every row is made up for the tests. Customers are 1, 2 and 3; flight 3
sold nothing but a reservation; ticket 2 is returned; voyages 1 and 3
share the title Alpha.
"""

import datetime as dt

from aerobook.schema import SPECS
from aerobook.tables import Tables

D = dt.date(2020, 1, 1)


def ts(y, m, d, hh=10, mm=0):
    return dt.datetime(y, m, d, hh, mm)


ROWS = {
    "aircraft_type": [(1, "M1", "Acme", 4, 5000), (2, "M2", "Acme", 10, 5000), (3, "M3", "Zeta", 6, 5000)],
    "aircraft": [(1, D, 0, 1), (2, D, 0, 2), (3, D, 0, 3)],
    "aircraft_places": [(1, "business_class", 1, 2, 1), (2, "economy_class", 3, 4, 1),
                        (3, "economy_class", 1, 10, 2), (4, "first_class", 1, 1, 3)],
    "voyage": [(1, "Alpha", "A", "B", 100, D, 1), (2, "Beta", "B", "C", 100, D, 2),
               (3, "Alpha", "C", "D", 100, D, 2), (4, "Gamma", "D", "E", 100, D, 3)],
    "passenger": [(1, "Ivanov", "Иван", None, 1, 1, "+79000000001"),
                  (2, "Petrov", "Сергей", None, 1, 2, "89000000002"),
                  (3, "Sidorov", "Павел", "NULL", 1, 1, None)],
    "flight": [(1, 1, 1, 100, ts(2021, 1, 10)), (2, 1, 2, 200, ts(2021, 4, 10)),
               (3, 1, 1, 400, ts(2021, 7, 10)), (4, 2, 2, 800, ts(2021, 10, 10)),
               (5, 3, 2, 1600, ts(2022, 12, 10))],
    "reservation": [(1, 1, 1, False, "redeemed"), (2, 2, 1, True, "not_redeemed"),
                    (3, 2, 2, False, "redeemed"), (4, None, 3, True, "expired"),
                    (5, 3, 4, False, "redeemed"), (6, 1, 4, False, "not_redeemed")],
    "ticket": [(1, 1, 1, 1, 1, D, False), (2, 3, 1, None, 2, D, True), (3, 2, 2, 3, 1, D, False),
               (4, 3, 4, 5, 1, D, False), (5, 1, 5, None, 1, D, False), (6, 2, 5, None, 2, D, False)],
    "reservation_change": [],
    "booking_request": [],
}


def golden(spark, **overrides) -> Tables:
    frames = {}
    for name, rows in {**ROWS, **overrides}.items():
        frames[name] = spark.createDataFrame(rows, SPECS[name].struct)
    return Tables(spark, None, frames)


def request(request_id, op, ticket_id=None, reservation_id=None, flight_id=None, customer_id=None,
            payload=None, tickets=None, new_departure=None):
    return (request_id, ts(2025, 1, 1), op, ticket_id, reservation_id, flight_id, customer_id,
            payload, tickets, new_departure)


def change(change_id, op, reservation_id, state, old_state=None, customer_id=1, place=1, flight_id=4,
           at=None, cancelled=False):
    at = at or dt.datetime(2025, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    return (change_id, at, op, reservation_id, customer_id, flight_id, cancelled, old_state, state, place)
