"""Declarative description of the eight booking tables and of what is delivered beside them.

One description drives the readers (explicit schemas, never inferred), the
column defaults of inserts and every integrity rule.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L, I, S, B, D = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType()
TS_NTZ, TS = T.TimestampNTZType(), T.TimestampType()

# Values allowed by the two enumerations of the booking schema.
SERVICE_CLASSES = ("economy_class", "business_class", "first_class")
RESERVATION_STATES = ("not_redeemed", "redeemed", "expired")


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    optional: tuple[str, ...] = ()
    # column -> (parent table, parent id column)
    foreign_keys: dict = field(default_factory=dict)
    # column -> allowed values
    enums: dict = field(default_factory=dict)
    # column -> maximum length in characters
    max_length: dict = field(default_factory=dict)
    # column -> default value for inserts that omit it
    defaults: dict = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [c for c, _ in self.columns if c not in self.optional]

    @property
    def struct(self) -> T.StructType:
        # Every field is nullable: required columns are checked as data, so
        # a bad row becomes a violation instead of a failed read.
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


PASSENGER = TableSpec(
    "passenger",
    (("customer_id", L), ("surname", S), ("firstname", S), ("patronymic", S),
     ("passport_series", I), ("passport_number", I), ("phone_number", S)),
    optional=("patronymic", "phone_number"),
    max_length={"surname": 64, "firstname": 64, "patronymic": 64, "phone_number": 15},
    defaults={"patronymic": None, "phone_number": None},
)
AIRCRAFT_TYPE = TableSpec(
    "aircraft_type",
    (("aircraft_type_id", L), ("model", S), ("manufacturer", S),
     ("places_number", I), ("max_flight_range", I)),
    max_length={"model": 64, "manufacturer": 64},
)
AIRCRAFT = TableSpec(
    "aircraft",
    (("aircraft_id", L), ("bought_at", D), ("total_flying_distance", I), ("aircraft_type_id", L)),
    foreign_keys={"aircraft_type_id": ("aircraft_type", "aircraft_type_id")},
    defaults={"total_flying_distance": 0},
)
AIRCRAFT_PLACES = TableSpec(
    "aircraft_places",
    (("aircraft_places_id", L), ("service_class", S), ("range_start", I),
     ("range_end", I), ("aircraft_type_id", L)),
    foreign_keys={"aircraft_type_id": ("aircraft_type", "aircraft_type_id")},
    enums={"service_class": SERVICE_CLASSES},
)
VOYAGE = TableSpec(
    "voyage",
    (("voyage_id", L), ("title", S), ("departure_point", S), ("destination_point", S),
     ("max_flight_range", I), ("created_at", D), ("aircraft_type_id", L)),
    foreign_keys={"aircraft_type_id": ("aircraft_type", "aircraft_type_id")},
    max_length={"title": 64, "departure_point": 64, "destination_point": 64},
)
FLIGHT = TableSpec(
    "flight",
    (("flight_id", L), ("voyage_id", L), ("aircraft_id", L),
     ("raw_estimated_cost", I), ("departure_datetime", TS_NTZ)),
    foreign_keys={"voyage_id": ("voyage", "voyage_id"), "aircraft_id": ("aircraft", "aircraft_id")},
)
RESERVATION = TableSpec(
    "reservation",
    (("reservation_id", L), ("customer_id", L), ("flight_id", L),
     ("is_cancelled", B), ("state", S)),
    optional=("customer_id",),
    foreign_keys={"customer_id": ("passenger", "customer_id"), "flight_id": ("flight", "flight_id")},
    enums={"state": RESERVATION_STATES},
    defaults={"is_cancelled": False},
)
TICKET = TableSpec(
    "ticket",
    (("ticket_id", L), ("customer_id", L), ("flight_id", L), ("reservation_id", L),
     ("place", I), ("bought_at", D), ("is_returned", B)),
    optional=("reservation_id",),
    foreign_keys={"customer_id": ("passenger", "customer_id"), "flight_id": ("flight", "flight_id"),
                  "reservation_id": ("reservation", "reservation_id")},
    defaults={"reservation_id": None, "is_returned": False},
)
RESERVATION_CHANGE = TableSpec(
    "reservation_change",
    (("change_id", L), ("changed_at", TS), ("op", S), ("reservation_id", L), ("customer_id", L),
     ("flight_id", L), ("is_cancelled", B), ("old_state", S), ("state", S), ("place", I)),
    optional=("customer_id", "old_state", "place"),
)
BOOKING_REQUEST = TableSpec(
    "booking_request",
    (("request_id", L), ("requested_at", TS_NTZ), ("op", S), ("ticket_id", L),
     ("reservation_id", L), ("flight_id", L), ("customer_id", L), ("payload", S),
     ("tickets", T.ArrayType(S)), ("new_departure", TS_NTZ)),
    optional=("ticket_id", "reservation_id", "flight_id", "customer_id", "payload",
              "tickets", "new_departure"),
)
TICKET_PRICE = TableSpec("ticket_price", (("ticket_id", L), ("price", I)), optional=("price",))
# Delivered text files with new routes, one row per file.
ROUTE_FILE = TableSpec("route_file", (("file_id", L), ("format", S), ("content", S)))

# The eight booking tables, parents before children.
BOOKING_TABLES = (AIRCRAFT_TYPE, AIRCRAFT_PLACES, AIRCRAFT, VOYAGE, PASSENGER, FLIGHT,
                  RESERVATION, TICKET)
FEEDS = (RESERVATION_CHANGE, BOOKING_REQUEST, TICKET_PRICE, ROUTE_FILE)
SPECS = {spec.name: spec for spec in BOOKING_TABLES + FEEDS}
