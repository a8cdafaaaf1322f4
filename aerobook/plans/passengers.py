"""Passenger record rules: patronymics, phone normalisation, payload rendering,
cost estimates and departure shifts, each a native column expression applied
to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerobook.functions import expressions as X
from aerobook.tables import Tables


def derive_patronymic(spark, source) -> DataFrame:
    """Male and female patronymics from each first name by the suffix rule.

    The rule is mechanical, so it is not always correct Russian (Павел
    gives Павович); it is kept that way so derived names stay stable.
    """
    t = Tables.of(spark, source)
    return (t.passenger.select("customer_id", "firstname").distinct()
            .select("customer_id", X.male_patronymic("firstname").alias("male_patronymic"),
                    X.female_patronymic("firstname").alias("female_patronymic")))


def format_phone(spark, source) -> DataFrame:
    """Phones in the form +7 and ten digits; null when no such form exists."""
    t = Tables.of(spark, source)
    return (t.passenger.select("customer_id", "phone_number").distinct()
            .select("customer_id", X.format_phone("phone_number").alias("phone")))


FORMAT_PHONE_SQL = """
WITH d AS (SELECT DISTINCT customer_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM passenger)
SELECT customer_id,
       CASE WHEN length(digits) = 10 THEN '+7' || digits
            WHEN length(digits) = 11 AND substr(digits, 1, 1) IN ('7', '8') THEN '+7' || substr(digits, 2, 10)
       END AS phone
FROM d
"""


def estimate_flight_cost(spark, source, factor: float = 0.5) -> DataFrame:
    """Estimated cost of a flight on each voyage: factor / 2 times its range, rounded."""
    if not 0 <= factor < 1:
        raise ValueError("factor must lie in [0, 1)")
    t = Tables.of(spark, source)
    return (t.voyage.select("voyage_id", "max_flight_range").distinct()
            .select("voyage_id", X.estimate_flight_cost("max_flight_range", factor).alias("estimated_cost")))


ESTIMATE_FLIGHT_COST_SQL = """
SELECT DISTINCT voyage_id, round(0.5 / 2 * max_flight_range::DOUBLE)::INT AS estimated_cost FROM voyage
"""


def shift_departure(spark, source, days: int = 1, hour: int = 9, minute: int = 30) -> DataFrame:
    """Each flight's departure date moved by ``days``, at ``hour``:``minute``."""
    t = Tables.of(spark, source)
    return (t.flight.select("flight_id", "departure_datetime").distinct()
            .select("flight_id", X.shift_datetime("departure_datetime", days, hour, minute)
                    .alias("next_departure")))


SHIFT_DEPARTURE_SQL = """
SELECT DISTINCT flight_id, (CAST(departure_datetime AS DATE) + 1 + INTERVAL 9 HOUR + INTERVAL 30 MINUTE)::TIMESTAMP AS next_departure
FROM flight
"""


def reservation_payloads(spark, source) -> DataFrame:
    """Each reservation as the compact JSON object the ticket-issuing routine takes.

    Null fields are written as null, never dropped.
    """
    t = Tables.of(spark, source)
    cols = ["reservation_id", "customer_id", "flight_id", "is_cancelled", "state"]
    return (t.rows("reservation", *cols)
            .select("reservation_id",
                    F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("payload")))
