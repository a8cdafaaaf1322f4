"""Scalar column expressions: ratios, seasons, JSON fields, dates and text rules.

Every function returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_float4(numerator, denominator, null_on_zero: bool = False) -> Column:
    """Single-precision ratio ``a / b`` of two counts or sums.

    Both sides become 32-bit floats before dividing, and the quotient is a
    32-bit float, as a ``real`` division of two integer aggregates gives. A
    zero divisor raises under ANSI mode, or gives null with ``null_on_zero``.
    """
    a = _col(numerator).cast("float")
    b = _col(denominator).cast("float")
    quotient = F.try_divide(a, b) if null_on_zero else a / b
    return quotient.cast("float")


def season(month) -> Column:
    """Season name of a month number: winter 12-2, spring 3-5, summer 6-8, autumn 9-11."""
    m = _col(month)
    return (F.when(m.isin(12, 1, 2), F.lit("winter"))
            .when(m.between(3, 5), F.lit("spring"))
            .when(m.between(6, 8), F.lit("summer"))
            .when(m.between(9, 11), F.lit("autumn")))


# Order of seasons in the season report.
REPORT_SEASON_ORDER = ("winter", "summer", "autumn", "spring")
CALENDAR_SEASON_ORDER = ("winter", "spring", "summer", "autumn")


def list_position(values, x) -> Column:
    """One-based position of ``x`` in a literal list; null when absent."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.nullif(F.array_position(arr, _col(x)), F.lit(0))


INTEGER_TEXT = r"^-?[0-9]+$"


def json_int(text) -> Column:
    """Integer from a JSON field read as text: ``7`` and ``"7"`` both give 7.

    Anything but an optional minus and digits (spaces included) gives null;
    so does a value outside the 64-bit range.
    """
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def stamp_date(as_of=None) -> Column:
    """Purchase date stamped on new rows: the date part of ``as_of`` or of now."""
    if as_of is None:
        return F.current_date()
    return F.to_date(F.lit(str(as_of)))


def shift_datetime(ts, days: int = 1, hour: int = 9, minute: int = 30, second: int = 0) -> Column:
    """Calendar date of ``ts`` moved by ``days``, at a fixed time of day, no zone."""
    d = F.date_add(F.to_date(_col(ts)), days)
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d),
                                F.lit(hour), F.lit(minute), F.lit(second))


def estimate_flight_cost(max_range, factor: float = 0.5) -> Column:
    """``factor / 2 * range`` rounded half away from zero to an integer."""
    value = F.lit(factor).cast("double") / F.lit(2.0) * _col(max_range).cast("double")
    return F.round(value, 0).cast("int")


def format_phone(phone) -> Column:
    """``+7`` and ten digits: the ten digits kept, or the last ten of eleven
    starting with 7 or 8; anything else gives null."""
    digits = F.regexp_replace(_col(phone), r"[^0-9]", "")
    n = F.length(digits)
    return (F.when(n == 10, F.concat(F.lit("+7"), digits))
            .when((n == 11) & F.substring(digits, 1, 1).isin("7", "8"),
                  F.concat(F.lit("+7"), F.substring(digits, 2, 10))))


# Patronymic endings: the last two letters of a first name and what replaces
# them in the male patronymic. Names with other endings get 'ич' appended.
PATRONYMIC_ENDINGS = {
    "ьд": "ьдович", "ян": "янович", "ий": "иевич", "ен": "енович", "ан": "анович",
    "ар": "арович", "др": "дрович", "он": "онович", "ай": "аевич", "ор": "орович",
    "ир": "ирович", "рс": "рсович", "ей": "еевич", "ль": "левич", "ат": "атович",
    "тр": "трович", "ит": "итович", "кс": "ксович", "ол": "олович", "еб": "ебович",
    "кт": "ктович", "ав": "авович", "ыд": "ыдович", "ст": "стович", "ил": "илович",
    "ид": "идович", "иф": "ифович", "нт": "нтович", "ом": "омович", "ва": "вович",
    "ел": "ович", "ын": "ынович",
}


def male_patronymic(first_name) -> Column:
    """Male patronymic by the mechanical two-letter suffix rule."""
    name = _col(first_name)
    ending = F.right(name, F.lit(2))
    stem = F.substring(name, F.lit(1), F.greatest(F.length(name) - 2, F.lit(0)))
    endings = F.create_map(*[F.lit(x) for kv in PATRONYMIC_ENDINGS.items() for x in kv])
    mapped = F.try_element_at(endings, ending)
    return F.concat(stem, F.coalesce(mapped, F.concat(ending, F.lit("ич"))))


def female_patronymic(first_name) -> Column:
    """Female form: the male patronymic without its last two letters, plus 'на'."""
    male = male_patronymic(first_name)
    return F.concat(F.substring(male, F.lit(1), F.greatest(F.length(male) - 2, F.lit(0))),
                    F.lit("на"))
