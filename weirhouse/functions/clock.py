"""Timestamp arithmetic with microsecond precision. Days and weeks use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# 5 January 1970, in days since the epoch.
_FIRST_MONDAY = 4


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round ``number`` down to a multiple of ``step``."""
    return number - F.pmod(number, F.lit(step))


def floor_divide(number: Column, divisor: int) -> Column:
    """Divide ``number`` by ``divisor``, rounding towards negative infinity."""
    return F.call_function("div", floor_to_multiple(number, divisor), F.lit(divisor))


def elapsed(
    start: Column | str, end: Column | str, unit: timedelta = timedelta(milliseconds=1)
) -> Column:
    """Return ``end`` minus ``start`` in whole units, rounded down; negative if ``end`` is earlier."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), to_micros(unit))


def floor_timestamp(instant: Column | str, interval: timedelta) -> Column:
    """Round ``instant`` down to the start of its epoch-aligned window of length ``interval``."""
    return F.timestamp_micros(
        floor_to_multiple(F.unix_micros(instant), to_micros(interval))
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of ``instant``."""
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(instant), to_micros(timedelta(days=1))).cast("int")
    )


def utc_week(instant: Column | str, weeks: int = 1) -> Column:
    """Return the Monday that starts the UTC week, or multi-week period, containing ``instant``."""
    days_since_first_monday = F.unix_date(utc_day(instant)) - _FIRST_MONDAY
    return F.date_from_unix_date(
        floor_to_multiple(days_since_first_monday, 7 * weeks) + _FIRST_MONDAY
    )
