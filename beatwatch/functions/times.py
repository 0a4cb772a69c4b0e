"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000


def period_start(timestamp: Column, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned period of the given length."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def period_index(timestamp: Column, seconds: int) -> Column:
    """Return the number of complete periods of the given length between the epoch and ``timestamp``."""
    return _floor_divide(unix_micros(timestamp), seconds * MICROS_PER_SECOND)


def utc_day(timestamp: Column) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def add_seconds(timestamp: Column, seconds: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in milliseconds, rounded toward negative infinity."""
    return _floor_divide(unix_micros(end) - unix_micros(start), 1000)


def _floor_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))
