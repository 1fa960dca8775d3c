"""Time expressions: epoch conversion, epoch-aligned buckets, durations."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range
# of Spark's TIMESTAMP type.  Values outside it become NULL instead of
# failing the query under ANSI mode.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

_UNITS = {
    "microsecond": 1e-6, "millisecond": 1e-3, "second": 1, "minute": 60,
    "hour": 3600, "day": 86400, "week": 604800,
}


def as_column(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def duration_seconds(value: str | int | float) -> float:
    """Seconds in a duration given as a number or text like ``"10 seconds"``."""
    if isinstance(value, (int, float)):
        return float(value)
    total = 0.0
    parts = re.findall(r"(\d+(?:\.\d+)?)\s*([a-zA-Z]+)", value)
    if not parts:
        raise ValueError(f"not a duration: {value!r}")
    for number, unit in parts:
        unit = unit.lower().rstrip("s")
        unit = {"sec": "second", "min": "minute", "ms": "millisecond"}.get(unit, unit)
        if unit not in _UNITS:
            raise ValueError(f"unknown unit in duration {value!r}")
        total += float(number) * _UNITS[unit]
    return total


def epoch_to_timestamp(seconds: str | Column) -> Column:
    """Epoch seconds to a TIMESTAMP; NULL when outside the timestamp range."""
    s = as_column(seconds)
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def bucket_start(ts: str | Column, width: str | int | float) -> Column:
    """Start of the epoch-aligned bucket of ``width`` holding ``ts``.

    Integer microsecond arithmetic with a positive modulus, so times before
    the epoch round down as well.
    """
    width_us = int(round(duration_seconds(width) * 1_000_000))
    micros = F.unix_micros(as_column(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_us)))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_column(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day (0-23) of a timestamp, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_micros(as_column(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def to_utc_datetime(value):
    """A bound given as a datetime, date or ISO text, as an aware UTC datetime;
    naive values are read as UTC."""
    import datetime as dt

    if value is None:
        return None
    if isinstance(value, dt.datetime):
        stamp = value
    elif isinstance(value, dt.date):
        stamp = dt.datetime(value.year, value.month, value.day)
    else:
        stamp = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=dt.timezone.utc)
    return stamp.astimezone(dt.timezone.utc)


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in fractional seconds (DOUBLE)."""
    return (F.unix_micros(as_column(later)) - F.unix_micros(as_column(earlier))) / F.lit(1_000_000.0)
