"""Time helpers that do not depend on the session time zone.

Dates and minutes are cut in UTC from exact microseconds, so a job gives the
same trading dates whatever time zone its session uses.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_minute(ts: Column) -> Column:
    """Timestamp truncated to its UTC minute."""
    minute = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_MINUTE))
    return F.timestamp_micros(minute * F.lit(MICROS_PER_MINUTE))


def utc_text(ts: Column, pattern: str) -> Column:
    """Format a timestamp as UTC wall-clock text with a datetime pattern."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact gap in seconds between two timestamps, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def window_micros(window_seconds: float) -> int:
    """A non-negative, finite window in whole microseconds (inclusive bound)."""
    if window_seconds is None or isinstance(window_seconds, bool):
        raise ValueError("window_seconds must be a number")
    value = float(window_seconds)
    if not math.isfinite(value) or value < 0:
        raise ValueError(f"window_seconds must be finite and non-negative, got {window_seconds!r}")
    return int(Decimal(str(window_seconds)) * MICROS_PER_SECOND // 1)


def duration_micros(duration) -> int:
    """Microseconds of a timedelta or a number of seconds."""
    if isinstance(duration, dt.timedelta):
        return (duration.days * 86_400 + duration.seconds) * MICROS_PER_SECOND + duration.microseconds
    return window_micros(duration)


def utc_timestamp(value) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def timestamp_literal(value) -> Column:
    """A TIMESTAMP literal for a UTC instant, independent of the session zone."""
    instant = utc_timestamp(value)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    delta = instant - epoch
    return F.timestamp_micros(F.lit((delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds))


def date_of(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
