"""Time arithmetic on exact microseconds, independent of the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def micros(col) -> Column:
    """Microseconds since the Unix epoch of a TIMESTAMP."""
    return F.unix_micros(_c(col))


def from_micros(col) -> Column:
    return F.timestamp_micros(_c(col))


def day_number(col, offset_us: int = 0) -> Column:
    """Days since 1970-01-01 of a timestamp, in a fixed zone ``offset_us`` east of UTC."""
    return F.floor((micros(col) + F.lit(offset_us)) / F.lit(MICROS_PER_DAY)).cast("int")


def utc_date(col) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return F.date_from_unix_date(day_number(col))


def local_date(col, offset_us: int) -> Column:
    """The calendar date of a TIMESTAMP in a fixed zone ``offset_us`` east of UTC."""
    return F.date_from_unix_date(day_number(col, offset_us))


def diff_micros(later, earlier) -> Column:
    return micros(later) - micros(earlier)


def instant_micros(value) -> int:
    """Microseconds since the epoch of a UTC instant given as text or a datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return (value - _EPOCH) // _dt.timedelta(microseconds=1)


def utc_instant(value) -> Column:
    """A TIMESTAMP literal for a UTC instant, e.g. ``utc_instant('2026-03-18 04:00')``."""
    return F.timestamp_micros(F.lit(instant_micros(value)))
