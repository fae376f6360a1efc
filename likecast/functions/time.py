"""Timestamp expressions for event and capture times.

Times are UTC wall-clock values of type TIMESTAMP_NTZ, as stored in the
tables, so days and hours never depend on the session time zone. Arithmetic
goes through microseconds since 1970-01-01 00:00:00.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday abbreviations, Monday first, as they appear in post times.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a UTC wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def from_micros(m: Column) -> Column:
    """The UTC wall-clock timestamp ``m`` microseconds after the epoch."""
    return F.timestamp_add("MICROSECOND", m, _epoch())


def utc_date(ts: Column) -> Column:
    """The calendar date of a UTC wall-clock timestamp."""
    return F.to_date(ts)


def hour_index(ts: Column) -> Column:
    """Whole hours since the epoch."""
    return F.floor(micros(ts) / MICROS_PER_HOUR)


def day_index(ts: Column) -> Column:
    """Whole days since the epoch."""
    return F.floor(micros(ts) / MICROS_PER_DAY)


def hour_start(ts: Column) -> Column:
    """Start of the hour holding a timestamp."""
    return from_micros(hour_index(ts) * MICROS_PER_HOUR)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero (may be negative)."""
    d = micros(end) - micros(start)
    return F.when(d >= 0, F.floor(d / 1_000_000)).otherwise(F.ceil(d / 1_000_000)).cast("long")


def parse_created_at(text: Column) -> Column:
    """Parse a post time like 'Fri Mar 27 10:53:04 +0000 2026' to a UTC wall-clock timestamp.

    Spark's parser does not accept day-of-week names, so the weekday is checked
    separately: it must be one of the English abbreviations. The zone offset is
    applied, so the result is the UTC time. Anything malformed gives null.
    """
    ts = F.try_to_timestamp(F.substr(text, F.lit(5)), F.lit("MMM dd HH:mm:ss Z yyyy"))
    day = F.substring(text, 1, 3)
    well_formed = (F.substring(text, 4, 1) == F.lit(" ")) & day.isin(*WEEKDAYS)
    return F.when(well_formed, from_micros(F.unix_micros(ts)))
