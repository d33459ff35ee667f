"""Date and time arithmetic on ``timestamp_ntz`` values in UTC.

``date_trunc``, ``date_format`` and ``unix_timestamp`` first convert a ``timestamp_ntz`` using the
session time zone, which shifts timestamps that fall in a DST gap. This module uses interval
arithmetic instead, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pollhouse.functions import ColumnOrName, as_column
from pollhouse.settings import LOCAL_OFFSET, LOCAL_ZONE

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_ntz_lit(time: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    return F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")


def to_epoch_seconds(time: datetime) -> int:
    """Convert a naive UTC datetime to integer epoch seconds."""
    return (time - EPOCH) // SECOND


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    interval = as_column(end) - as_column(start)
    seconds = interval.cast("long")
    fraction = interval - F.lit(SECOND) * seconds
    return seconds * 1_000_000 + (fraction * 1_000_000).cast("long")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded toward negative infinity."""
    interval = as_column(end) - as_column(start)
    seconds = interval.cast("long")
    return seconds - (interval < F.lit(SECOND) * seconds).cast("long")


def epoch_micros(time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to epoch microseconds."""
    return micros_between(timestamp_ntz_lit(EPOCH), time)


def from_epoch(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC ``timestamp_ntz``, or null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    valid_seconds = F.when(
        seconds.between(to_epoch_seconds(datetime.min), to_epoch_seconds(datetime.max)),
        seconds,
    )
    return timestamp_ntz_lit(EPOCH) + F.lit(SECOND) * valid_seconds


def valid_epoch_or_null(seconds: ColumnOrName) -> Column:
    """Replace epoch seconds outside the years 1970 to 2099 with null, as data-entry errors."""
    seconds = as_column(seconds)
    return F.when(
        (seconds >= 0) & (seconds < to_epoch_seconds(datetime(2100, 1, 1))), seconds
    )


def epoch_to_month_start(seconds: ColumnOrName) -> Column:
    """Return the UTC month start date for epoch seconds that pass :func:`valid_epoch_or_null`."""
    return F.trunc(from_epoch(valid_epoch_or_null(seconds)).cast("date"), "month")


def add_interval(time: ColumnOrName, interval: timedelta) -> Column:
    """Add an interval, which may be negative, to a timestamp."""
    return as_column(time) + F.lit(interval) if interval else as_column(time)


def floor_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step`` since the Unix epoch."""
    remainder = F.pmod(epoch_micros(time), F.lit(step // MICROSECOND))
    return as_column(time) - F.lit(MICROSECOND) * remainder


def ceil_time(time: ColumnOrName, step: timedelta, origin: datetime = EPOCH) -> Column:
    """Round a timestamp up to a multiple of ``step`` since ``origin``."""
    micros_to_boundary = F.pmod(
        micros_between(time, timestamp_ntz_lit(origin)), F.lit(step // MICROSECOND)
    )
    return as_column(time) + F.lit(MICROSECOND) * micros_to_boundary


def time_bucket(time: ColumnOrName, width: timedelta = MINUTE) -> Column:
    """Return the index of the timestamp's fixed-width bucket, for partitioning a key's history."""
    return F.floor(
        (as_column(time) - timestamp_ntz_lit(EPOCH)).cast("long")
        / width.total_seconds()
    )


def shift_fixed_offset(time: ColumnOrName, offset: timedelta = LOCAL_OFFSET) -> Column:
    """Convert a UTC timestamp to local time at a fixed offset, ignoring DST."""
    return add_interval(time, offset)


def to_named_zone(time: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in a named zone, applying historical DST rules."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), time)


def local_date(time: ColumnOrName) -> Column:
    """Return the operations centre's local date for a UTC timestamp."""
    return shift_fixed_offset(time).cast("date")


def epoch_to_text(seconds: ColumnOrName, zone: str = "UTC") -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in the given time zone."""
    time = from_epoch(seconds)
    return (time if zone == "UTC" else to_named_zone(time, zone)).cast("string")


def run_date_text(time: ColumnOrName, days_back: int = 0) -> Column:
    """Format the timestamp's date, minus ``days_back`` days, as ``yyyy-MM-dd``."""
    return F.date_sub(as_column(time).cast("date"), days_back).cast("string")


def elapsed_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours between two epoch-second values, or null unless ``end > start``."""
    start, end = as_column(start), as_column(end)
    return F.when(end > start, (end.cast("double") - start) / 3600.0)


def duration_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Like :func:`elapsed_hours`, but return 0 for open-ended or negative intervals."""
    return F.coalesce(elapsed_hours(start, end), F.lit(0.0))
