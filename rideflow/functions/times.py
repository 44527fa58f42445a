"""Calendar and duration expressions. Days, hours and weeks are UTC."""

from __future__ import annotations

import calendar
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    lit,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
)

from rideflow.functions import ColumnOrName

MICROS_PER_SECOND = 1_000_000

RUSH_HOURS = (7, 8, 9, 16, 17, 18)
NIGHT_HOURS = (21, 22, 23, 0, 1, 2, 3, 4)


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> Column:
    """Convert a timedelta to an interval literal for timestamp arithmetic."""
    return expr(f"INTERVAL {micros(duration)} MICROSECONDS")


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Build a timestamp literal that, unlike a datetime, is independent of the system time zone."""
    return timestamp_micros(lit(epoch_micros).cast("bigint"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_micros(end) - unix_micros(start)


def micros_to_seconds(micros_column: str) -> Column:
    return col(micros_column) / MICROS_PER_SECOND


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time from start to end in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def week_start(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(to_date(instant), "week")


def month_start(instant: ColumnOrName) -> Column:
    return trunc(to_date(instant), "month")


def is_weekend(instant: ColumnOrName) -> Column:
    return weekday(instant) >= calendar.SATURDAY.value


def time_slot(instant: ColumnOrName, bucket_size: timedelta) -> Column:
    """Return a timestamp's epoch-aligned bucket index. ``bucket_size`` must be whole seconds."""
    return floor(unix_seconds(instant) / bucket_size.total_seconds())
