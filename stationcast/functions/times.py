"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    substring,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
PERIODS = ("day", "week", "month")

# A report is late if it arrives more than this many hours after its event time.
LATE_AFTER_HOURS = 24


def time_slot(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned time bucket containing `timestamp`."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(time_slot(timestamp, SECONDS_PER_DAY).cast("int"))


def year_month(timestamp: Column) -> Column:
    """Format `timestamp` as `yyyy-MM`."""
    return substring(utc_date(timestamp).cast("string"), 1, 7)


def period_start(timestamp: Column, period: str) -> Column:
    """Truncate `timestamp` to the start of its 'day', 'week' or 'month', as a date string."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")
    date = utc_date(timestamp)
    return (date if period == "day" else trunc(date, period)).cast("string")


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Extract the year, month and day (1-based) and the hour and minute (0-based)."""
    date = utc_date(timestamp)
    return {
        "year": year(date),
        "month": month(date),
        "day": dayofmonth(date),
        "hour": pmod(time_slot(timestamp, 3600), lit(24)).cast("int"),
        "minute": pmod(time_slot(timestamp, 60), lit(60)).cast("int"),
    }


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from `start` to `end`, at whole-second precision."""
    return (unix_seconds(end) - unix_seconds(start)) / 60


def is_late(
    event_time: Column, received_at: Column, hours: int = LATE_AFTER_HOURS
) -> Column:
    """Return whether the arrival delay exceeds `hours`; false if either timestamp is null."""
    delay = unix_micros(received_at) - unix_micros(event_time)
    return coalesce(delay > hours * MICROS_PER_HOUR, lit(False))
