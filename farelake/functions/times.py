"""Date and time helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
HOURS_PER_WEEK = 7 * 24


def utc(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Period:
    """A half-open time interval from `start` (inclusive) to `end` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def month(cls, text: str) -> Period:
        """Return the period for a UTC month in yyyy-MM format."""
        start = utc(f"{text}-01")
        year_offset, month = divmod(start.month, 12)
        return cls(start, start.replace(year=start.year + year_offset, month=month + 1))

    def covers(self, start_col: str, end_col: str) -> Column:
        """Return whether a row starts at or after `self.start` and ends before `self.end`."""
        return (F.col(start_col) >= self.start) & (F.col(end_col) < self.end)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, truncating both to whole seconds first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def time_slot(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.timestamp_seconds(time_slot(timestamp, HOUR) * HOUR)


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(time_slot(timestamp, HOUR), F.lit(24)).cast("int")


def weekday(timestamp: Column | str) -> Column:
    """Return a timestamp's day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(timestamp))


def is_weekend(timestamp: Column | str) -> Column:
    """Return whether a timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= 5


def date_parts(timestamp: Column | str, prefix: str) -> dict[str, Column]:
    """Return a timestamp's year, month and day columns, keyed by names starting with `prefix`."""
    date = utc_date(timestamp)
    return {
        f"{prefix}year": F.year(date),
        f"{prefix}month": F.month(date),
        f"{prefix}day": F.dayofmonth(date),
    }
