"""Strict parsing of source dates and timestamps, and calendar bucketing. Everything is in UTC."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import col, dayofmonth, lit, month, pmod, trunc, when, year

# Raw zone date and timestamp formats. Timestamps have exactly one fractional-second digit.
DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.S"

MICROS_PER_DAY = 86_400_000_000

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r" \d\d:\d\d:\d\d\.\d"
_CALENDAR_PARTS = {"year": year, "month": month, "day": dayofmonth}


def parse_date(column_name: str) -> Column:
    """Parse a string column as a date. Return null unless it is valid and matches DATE_FORMAT exactly."""
    return _parse(column_name, _DATE_PATTERN, "date")


def parse_timestamp(column_name: str) -> Column:
    """Parse a string column as a timestamp. Return null unless it is valid and matches TIMESTAMP_FORMAT exactly."""
    return _parse(column_name, _DATE_PATTERN + _TIME_PATTERN, "timestamp")


def _parse(column_name: str, pattern: str, data_type: str) -> Column:
    # Unlike parsing with a format string, a regex check plus a cast behaves the same under every `timeParserPolicy`.
    text = col(column_name)
    return when(text.rlike(pattern + r"\z"), text).try_cast(data_type)


def to_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are treated as UTC, regardless of the system time zone."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    return lit(to_utc(dt))


def calendar_columns(timestamp: Column | str, *parts: str) -> list[Column]:
    """Return grouping columns named after the requested date parts: "year", "month" or "day" (of the month)."""
    return [_CALENDAR_PARTS[part](timestamp).alias(part) for part in parts]


def month_start(timestamp: Column | str) -> Column:
    return trunc(timestamp, "month")


def month_number(timestamp: Column | str) -> Column:
    """Return an absolute month index, so that consecutive months differ by one."""
    return year(timestamp) * 12 + month(timestamp)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket_start(micros: Column, bucket_size: int) -> Column:
    """Round a timestamp down to the start of its bucket. Both arguments are in microseconds."""
    return micros - pmod(micros, lit(bucket_size))
