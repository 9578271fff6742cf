"""Event-time and lateness helpers. Days and weeks use UTC regardless of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400

# Regex components of an ISO-8601 timestamp.
_DATE_HOUR_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for any other input.

    A plain cast would also accept a year or time of day alone, and would use the session time zone.
    """
    text = F.trim(text)
    with_seconds = F.regexp_replace(
        text, rf"\A({_DATE_HOUR_MINUTE_PATTERN})(?!:)", "$1:00"
    )
    normalized = (
        F.when(
            text.rlike(
                rf"\A{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"\A{_DATE_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?\z"),
            F.concat(with_seconds, F.lit("Z")),
        )
        .when(
            text.rlike(rf"\A{_DATE_HOUR_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            with_seconds,
        )
    )
    return normalized.try_cast("timestamp")


def delay_seconds() -> Column:
    """Return the delay from event time to arrival in whole seconds; negative if the producer's clock is ahead."""
    return F.unix_seconds("kafka_timestamp") - F.unix_seconds("event_ts")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def arrival_date() -> Column:
    """Return the UTC date on which a message reached the topic."""
    return utc_date("kafka_timestamp").alias("arrival_date")


def arrival_week() -> Column:
    """Return the Monday of the UTC week in which a message reached the topic."""
    day = utc_date("kafka_timestamp")
    return F.date_sub(day, F.weekday(day)).alias("arrival_week")


def arrived_on(day: date) -> Column:
    """Match messages that arrived on a UTC date, using a range predicate to allow file skipping."""
    start = datetime.combine(day, time.min, timezone.utc)
    return (F.col("kafka_timestamp") >= start) & (
        F.col("kafka_timestamp") < start + timedelta(days=1)
    )


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit used by `unix_micros`."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks, windows and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
