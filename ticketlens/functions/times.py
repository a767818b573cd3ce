"""Timestamp parsing and durations, independent of the session and system time zones."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

TimestampLike = datetime | date | str

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def parse_instant(column: str) -> Column:
    """Parse an ISO 8601 date, or datetime with an optional UTC offset, into a timestamp.

    Values without an offset are treated as UTC. Invalid dates and malformed strings return null
    rather than raising. The format is validated first because a plain cast also accepts strings
    such as ``2024`` or ``10:30``.
    """
    trimmed = f"trim({column})"
    return F.expr(rf"""CASE
        WHEN {trimmed} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}Z\z' THEN try_cast({trimmed} AS TIMESTAMP_LTZ)
        WHEN {trimmed} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}\z' THEN try_cast({trimmed} || 'Z' AS TIMESTAMP_LTZ)
        WHEN {trimmed} RLIKE r'^{_DATE_PATTERN}\z' THEN try_cast({trimmed} || 'T00:00:00Z' AS TIMESTAMP_LTZ)
        WHEN {trimmed} RLIKE r'^{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z' THEN
            try_cast(left({trimmed}, length({trimmed}) - 6) || 'Z' AS TIMESTAMP_LTZ)
            - CAST(right({trimmed}, 6) AS INTERVAL HOUR TO MINUTE)
    END""")


def timestamp_literal(timestamp: TimestampLike) -> Column:
    """Convert a job parameter to a timestamp literal. Time defaults to midnight and zone to UTC."""
    parsed = datetime.fromisoformat(
        timestamp if isinstance(timestamp, str) else timestamp.isoformat()
    )
    return F.lit(parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC))


def is_at_or_after(column: str, cutoff: TimestampLike) -> Column:
    """Return whether a timestamp string is at or after ``cutoff``, or null if it is invalid."""
    return parse_instant(column) >= timestamp_literal(cutoff)


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.expr(f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))")


def utc_month(column: str) -> Column:
    """Return the first day of a timestamp's month in UTC."""
    return F.trunc(utc_date(column), "month")


def utc_midnight(date_col: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("long") * 86400)


def response_hours() -> Column:
    """Return the unrounded hours from ``created_at`` to ``updated_at``.

    The result may be negative, and is null if either timestamp is null.
    """
    return F.expr("(unix_micros(updated_at) - unix_micros(created_at)) / 3600e6")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count the 24-hour days from ``start`` to ``end``, rounding toward negative infinity."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 86400e6).cast("int")
