"""Date and time expressions for timestamps without a time zone (TIMESTAMP_NTZ).

Spark's date_trunc and timestampdiff convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    lit,
    timestamp_seconds,
    trunc,
    unix_seconds,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def date_literal(text: str) -> Column:
    """Create a date literal from a yyyy-MM-dd string."""
    return lit(text).cast("date")


def to_calendar_date(column: str) -> Column:
    """Cast a timestamp, date or ingest date column to a date."""
    return col(column).cast("date")


def week_start(column: str) -> Column:
    """Truncate the column to the start of its week (Monday)."""
    return trunc(to_calendar_date(column), "week")


def month_start(column: str) -> Column:
    """Truncate the column to the first day of its month."""
    return trunc(to_calendar_date(column), "month")


def days_until_ingest(column: str) -> Column:
    """Return the days from the column's date to the ingest date; negative for future-dated rows."""
    return datediff(to_calendar_date("ingest_date"), to_calendar_date(column))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from `start` to `end` in whole seconds."""
    return (end - start).cast("bigint")


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC, at second precision, because watermarks require a TIMESTAMP."""
    return timestamp_seconds(seconds_between(expr(_EPOCH), timestamp_ntz))


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to TIMESTAMP_NTZ in UTC. This is the inverse of `ntz_to_timestamp`."""
    return expr(_EPOCH) + unix_seconds(timestamp).cast("interval second")
