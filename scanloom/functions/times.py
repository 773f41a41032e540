"""UTC timestamp truncation, formatting and duration helpers that don't depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / HOUR_SECONDS) * HOUR_SECONDS)


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(instant) / DAY_SECONDS).cast("int"))


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC with second precision, like 2024-01-31T09:05:00Z."""
    utc_timestamp = timestamp_add(
        "SECOND", unix_seconds(instant), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return concat(translate(utc_timestamp.cast("string"), " ", "T"), lit("Z"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`, rounded down even when the result is negative."""
    return floor(micros_between(start, end) / 1000)
