"""Parse, format and truncate timestamps in UTC, regardless of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    trunc,
    unix_millis,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# ISO-8601 with seconds, up to nine fractional digits and a UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:\d\d)\z"
)
_EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return timestamp_micros(lit((aware_dt - EPOCH) // timedelta(microseconds=1)))


def parse_instant(text: Column) -> Column:
    """Parse ISO-8601 text, floored to milliseconds. Return null if invalid or missing an offset."""
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), floor_millis(text.try_cast("timestamp_ltz"))
    )


def format_timestamp(time: Column) -> Column:
    """Format a timestamp as ISO-8601 in UTC, with three millisecond digits unless all are zero."""
    # TIMESTAMP_NTZ is the only timestamp type that Spark formats without the session time zone.
    utc_string = timestamp_add("SECOND", unix_seconds(time), expr(_EPOCH_NTZ_SQL)).cast(
        "string"
    )
    millis = pmod(unix_millis(time), lit(1000))
    digits = lpad(millis.cast("string"), 3, "0")
    fraction = when(millis == 0, "").otherwise(concat(lit("."), digits))
    return concat(replace(utc_string, lit(" "), lit("T")), fraction, lit("Z"))


def floor_millis(time: Column) -> Column:
    """Floor a timestamp to millisecond precision."""
    return timestamp_millis(unix_millis(time))


def utc_hour(time: Column) -> Column:
    """Floor a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(time) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def utc_day(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(time) / _SECONDS_PER_DAY).cast("int"))


def utc_week(time: Column) -> Column:
    """Return the start date (Monday) of a timestamp's UTC week."""
    return trunc(utc_day(time), "week")
