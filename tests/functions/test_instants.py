from datetime import UTC, date, datetime

from hypothesis import given
from hypothesis import strategies as st

from logfold.functions.instants import (
    format_timestamp,
    timestamp_literal,
    parse_instant,
    utc_day,
    utc_hour,
    utc_week,
)
from tests.support import evaluate_column_function


def normalise(text):
    return format_timestamp(parse_instant(text))


def test_timestamps_are_floored_to_milliseconds_and_formatted_in_utc(spark):
    cases = {
        "2024-01-01T00:00:03.123999999Z": "2024-01-01T00:00:03.123Z",
        "2024-01-01T00:00:03.5Z": "2024-01-01T00:00:03.500Z",
        "2024-01-01T00:00:03.0009Z": "2024-01-01T00:00:03Z",
        "2024-01-01T05:30:00+05:30": "2024-01-01T00:00:00Z",
        "1969-12-31T23:59:59.0079Z": "1969-12-31T23:59:59.007Z",
        "2024-03-10T02:30:00Z": "2024-03-10T02:30:00Z",
    }
    assert evaluate_column_function(spark, normalise, list(cases)) == list(
        cases.values()
    )


def test_parse_instant_returns_null_for_missing_time_zone_or_invalid_timestamp(spark):
    texts = [
        *(
            "2024-01-01T00:00:00",
            "2024-01-01",
            "2024-01-01 00:00:00Z",
            "2024-01-01T00:00Z",
        ),
        *("2023-02-29T00:00:00Z", "2024-01-01T24:00:00Z", "2024-01-01T00:00:00+25:00"),
        *(
            "2024-01-01T00:00:00.Z",
            "2024-01-01T00:00:00.1234567890Z",
            "2024-01-01T00:00:00Z\n",
        ),
        *("1711714808000", "now", "", None),
    ]
    assert set(evaluate_column_function(spark, parse_instant, texts)) == {None}


@given(st.lists(st.datetimes(), min_size=40))
def test_timestamps_round_trip(spark, timestamps):
    texts = [f"{ts.isoformat()}Z" for ts in timestamps]
    expected = [
        f"{ts.isoformat(timespec='milliseconds')}Z".replace(".000", "")
        for ts in timestamps
    ]
    assert evaluate_column_function(spark, normalise, texts) == expected


def test_hour_day_and_week_truncation_uses_utc(spark):
    timestamps = [
        datetime(2024, 3, 4, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999000, UTC),
    ]
    assert evaluate_column_function(spark, utc_day, timestamps, "timestamp") == [
        date(2024, 3, 4),
        date(1969, 12, 31),
    ]
    assert evaluate_column_function(spark, utc_week, timestamps, "timestamp") == [
        date(2024, 3, 4),
        date(1969, 12, 29),
    ]
    assert evaluate_column_function(spark, utc_hour, timestamps, "timestamp") == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]


def test_timestamp_literal_treats_naive_datetime_as_utc(spark):
    [actual] = evaluate_column_function(
        spark, lambda _: timestamp_literal(datetime(2024, 3, 16)), [""]
    )
    assert actual == datetime(2024, 3, 16, tzinfo=UTC)
