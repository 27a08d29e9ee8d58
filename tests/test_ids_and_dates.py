"""Tests for ObjectId conversion, ISO date parsing and date ranges."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import unix_seconds

from shelfpulse.functions.dates import (
    DateRange,
    parse_iso_date,
    resolve_day,
    utc_day,
    utc_week,
)
from shelfpulse.functions.object_ids import creation_time, to_hex
from tests.building import at, evaluate

TODAY = date(2025, 3, 1)
SAMPLE_ID = "5aa806a800000000000000ff"


def test_to_hex_converts_only_twelve_byte_ids(spark):
    values = [bytes.fromhex(SAMPLE_ID), bytes(11), bytes(13), b"", None]
    assert evaluate(spark, to_hex("value"), values, "binary") == [
        SAMPLE_ID,
        None,
        None,
        None,
        None,
    ]


def test_strict_to_hex_allows_null_and_rejects_invalid_length(spark):
    strict_expr = to_hex("value", strict=True)
    assert evaluate(spark, strict_expr, [bytes.fromhex(SAMPLE_ID), None], "binary") == [
        SAMPLE_ID,
        None,
    ]
    with pytest.raises(PySparkException, match="not an id of 12 bytes: 0102"):
        evaluate(spark, strict_expr, [b"\x01\x02"], "binary")


def test_creation_time_is_unsigned(spark):
    ids = [
        SAMPLE_ID,
        SAMPLE_ID.upper(),
        "8" + "0" * 23,
        SAMPLE_ID[:-1],
        SAMPLE_ID + "\n",
        "z" * 24,
        None,
    ]
    seconds = evaluate(spark, unix_seconds(creation_time("value")), ids)
    assert seconds == [0x5AA806A8, 0x5AA806A8, 2**31, None, None, None, None]


def test_dates_parse_without_time_zone_conversion(spark):
    values = [
        "2021-06-09T01:00:00.000000+05:30Z",
        "2021-06-09T23:30:00-05:00",
        "2021-06-09 23:59Z",
        "2021-06-09",
        "20210609",
        "2021-160",
    ]
    assert evaluate(spark, parse_iso_date("value"), values) == [date(2021, 6, 9)] * len(
        values
    )


def test_invalid_or_unsupported_dates_parse_to_null(spark):
    values = [
        *(
            "2021-06-09T01:00:00-05:00Z",
            "2021-06-09Tjunk",
            "2021-06-09T25:00",
            "2021-02-29",
        ),
        *(
            "2021-366",
            "2021-W23-3",
            "1623200400000",
            " 2021-06-09",
            "٢٠٢١-06-09",
            "",
            None,
        ),
    ]
    assert evaluate(spark, parse_iso_date("value"), values) == [None] * len(values)


def test_strict_date_parsing_reports_invalid_value(spark):
    with pytest.raises(PySparkException, match="not an ISO-8601 date: soon"):
        evaluate(
            spark, parse_iso_date("value", strict=True), [None, "2021-06-09", "soon"]
        )


def test_day_and_week_boundaries_use_utc(spark):
    timestamps = [
        at("2024-09-01T23:59:59.999999"),
        at("2024-09-02"),
        at("1969-12-31T23:59:59.5"),
    ]
    days = evaluate(spark, utc_day("value"), timestamps, "timestamp")
    weeks = evaluate(spark, utc_week("value"), timestamps, "timestamp")
    assert days == [date(2024, 9, 1), date(2024, 9, 2), date(1969, 12, 31)]
    assert weeks == [date(2024, 8, 26), date(2024, 9, 2), date(1969, 12, 29)]


@pytest.mark.parametrize(
    ("bound", "day"),
    [
        ("today", TODAY),
        ("yesterday", date(2025, 2, 28)),
        ("30daysAgo", date(2025, 1, 30)),
        ("2024-02-29", date(2024, 2, 29)),
    ],
)
def test_resolve_day_accepts_relative_and_absolute_bounds(bound, day):
    assert resolve_day(bound, TODAY) == day


@pytest.mark.parametrize(
    "bound",
    [
        "",
        "Today",
        "20240101",
        "2023-02-29",
        "-1daysAgo",
        "daysAgo",
        "9999999999daysAgo",
    ],
)
def test_resolve_day_rejects_invalid_bounds(bound):
    with pytest.raises(ValueError, match="is not a date"):
        resolve_day(bound, TODAY)


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="lies after"):
        DateRange.resolve("today", "yesterday", TODAY)


def test_today_defaults_to_current_utc_date():
    before = datetime.now(UTC).date()
    assert before <= DateRange.resolve("today", "today").end <= datetime.now(UTC).date()


def test_single_day_range_spans_25_hours_when_dst_ends(spark):
    date_range = DateRange.resolve(
        "2024-11-03", "2024-11-03", time_zone="America/New_York"
    )
    timestamps = [
        "2024-11-03T03:59:59",
        "2024-11-03T04:00",
        "2024-11-04T04:59:59",
        "2024-11-04T05:00",
    ]
    in_range = evaluate(
        spark, date_range.holds("value"), map(at, timestamps), "timestamp"
    )
    assert in_range == [False, True, True, False]
