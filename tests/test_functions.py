"""Tests for calendar, rounding and name column functions against Python reference results."""

import math
from datetime import UTC, datetime
from fractions import Fraction
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from repotide.functions import arithmetic, durations, names, times
from tests.support import at, make_df, collect_in_order


def evaluate(spark, expression, values, data_type="string"):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_in_order(input_df.select(expression))]


def test_integer_division_is_exact_for_negative_and_large_values(spark):
    values = [*range(-15, 16), 2**60 + 1, -(2**60) - 1]
    assert evaluate(spark, arithmetic.floor_div("value", 7), values, "bigint") == [
        value // 7 for value in values
    ]
    assert evaluate(spark, arithmetic.ceil_div("value", 7), values, "bigint") == [
        math.ceil(Fraction(value, 7)) for value in values
    ]


def test_calendar_labels_match_python_over_eighty_years(spark):
    seconds = range(-10 * 365 * times.DAY, 70 * 365 * times.DAY, times.DAY - 3607)
    timestamp = F.timestamp_seconds("id")
    labels = spark.range(seconds.start, seconds.stop, seconds.step).select(
        times.week_label(times.year_week(timestamp)),
        times.month_label(times.month_number(timestamp)),
        times.date_label("id"),
        F.datediff(
            times.utc_date(timestamp),
            times.week_start_date(times.monday_week(timestamp)),
        ),
    )
    datetimes = [datetime.fromtimestamp(second, UTC) for second in seconds]
    assert collect_in_order(labels) == [
        (f"{dt:%Y-W%W}", f"{dt:%Y-%m}", f"{dt:%F}", dt.weekday()) for dt in datetimes
    ]


@pytest.mark.parametrize(
    "tz", ["UTC", "Asia/Kolkata", "America/New_York", "Australia/Lord_Howe"]
)
def test_hour_of_week_handles_daylight_saving(spark, tz):
    timestamps = [at(minutes=-47 * step) for step in range(12_000)]
    local_times = [timestamp.astimezone(ZoneInfo(tz)) for timestamp in timestamps]
    assert evaluate(
        spark, times.hour_of_week("value", tz), timestamps, "timestamp"
    ) == [dt.isoweekday() % 7 * 24 + dt.hour for dt in local_times]


def test_parse_time_applies_utc_offset(spark):
    texts = [
        "2024-02-29T23:59:59Z",
        "2026-01-01T00:00:00+05:30",
        "2026-01-01T00:00:00-00:45",
        "1969-12-31T23:59:59+23:59",
    ]
    expected = [datetime.fromisoformat(text) for text in texts]
    assert evaluate(spark, times.parse_time("value"), texts) == expected


def test_parse_time_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "2026-01-01",
        "2026-01-01T00:00:00",
        "2026-01-01 00:00:00Z",
        "2026-01-01T00:00:00.5Z",
        "2026-01-01T00:00:00z",
        "2026-01-01T00:00:00Z\n",
        " 2026-01-01T00:00:00Z",
        "2026-01-01T00:00:00+0530",
        "2026-01-01T00:00:00+05:60",
        "2026-01-01T24:00:00Z",
        "2026-01-01T23:59:60Z",
        "2025-02-29T00:00:00Z",
        "0000-01-01T00:00:00Z",
    ]
    assert evaluate(spark, times.parse_time("value"), texts) == [None] * len(texts)


def test_report_and_digest_hours_rounding_at_three_minute_steps(spark):
    seconds = range(-180 * 3000, 180 * 3000, 180)
    total_and_count = F.col("value"), F.lit(1)
    assert evaluate(
        spark, durations.report_hours(*total_and_count), seconds, "bigint"
    ) == [math.floor(Fraction(value, 360) + Fraction(1, 2)) / 10 for value in seconds]
    assert evaluate(
        spark, durations.digest_hours(*total_and_count), seconds, "bigint"
    ) == [round(value / 3600, 1) for value in seconds]


def test_duration_bucket_lower_bound_is_inclusive(spark):
    label = durations.bucket_label(durations.bucket_index("value"))
    bounds = [hours * 3600 for hours in (4, 12, 24, 72, 168)]
    assert evaluate(spark, label, bounds, "bigint") == [
        "4-12h",
        "12-24h",
        "1-3d",
        "3-7d",
        "7d+",
    ]
    below_bounds = [bound - 1 for bound in (0, *bounds)]
    assert evaluate(spark, label, below_bounds, "bigint") == [
        "0-4h",
        *durations.BUCKET_LABELS[:-1],
    ]


def test_is_bot_matches_literal_bot_tag_ignoring_ascii_case(spark):
    expected = {
        "a[bot]": True,
        "[BoT]x": True,
        "bob": False,
        "[b]ot": False,
        "[ｂot]": False,
    }
    assert evaluate(spark, names.is_bot("value"), expected) == list(expected.values())
