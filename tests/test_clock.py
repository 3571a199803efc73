"""Tests for vessel-clock timestamp arithmetic within the session time zone's daylight saving (DST) gap."""

from datetime import date, datetime

from tests.builders import frame
from wattwake.functions import clock


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamps = [
        (datetime(2024, 3, 10, 1, 59, 59), datetime(2024, 3, 10, 2, 30, 5, 120000))
    ]
    actual_df = frame(
        spark, timestamps, "before timestamp_ntz, ts timestamp_ntz"
    ).select(
        clock.micros_between("before", "ts"),
        clock.add_micros("before", 1_000_001),
        clock.truncate_to_minute("ts"),
        clock.hour_start("ts"),
        clock.truncate_to_month("ts"),
        clock.format_iso_timestamp("ts"),
        clock.format_iso_timestamp("before"),
    )
    assert tuple(actual_df.first()) == (
        1_806_120_000,
        datetime(2024, 3, 10, 2, 0, 0, 1),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2),
        date(2024, 3, 1),
        "2024-03-10T02:30:05.120000",
        "2024-03-10T01:59:59",
    )


def test_microsecond_arithmetic_is_exact_over_full_datetime_range(spark):
    bounds_df = frame(
        spark, [(datetime.min, datetime.max)], "first timestamp_ntz, last timestamp_ntz"
    )
    assert bounds_df.select(
        clock.add_micros("first", clock.micros_between("first", "last"))
        == bounds_df["last"]
    ).first()[0]
