"""Tests comparing the logger's computed snapshots with a reference loop that polls on every tick."""

import random

import pytest
from pyspark.sql import functions as F

from tests.builders import at, frame, collect_tuples
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.logger.snapshots import build_live_snapshots
from wattwake.settings import LoggerSettings

CONFIG = MonitorConfig({"a.b.battery": {"/Soc": "soc"}})


def test_snapshots_match_reference_polling_loop(spark):
    rng = random.Random(9)
    times_ms = sorted(
        rng.choice([5, 40, 200, 310]) * 1000 + 250 * rng.randrange(80)
        for _ in range(150)
    )
    changes = [
        (
            ms,
            rng.choice(["a.b.battery.1", "a.b.battery.2"]),
            rng.choice([None, 1.0, 2.0]),
        )
        for ms in times_ms
    ]
    runs = [
        (0, 400_000, 3, 1000, 60_000),
        (10_000, 325_000, 4, 7000, 45_000),
        (45_250, 300_000, 30, 250, 900),
    ]

    expected = []
    for run_id, (start, end, _, min_interval_ms, max_interval_ms) in enumerate(runs):
        value_by_service = {}
        cached_value = None
        last_snapshot_ms = None
        for tick in range(start, end + 1, min_interval_ms):
            changed = False
            for ms, service, value in changes:
                if (
                    max(start, tick - min_interval_ms) <= ms < tick
                    and value_by_service.get(service) != value
                ):
                    value_by_service[service], cached_value, changed = (
                        value,
                        value,
                        True,
                    )
            heartbeat_due = (
                last_snapshot_ms is None or tick - last_snapshot_ms >= max_interval_ms
            )
            if changed or heartbeat_due:
                expected.append((run_id, at(tick / 1000), cached_value))
                last_snapshot_ms = tick

    signal_rows = [
        (n, 1, at(ms / 1000), at(ms / 1000), name, "/Soc", v, None)
        for n, (ms, name, v) in enumerate(changes)
    ]
    run_rows = [
        (n, 1, at(start / 1000), at(end / 1000), True, *settings)
        for n, (start, end, *settings) in enumerate(runs)
    ]
    runs_df = frame(spark, run_rows, "logger_runs")
    actual_df = build_live_snapshots(
        frame(spark, signal_rows, "value_changes"), runs_df, CONFIG
    )
    assert collect_tuples(actual_df, "run_id", "ts", "soc") == expected


def test_long_idle_run_emits_heartbeats_until_it_ends(spark):
    runs_df = frame(
        spark, [(1, 1, at(0), at(50_000), True, None, 1000, 2000)], "logger_runs"
    )
    actual_df = build_live_snapshots(frame(spark, [], "value_changes"), runs_df, CONFIG)
    assert collect_tuples(actual_df, "ts") == [
        (at(second),) for second in range(0, 50_001, 2)
    ]


def test_five_year_idle_run_is_distributed_across_partitions(spark):
    minutes = 5 * 365 * 24 * 60
    runs_df = frame(
        spark, [(1, 1, at(0), at(minutes * 60), True, None, None, None)], "logger_runs"
    )
    actual_df = build_live_snapshots(frame(spark, [], "value_changes"), runs_df, CONFIG)
    partition_sizes = [
        row["count"]
        for row in actual_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == minutes + 1 and max(partition_sizes) < minutes / 2


@pytest.mark.parametrize("intervals", [(100, 60_000), (1000, 1000), (1000, 600_001)])
def test_invalid_intervals_are_rejected(intervals):
    with pytest.raises(ValueError, match="interval"):
        LoggerSettings(30, *intervals)
