"""Test the flagged and strict analyses on GPS tracks small enough to verify by hand."""

import csv
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_sensor_log, collect_tuples
from tests.comparison import assert_same_rows
from wattwake.functions.clock import timestamp_literal
from wattwake.plans.flagged import job as flagged_job
from wattwake.plans.flagged.enrichment import PROCESSED_COLUMNS, processed_log
from wattwake.plans.flagged.increments import ProcessedLog
from wattwake.plans.flagged.statistics import speed_bins
from wattwake.plans.strict import job as strict_job
from wattwake.plans.strict.queries import strict_report_text
from wattwake.settings import FlaggedRules

# 0.0002 degrees along a meridian, whose radius of curvature at 60 degrees north is 6383454 m.
SEGMENT_NM = math.radians(0.0002) * 6_383_454 / 1852
CRUISE_WH_PER_NM = 1040 / 3.88768
# Pairs of input snapshot and expected (segment distance, watts, engine seconds, idling seconds, efficiency).
VOYAGE = [
    ((0, 52, -20, 60.0, 22, 2), (0, 1040, 0, 0, CRUISE_WH_PER_NM)),
    ((10, 52, -20, 60.0002, 22, 2), (SEGMENT_NM, 1040, 10, 0, CRUISE_WH_PER_NM)),
    ((20, 52, -0.5, 60.0004, 22, 0), (SEGMENT_NM, 26, 20, 0, None)),
    ((30, 52, -0.4, 60.0004, 22, 0), (0, 20.8, 30, 10, None)),
    ((40, 40, -20, 60.0006, 22, 2), (SEGMENT_NM, None, 30, 10, None)),
    ((50, 52, -20, 0, 22, 2), (None, 1040, 30, 10, CRUISE_WH_PER_NM)),
    ((111, 52, -20, 60.0008, 22, 2), (SEGMENT_NM, 1040, 91, 10, CRUISE_WH_PER_NM)),
    ((173, 52, -20, 60.001, 22, 2), (SEGMENT_NM, 1040, 91, 10, CRUISE_WH_PER_NM)),
    ((174, 60, -200, 60.1, 22, 7), (0, 0, 92, 10, None)),
    ((175, 52, 5, 60.1, 22, 2), (0, None, 92, 10, None)),
    ((176, 52, -30, 60.1, 22, None), (0, 1560, 92, 10, None)),
]


@pytest.fixture(scope="module")
def voyage(spark):
    return make_sensor_log(spark, [snapshot for snapshot, _ in VOYAGE])


def test_flagged_analysis_exports_all_rows_and_overwrites_on_rerun(voyage, tmp_path):
    flagged_job.analyse(
        voyage.withColumn("vessel_id", F.col("vessel_id") + 1), str(tmp_path)
    )
    summary = flagged_job.analyse(voyage, str(tmp_path)).collect()
    assert [tuple(row) for row in summary] == [
        pytest.approx(
            (
                1,
                5 * SEGMENT_NM,
                92 / 3600,
                10 / 3600,
                CRUISE_WH_PER_NM,
                3.88768,
                850.85,
                1560,
                11,
                10,
                5,
            )
        )
    ]
    files = (tmp_path / "processed_data" / "processed_log").glob("*.csv")
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    columns = (
        "distance_nm",
        "engine_watts",
        "engine_seconds",
        "idling_seconds",
        "engine_efficiency",
    )
    for row, (_, expected) in zip(
        sorted(rows, key=lambda row: row["ts"]), VOYAGE, strict=True
    ):
        assert tuple(
            float(row[name]) if row[name] else None for name in columns
        ) == pytest.approx(expected)


def test_theoretical_range_scales_with_configured_battery_capacity(voyage):
    columns = ("speed_bin", "data_points", "efficiency_std", "theoretical_range_nm")
    assert collect_tuples(speed_bins(voyage), *columns) == [("3.0-4.0", 5, 0, 52.5)]
    assert collect_tuples(
        speed_bins(voyage, FlaggedRules(battery_ah=100)), *columns
    ) == [("3.0-4.0", 5, 0, 17.5)]


def test_incremental_load_matches_full_run_after_failed_commit_and_replay(
    spark, voyage, tmp_path
):
    def get_batch(start: int, end: int):
        return voyage.where(
            F.col("ts").between(
                timestamp_literal(at(start)), timestamp_literal(at(end))
            )
        )

    ProcessedLog(spark, str(tmp_path)).extend_by_year(get_batch(0, 40))
    ProcessedLog(spark, str(tmp_path)).extend(get_batch(50, 50))
    next(Path(tmp_path, "states").glob("*/commit=1/_SUCCESS")).unlink()

    resumed = ProcessedLog(spark, str(tmp_path))
    resumed.extend_by_year(voyage)
    assert not resumed.extend(
        get_batch(0, 40).union(
            make_sensor_log(spark, [(55, 52, -20, 60, 22, 2)], file="late.csv")
        )
    )
    assert collect_tuples(resumed.refused.read(), "source_file") == [("late.csv",)]
    assert collect_tuples(resumed.closing_states(), "log_year", "total_rows") == [
        (2025, len(VOYAGE))
    ]
    assert_same_rows(
        resumed.rows.read().select(*PROCESSED_COLUMNS).toArrow(),
        processed_log(voyage).toArrow(),
    )


def test_strict_report_includes_long_gap_in_distance_but_not_running_time(
    spark, tmp_path
):
    """Ten degrees of longitude at the equator is 1/36 of the circumference: 601.08 nm."""
    rows = [(0, 50, -10, 0, 20, 2), (300, 50, -30, 0, 20, 2), (601, 50, -20, 0, 30, 2)]
    make_sensor_log(spark, rows).write.parquet(str(tmp_path / "sensor_log.parquet"))
    lines = {
        " ".join(line.split())
        for line in strict_report_text(spark, str(tmp_path)).first().report.splitlines()
    }
    assert {
        "Distance 601.08 nm",
        "Running time 0.1 h (300 s)",
        "Interruptions 1 longer than 300 s",
    } <= lines
    assert {"Mean 1000 W (1.0 kW)", "Estimated energy 0.08 kWh"} <= lines


def test_strict_report_omits_sections_without_data(spark, voyage, tmp_path):
    moored_df = make_sensor_log(spark, [(0, 12, -2, 55, 12, 0)], vessel=2)
    charging_df = make_sensor_log(spark, [(0, 52, 10, 55, 12, 0)], vessel=3)
    summary_df = strict_job.analyse(
        voyage.union(moored_df).union(charging_df), str(tmp_path)
    )
    assert collect_tuples(summary_df, "vessel_id", "data_points", "idle_points") == [
        (1, 8, 2),
        (2, 1, 1),
    ]

    def read_report(vessel_id: int) -> list[str]:
        text = (tmp_path / "reports" / str(vessel_id) / "summary.txt").read_text()
        return [" ".join(line.split()) for line in text.splitlines() if line]

    for line in (
        "Peak 1040 W (1.0 kW)",
        "2-4 kn 257.2 W/kn at 1000 W (6 rows)",
        "Running time 0.0 h (173 s)",
    ):
        assert line in read_report(1)
    assert read_report(2) == [
        "Engine report for vessel 2",
        "Overview",
        "Rows under engine 1",
        "Period 2025-01-01 10:00:00 to 2025-01-01 10:00:00",
        "Distance 0.00 nm",
        "Power, moving or not",
        "Mean 24 W (0.0 kW)",
        "Peak 24 W (0.0 kW)",
        "Idle and moving",
        "Below 0.5 kn 1 rows",
        "Moving 0 rows",
        "Mean idle draw 24 W (1.0 A at 24 V)",
    ]
    assert read_report(3) == [
        "Engine report for vessel 3",
        "Overview",
        "Rows under engine 0",
    ]
    assert {"cleaning_audit", "speed_bands", "chart_points", "chart_histogram"} < {
        p.name for p in tmp_path.iterdir()
    }
