"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import HEADER, START, frame
from tests.executions import executed, metric_totals
from wattwake.plans.bus.queries import changed_values_only
from wattwake.plans.flagged import job as flagged_job
from wattwake.plans.flagged.enrichment import processed_log
from wattwake.plans.flagged.queries import flagged_engine_time, flagged_speed_bins
from wattwake.plans.ingest.parsing import LONG_FILE_BYTES, parse_files
from wattwake.plans.logbook.queries import telemetry_rollups, trip_detection
from wattwake.plans.strict.queries import strict_track_segments
from wattwake.sources.tables import read_table


def explain_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_efficiency_curve_prunes_columns_and_pushes_down_filters(
    spark, fleet_dir, capsys
):
    plan = explain_plan(flagged_speed_bins(spark, fleet_dir), capsys)
    assert (
        "ReadSchema: struct<vessel_id:bigint,voltage:double,current_a:double,gps_speed:double>"
        in plan
    )
    assert (
        "GreaterThanOrEqual(voltage,45.0)" in plan
        and "LessThan(current_a,-0.5)" in plan
    )


def test_engine_time_prunes_position_columns(spark, fleet_dir, capsys):
    assert "gps_lat" not in explain_plan(flagged_engine_time(spark, fleet_dir), capsys)


def test_processed_log_uses_one_shuffle_and_one_sort_even_when_sliced(
    either_spark, odd_fleet_dir, capsys
):
    operators = parse_operators(
        explain_plan(
            processed_log(read_table(either_spark, odd_fleet_dir, "sensor_log")), capsys
        )
    )
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)
    assert not [
        name
        for name in operators
        if "Python" in name or "NestedLoop" in name or "Cartesian" in name
    ]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [(trip_detection, 1), (changed_values_only, 1), (telemetry_rollups, 2)],
)
def test_chained_transformations_scan_once_and_reuse_partitioning(
    spark, fleet_dir, capsys, query, shuffles
):
    operators = parse_operators(explain_plan(query(spark, fleet_dir), capsys))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, shuffles)


def test_parsing_shuffles_only_chunks_of_large_files(spark):
    def count_shuffled_records(text: str) -> int:
        with executed(spark) as nodes:
            parse_files(
                frame(
                    spark, [(n, 1, "a.csv", START, text) for n in range(3)], "log_files"
                )
            ).toArrow()
        return sum(metric_totals(nodes, "Exchange", "shuffle records written"))

    assert count_shuffled_records(f"{HEADER}\n,1" * 100) == 0
    assert (
        count_shuffled_records(HEADER + f"\n,1{' ' * (LONG_FILE_BYTES // 3000)}" * 3000)
        == 6
    )


def test_flagged_analysis_sorts_track_once(spark, odd_fleet_dir, tmp_path):
    with executed(spark) as nodes:
        flagged_job.analyse(
            read_table(spark, odd_fleet_dir, "sensor_log"), str(tmp_path)
        )
    assert sum(node.name == "Sort" for node in nodes) == 1


def test_short_geodesics_use_whole_stage_codegen(spark, odd_fleet_dir, capsys):
    segments_df = strict_track_segments(spark, odd_fleet_dir)
    segments_df.collect()
    segments_df.explain()
    nodes = [
        line
        for line in capsys.readouterr().out.partition("Initial Plan")[0].splitlines()
        if "ASIN" in line
    ]
    assert nodes and all(re.match(r"\W*\*\(\d+\) Project", line) for line in nodes)
