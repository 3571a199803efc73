"""Tests for logbook episodes and passages, using tracks small enough to verify by hand."""

import pytest

from tests.builders import at, make_sensor_log, collect_tuples
from tests.comparison import assert_same_rows, run_sql
from wattwake.plans.logbook.episodes import (
    summarise_charging_periods,
    summarise_engine_runs,
)
from wattwake.plans.logbook.faults import find_frozen_gps_periods
from wattwake.plans.logbook.passages import write_logbook
from wattwake.plans.logbook.queries import passage_logbook
from wattwake.sql_definitions import load_sql_definition


def make_stationary_log(spark, amps_by_second: dict[float, float]):
    return make_sensor_log(
        spark,
        [(second, 50, amps, 60, 22, 0) for second, amps in amps_by_second.items()],
    )


def test_engine_run_splits_on_gap_longer_than_61_seconds(spark):
    runs_df = summarise_engine_runs(
        make_stationary_log(
            spark, {0: -0.5, 61: -0.5, 97: -19.5, 158.5: -10, 160: 0, 161: -10}
        )
    )
    assert collect_tuples(
        runs_df, "run_no", "row_count", "seconds", "idling_seconds", "energy_wh"
    ) == [
        pytest.approx((1, 3, 97, 61, 25 * 61 / 3600 + 5)),
        (2, 1, 0, 0, 0),
        (3, 1, 0, 0, 0),
    ]


def test_charging_uses_trapezoidal_integration_and_ends_at_zero_current(spark):
    sessions_df = summarise_charging_periods(
        make_stationary_log(spark, {0: 10, 36: 30, 40: 0, 50: 300, 60: 301})
    )
    assert collect_tuples(
        sessions_df, "session_no", "row_count", "peak_amps", "charge_ah", "energy_wh"
    ) == [
        pytest.approx((1, 2, 30, 0.2, 10)),
        (2, 1, 300, 0, 0),
    ]


def test_frozen_gps_period_requires_five_distinct_timestamps(spark):
    seconds_by_lat = {
        60.0: [0, 1, 2, 3, 3, 3],
        61.0: [10, 11, 12, 13, 74],
        62.0: [80, 81, 82, 83, 145],
    }
    log_df = make_sensor_log(
        spark,
        [
            (second, 50, -10, lat, 22, 2)
            for lat, seconds in seconds_by_lat.items()
            for second in seconds
        ],
    )
    assert collect_tuples(
        find_frozen_gps_periods(log_df), "start_ts", "end_ts", "row_count"
    ) == [(at(10), at(74), 5)]


def test_passages_match_moorings_within_five_minutes_and_rerun_is_idempotent(
    spark, tmp_path
):
    def make_moored_rows(seconds: list[int], lat: float) -> list[tuple]:
        return [(second, 50, 0, lat, 22.0005, 0) for second in seconds]

    moving_rows = [
        (302, 50, -20, 60.001, 22, 2),
        (338, 50, -20, 60.002, 22, 2),
        (374, 50, 1, 60.003, 22, 2),
    ]
    rows = [
        *make_moored_rows([0, 1, 2], 60.0005),
        *moving_rows,
        *make_moored_rows([675, 676, 677], 60.1005),
        (678, 50, -20, 60.1, 22, 2),
    ]
    for _ in range(2):
        passages_df = write_logbook(
            make_sensor_log(spark, [*rows, *make_moored_rows([680], 60.2005)]),
            str(tmp_path),
        )
    columns = (
        "trip_no",
        "from_lat_cell",
        "to_lat_cell",
        "motoring_hours",
        "sailing_hours",
        "motoring_wh",
        "waypoints",
    )
    assert collect_tuples(passages_df, *columns) == [
        pytest.approx((1, 60_000, None, 0.01, 0.01, 10, 2)),
        pytest.approx((2, 60_100, None, 1 / 3600, 0, 1000 / 3600, 1)),
    ]


@pytest.mark.parametrize(
    "session, folder", [("spark", "fleet_dir"), ("strained_spark", "odd_fleet_dir")]
)
def test_passages_match_sql_definition(request, session, folder):
    data_dir = request.getfixturevalue(folder)
    passages_df = passage_logbook(request.getfixturevalue(session), data_dir)
    assert_same_rows(
        passages_df.drop("waypoints").toArrow(),
        run_sql(load_sql_definition("passage_figures"), data_dir),
    )
