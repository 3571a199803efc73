"""Accuracy tests for sampling, approximate aggregates and ML models, measured against the source data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import frame, make_sensor_log, collect_tuples
from tests.comparison import assert_same_rows, run_sql
from wattwake.operators.clipping import sigma_clip
from wattwake.operators.kmeans import kmeans
from wattwake.plans.models import queries
from wattwake.plans.models.battery import estimate_state_of_charge
from wattwake.plans.models.engine import score_demand_model
from wattwake.plans.models.holdout import is_held_out
from wattwake.plans.strict.charts import sample_points
from wattwake.sources.tables import read_table
from wattwake.sql_definitions import load_sql_definition

ROW_KEY = ["vessel_id", "source_file", "line_no"]
FIFTH_DAY_OFFSET_SECONDS = 4 * 86_400


@pytest.fixture(params=["fleet_dir", "odd_fleet_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def run_reference_query(name: str, data_dir: str):
    return run_sql(load_sql_definition(name), data_dir).to_pandas()


def empirical_cdf(values, thresholds) -> np.ndarray:
    return np.searchsorted(np.sort(values), thresholds, "right") / len(values)


def test_sample_is_representative_and_independent_of_partitioning(spark, data_dir):
    log_df = read_table(spark, data_dir, "sensor_log")
    sample_table = sample_points(log_df).toArrow()
    assert_same_rows(sample_points(log_df.repartition(5, "ts")).toArrow(), sample_table)
    strict_rows = run_reference_query("strict_rows", data_dir)
    sample = sample_table.to_pandas().merge(
        strict_rows, on=ROW_KEY, validate="one_to_one"
    )
    for vessel_id, population in strict_rows.groupby("vessel_id"):
        vessel_sample = sample[sample.vessel_id == vessel_id]
        assert sorted(vessel_sample.draw_no) == list(
            range(1, min(500, len(population)) + 1)
        )
        assert set(vessel_sample.population) == {len(population)}
        for column, values in population[["knots", "watts", "seq"]].items():
            assert (
                np.abs(
                    empirical_cdf(vessel_sample[column], values)
                    - empirical_cdf(values, values)
                ).max()
                < 0.1
            )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    bins = dict(
        list(
            run_reference_query("efficiency_rows", data_dir)
            .groupby("bin_no")
            .efficiency
        )
    )
    estimates = queries.approx_efficiency_quantiles(spark, data_dir).collect()
    assert {row.bin_no: row.data_points for row in estimates} == {
        no: len(values) for no, values in bins.items()
    }
    for bin_no, count, *quantiles in estimates:
        for prob, value in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            count_lt = (bins[bin_no] < value).sum()
            count_le = (bins[bin_no] <= value).sum()
            assert (
                count_lt < count_le
                and count_lt <= (prob + 0.01) * count + 1
                and count_le >= (prob - 0.01) * count - 1
            )


def test_distributed_sigma_clip_matches_single_task_result(spark, strained_spark):
    rng = np.random.default_rng(8)
    groups = [
        [*rng.normal(100, 1, 90), 107, 130, 900],
        [0.1] * 80,
        [*[5.0] * 70, 6.0],
        [1.0, 2.0, 50.0],
    ]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    single_task, distributed = (
        sigma_clip(
            frame(session, rows, "key int, value double"), ["key"], "value", 3
        ).toArrow()
        for session in (spark, strained_spark)
    )
    assert_same_rows(distributed, single_task)
    outcomes = [
        (row["rounds"], row["removed"], row["std"] == 0)
        for row in single_task.sort_by("key").to_pylist()
    ]
    assert outcomes[0][0] >= 3
    assert outcomes[1:] == [(0, 0, True), (1, 1, True), (0, 0, False)]


def test_demand_model_beats_mean_baseline_without_holdout_leakage(
    spark, fleet_dir, tmp_path
):
    log_df = read_table(spark, fleet_dir, "sensor_log")
    scored = score_demand_model(log_df, str(tmp_path)).toPandas()
    rows = (
        run_reference_query("efficiency_rows", fleet_dir)
        .query("knots >= 0.5")
        .dropna(subset="ts")
    )
    is_holdout = rows.ts.dt.day % 5 == 0
    baseline_mae = (
        (rows.watts[is_holdout] - rows.watts[~is_holdout].mean()).abs().mean()
    )
    model_mae = (scored.actual_watts - scored.predicted_watts).abs().mean()
    metrics = spark.read.parquet(str(tmp_path / "demand_errors")).first()
    assert tuple(metrics) == pytest.approx((is_holdout.sum(), model_mae, baseline_mae))
    assert (
        model_mae < 0.5 * baseline_mae
        and scored.predicted_watts.between(0, 11000).all()
    )

    perturbed_df = log_df.withColumn(
        "current_a", F.when(is_held_out(), -1.0).otherwise(F.col("current_a"))
    )
    merged = scored.merge(
        score_demand_model(perturbed_df, str(tmp_path)).toPandas(), on=ROW_KEY
    )
    assert len(merged) == len(scored) and np.allclose(
        merged.predicted_watts_x, merged.predicted_watts_y
    )


def test_charge_model_beats_mean_baseline_without_holdout_leakage(spark, fleet_dir):
    log_df = read_table(spark, fleet_dir, "sensor_log")
    estimates = estimate_state_of_charge(log_df).toPandas()
    rows = (
        run_reference_query("flagged_rows", fleet_dir)
        .query("valid_voltage and valid_current")
        .dropna(subset="ts")
    )
    has_label = rows.soc.between(0, 100)
    is_holdout = rows.ts.dt.day % 5 == 0
    assert dict(estimates.role.value_counts()) == {
        "held_out": (has_label & is_holdout).sum(),
        "missing": (~has_label).sum(),
    }
    baseline_mae = (
        (estimates.actual_soc - rows.soc[has_label & ~is_holdout].mean()).abs().mean()
    )
    assert (
        estimates.actual_soc - estimates.estimated_soc
    ).abs().mean() < 0.2 * baseline_mae
    assert estimates.estimated_soc.between(0, 100).all()

    perturbed_df = log_df.withColumn(
        "soc", F.when(is_held_out(), 1.0).otherwise(F.col("soc"))
    )
    merged = estimates.merge(
        estimate_state_of_charge(perturbed_df).toPandas(), on=ROW_KEY
    )
    assert np.allclose(merged.estimated_soc_x, merged.estimated_soc_y)


def test_models_handle_empty_and_single_row_training_sets(spark, tmp_path):
    holdout_df = make_sensor_log(
        spark, [(FIFTH_DAY_OFFSET_SECONDS, 50, -100, 60, 22, 6)], vessel=2
    )
    train_df = make_sensor_log(
        spark, [(0, 52, -20, 60, 22, 2), (None, 60, -50, 60, 22, 2)]
    )
    for log_df, expected_watts, expected_soc in (
        (holdout_df, None, None),
        (holdout_df.union(train_df), 1040, 90),
    ):
        assert score_demand_model(
            log_df, str(tmp_path)
        ).first().predicted_watts == pytest.approx(expected_watts)
        assert estimate_state_of_charge(log_df).first().estimated_soc == pytest.approx(
            expected_soc
        )


def test_operating_mode_clusters_converge_with_low_error(spark, data_dir):
    valid_rows = run_reference_query("flagged_rows", data_dir).query(
        "valid_voltage and valid_current"
    )
    rows = valid_rows.query("0 <= knots <= 12 and watts <= 11000")
    points = np.column_stack([rows.knots / 12, rows.voltage * rows.current_a / 11000])
    modes = collect_tuples(queries.operating_mode_clusters(spark, data_dir))
    assert [mode[0] for mode in sorted(modes, key=lambda mode: (mode[2], mode[1]))] == [
        1,
        2,
        3,
        4,
        5,
    ]
    centroids = np.array(
        [(knots / 12, watts / 11000) for _, knots, watts, _, _ in modes]
    )
    errors = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for index, (*_, row_count, squared_error) in enumerate(modes):
        in_cluster = errors.argmin(axis=1) == index
        assert (row_count, squared_error) == pytest.approx(
            (in_cluster.sum(), errors[in_cluster, index].sum())
        )
        assert np.linalg.norm(points[in_cluster].mean(axis=0) - centroids[index]) < 0.01
    assert errors.min(axis=1).sum() < 0.35 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(("distinct", "clusters"), [(0, 0), (1, 1), (3, 3), (8, 5)])
def test_kmeans_separates_points_that_share_a_grid_cell(spark, distinct, clusters):
    points = [(0.1 + n * 1e-5, 0.1) for n in range(distinct)] * 3
    result = kmeans(frame(spark, points, "x double, y double"), 5)
    assert len(result) == clusters and sum(cluster.size for cluster in result) == len(
        points
    )
