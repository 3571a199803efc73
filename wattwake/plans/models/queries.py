"""Queries that fit the models to a data directory's `sensor_log` table."""

from pyspark.sql import DataFrame, SparkSession

from wattwake.plans.models import battery, engine
from wattwake.sources.storage import unique_folder_path
from wattwake.sources.tables import read_table


def efficiency_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust efficiency curve per vessel by iteratively removing outliers from each speed bin."""
    return engine.compute_clipped_efficiency(read_table(spark, data_dir, "sensor_log"))


def approx_efficiency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fleet-wide percentiles of watts per knot for each speed bin."""
    return engine.compute_efficiency_quantiles(
        read_table(spark, data_dir, "sensor_log")
    )


def power_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power-law curve of watts against speed for each vessel."""
    return engine.fit_power_curves(read_table(spark, data_dir, "sensor_log"))


def power_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict engine power from speed and vessel, and evaluate the model on held-out days."""
    log = read_table(spark, data_dir, "sensor_log")
    return engine.score_demand_model(log, unique_folder_path(spark, "demand-model"))


def operating_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the fleet's speed and battery power readings to validate the fixed thresholds."""
    return engine.cluster_operating_modes(read_table(spark, data_dir, "sensor_log"))


def battery_capacity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vessel's actual battery capacity to validate the value assumed in range estimates."""
    return battery.estimate_capacity(read_table(spark, data_dir, "sensor_log"))


def soc_estimation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate state of charge from voltage and current to impute missing monitor readings."""
    return battery.estimate_state_of_charge(read_table(spark, data_dir, "sensor_log"))
