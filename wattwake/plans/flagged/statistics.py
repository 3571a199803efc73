"""Per-vessel statistics for the flagged analysis."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions import readings
from wattwake.functions.clock import hours
from wattwake.functions.numbers import finite_or_null, holds, sample_stddev, total
from wattwake.operators.track import whole_track
from wattwake.plans.flagged.enrichment import (
    efficiency_rows,
    metric_columns,
    with_meter_steps,
)
from wattwake.settings import FLAGGED, FlaggedRules

KEY_METRIC_COLUMNS = (
    "vessel_id",
    "total_distance_nm",
    "total_engine_hours",
    "total_idling_hours",
    "avg_engine_efficiency",
    "max_speed_knots",
    "avg_engine_power",
    "max_engine_power",
    "data_points",
    "valid_gps_points",
    "efficiency_data_points",
)
SUMMARY_INPUTS = ("valid_gps", "engine_step_us", "idling_step_us")


def bin_centre_knots() -> Column:
    """Return the midpoint of the row's speed bin, in knots."""
    return F.col("bin_no") + 0.5


def efficiency_curve(
    log_df: DataFrame, group_key: Column | str, rules: FlaggedRules = FLAGGED
) -> DataFrame:
    """Aggregate efficiency, power and range by `group_key` and speed bin, dropping bins with too few rows.

    The range is the distance covered on a full battery at the bin's mean power and midpoint speed. All metrics
    are mergeable aggregates, so this also supports streaming DataFrames.
    """
    endurance_hours = rules.battery_ah * F.col("voltage_mean") / F.col("power_mean")
    return (
        efficiency_rows(log_df, rules)
        .groupBy(group_key, "bin_no")
        .agg(
            F.count("*").alias("data_points"),
            F.avg("efficiency").alias("efficiency_mean"),
            sample_stddev("efficiency").alias("efficiency_std"),
            F.avg("watts").alias("power_mean"),
            F.avg("voltage").alias("voltage_mean"),
        )
        .where(F.col("data_points") >= rules.min_bin_rows)
        .withColumn("theoretical_range_nm", endurance_hours * bin_centre_knots())
    )


def speed_bins(log_df: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Return each vessel's `efficiency_curve`, with a label for each bin."""
    curve_df = efficiency_curve(log_df, "vessel_id", rules)
    label = F.format_string("%d.0-%d.0", "bin_no", F.col("bin_no") + 1)
    return curve_df.select(
        "vessel_id", "bin_no", label.alias("speed_bin"), *curve_df.columns[2:]
    )


def quality_counts(log_df: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Count, per vessel, the rows that fail each data quality check and the rows that pass all of them."""
    violations = {
        "invalid_voltage": ~holds(readings.valid_voltage(rules)),
        "invalid_current": ~holds(readings.valid_current(rules)),
        "invalid_gps": ~holds(readings.has_fix()),
        "over_speed": holds(
            readings.knots(finite_or_null("gps_speed")) > rules.max_knots
        ),
        "over_power": holds(
            readings.engine_on(rules) & (readings.discharge_watts() > rules.max_watts)
        ),
        "missing_ts": F.col("ts").isNull(),
    }
    return log_df.groupBy("vessel_id").agg(
        F.count("*").alias("total_rows"),
        *[F.count_if(condition).alias(name) for name, condition in violations.items()],
        F.count_if(~reduce(or_, violations.values())).alias("clean_rows"),
    )


def summary_stats(log_df: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Compute lifetime statistics per vessel. Deltas are summed directly, so no running totals are needed."""
    return summarise(
        with_meter_steps(whole_track(log_df), rules)
        .rows()
        .withColumns(metric_columns(rules))
    )


def summarise(processed_df: DataFrame) -> DataFrame:
    """Compute `summary_stats` from a processed log that includes the `SUMMARY_INPUTS` columns."""
    positive_watts = F.when(F.col("engine_watts") > 0, F.col("engine_watts"))
    return processed_df.groupBy("vessel_id").agg(
        total("distance_nm").alias("total_distance_nm"),
        hours(F.sum("engine_step_us")).alias("total_engine_hours"),
        hours(F.sum("idling_step_us")).alias("total_idling_hours"),
        F.count("*").alias("data_points"),
        F.count_if("valid_gps").alias("valid_gps_points"),
        F.count("engine_efficiency").alias("efficiency_data_points"),
        F.avg("engine_efficiency").alias("avg_engine_efficiency"),
        F.min("engine_efficiency").alias("min_engine_efficiency"),
        F.max("engine_efficiency").alias("max_engine_efficiency"),
        F.max("speed_knots").alias("max_speed_knots"),
        F.avg(positive_watts).alias("avg_engine_power"),
        F.max(positive_watts).alias("max_engine_power"),
    )
