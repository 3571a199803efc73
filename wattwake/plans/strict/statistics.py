"""Distance, time, power and efficiency metrics for each vessel under engine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions.clock import hours, seconds_to_micros, micros_between, seconds
from wattwake.functions.geodesy import geodesic_nm, nearby_nm, position
from wattwake.functions.numbers import zero_if_null, total
from wattwake.operators.series import Series
from wattwake.operators.track import whole_track
from wattwake.plans.strict.cleaning import (
    clean_rows,
    is_strict,
    get_moving_rows,
    operation_columns,
)
from wattwake.settings import STRICT, StrictRules


def with_segments(
    track: Series, is_valid: Column, rules: StrictRules = STRICT
) -> Series:
    """Compute segments between consecutive rows matching `is_valid`, spanning any invalid rows in between.

    Adds `segment_nm`, `segment_us`, and `counted_us`, which is null if the duration is too long or
    unknown. Such segments are flagged with `is_gap` but still count toward distance.
    """
    with_previous = track.previous(
        last_kept=F.when(is_valid, F.struct("ts", position().alias("position")))
    )
    duration_us = F.col("segment_us")
    endpoints = (F.col("last_kept.position"), position())
    return (
        with_previous.with_columns(
            segment_nm=zero_if_null(F.when(is_valid, nearby_nm(*endpoints))),
            segment_us=F.when(is_valid, micros_between("last_kept.ts", "ts")),
        )
        .with_columns(
            counted_us=F.when(
                duration_us <= seconds_to_micros(rules.max_step_seconds), duration_us
            )
        )
        .with_columns(
            is_gap=is_valid
            & F.col("last_kept").isNotNull()
            & F.col("counted_us").isNull()
        )
        .with_columns(segment_nm=geodesic_nm(*endpoints, nearby=F.col("segment_nm")))
    )


def build_track_segments(log: DataFrame, rules: StrictRules = STRICT) -> DataFrame:
    """Return the cleaned rows with their operation and segment columns."""
    track = whole_track(log).where(is_strict(rules))
    return (
        with_segments(track, F.lit(True), rules)
        .rows()
        .withColumns(operation_columns(rules))
    )


def speed_bands(log: DataFrame, rules: StrictRules = STRICT) -> DataFrame:
    """Compute mean efficiency and power per vessel and speed band (lower bound inclusive, upper exclusive)."""
    lower_bound = F.floor(F.col("speed_knots") / rules.band_knots) * rules.band_knots
    return (
        get_moving_rows(log, rules)
        .where(F.col("speed_knots") < rules.max_knots)
        .groupBy("vessel_id", lower_bound.alias("from_knots"))
        .agg(
            F.count("*").alias("data_points"),
            F.avg("efficiency").alias("avg_efficiency"),
            F.avg("power_watts").alias("avg_watts"),
        )
        .withColumn(
            "band",
            F.concat_ws("-", "from_knots", F.col("from_knots") + rules.band_knots),
        )
        .select(
            "vessel_id",
            "band",
            "from_knots",
            "data_points",
            "avg_efficiency",
            "avg_watts",
        )
    )


def compute_operation_breakdown(
    log: DataFrame, rules: StrictRules = STRICT
) -> DataFrame:
    """Compute order-independent metrics per vessel: time range, power, speed, and idle and moving counts."""
    return (
        clean_rows(log, rules).groupBy("vessel_id").agg(*_operation_aggregates(rules))
    )


def compute_engine_usage(log: DataFrame, rules: StrictRules = STRICT) -> DataFrame:
    """Compute engine time, distance, gap count and estimated energy per vessel with at least one segment."""
    usage = (
        build_track_segments(log, rules)
        .groupBy("vessel_id")
        .agg(F.count("*").alias("rows"), *_usage_aggregates())
    )
    return usage.where(F.col("rows") > 1).drop("rows")


def compute_vessel_summary(log: DataFrame, rules: StrictRules = STRICT) -> DataFrame:
    """Compute each vessel's operation breakdown, engine usage and efficiency range in a single pass."""
    aggregates = [
        *_operation_aggregates(rules),
        *_usage_aggregates(),
        *efficiency_range_aggregates(),
    ]
    return build_track_segments(log, rules).groupBy("vessel_id").agg(*aggregates)


def efficiency_range_aggregates() -> list[Column]:
    """Return aggregate expressions for the minimum and maximum efficiency."""
    return [
        F.min("efficiency").alias("min_efficiency"),
        F.max("efficiency").alias("max_efficiency"),
    ]


def _operation_aggregates(rules: StrictRules) -> list[Column]:
    is_idle = F.col("motion") == "idle"
    idle_watts = F.avg(F.when(is_idle, F.col("power_watts")))
    valid_moving_knots = F.when(F.col("efficiency").isNotNull(), F.col("speed_knots"))
    return [
        F.count("*").alias("data_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.avg("power_watts").alias("avg_watts"),
        F.max("power_watts").alias("max_watts"),
        F.count_if(is_idle).alias("idle_points"),
        F.count_if(~is_idle).alias("moving_points"),
        idle_watts.alias("avg_idle_watts"),
        (idle_watts / rules.idle_display_volts).alias("avg_idle_amps"),
        F.avg(valid_moving_knots).alias("avg_knots"),
        F.max(valid_moving_knots).alias("max_knots"),
        F.avg("efficiency").alias("avg_efficiency"),
    ]


def _usage_aggregates() -> list[Column]:
    engine_hours = hours(total("counted_us"))
    distance = F.sum("segment_nm")
    return [
        seconds(total("counted_us")).alias("engine_seconds"),
        engine_hours.alias("engine_hours"),
        F.count_if("is_gap").alias("large_gaps"),
        F.try_divide(seconds(F.sum("counted_us")), F.count("counted_us")).alias(
            "avg_interval_seconds"
        ),
        distance.alias("distance_nm"),
        F.when(distance > 0, F.try_divide(distance, engine_hours)).alias(
            "avg_speed_knots"
        ),
        F.when(engine_hours > 0, F.avg("power_watts") * engine_hours / 1000).alias(
            "energy_kwh"
        ),
    ]
