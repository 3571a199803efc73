"""Aggregations of vessel tracks by minute, hour, day and month.

Each interval between consecutive rows is attributed entirely to the period in which it ends. Window functions
here run over a vessel's daily or monthly aggregates, so partition size is bounded by the date range rather
than the input row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwake.functions import readings
from wattwake.functions.clock import (
    to_date,
    truncate_to_day,
    hour_start,
    hours,
    seconds_to_micros,
    truncate_to_minute,
    truncate_to_month,
)
from wattwake.functions.numbers import finite_or_null, holds, is_finite, total
from wattwake.operators.track import TRACK_ORDER, dated_track, with_step
from wattwake.plans.flagged.enrichment import metric_columns, with_meter_steps
from wattwake.settings import FLAGGED, FlaggedRules

_AVERAGED_COLUMNS = {
    "watts": "engine_watts",
    "knots": "speed_knots",
    "efficiency": "engine_efficiency",
}


def first_and_last_soc(first_alias: str, last_alias: str) -> list[Column]:
    """Return aggregates for a group's first and last finite state of charge, ordered by `ordinal`."""
    valid_ordinal = F.when(is_finite("soc"), F.col("ordinal"))
    return [
        F.min_by("soc", valid_ordinal).alias(first_alias),
        F.max_by("soc", valid_ordinal).alias(last_alias),
    ]


def summarise_days(sensor_log: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Return one summary row per vessel and day, including the end-of-day odometer reading."""
    daily_stats = (
        with_meter_steps(dated_track(sensor_log), rules)
        .with_ordinal("ordinal")
        .rows()
        .groupBy("vessel_id", to_date("ts").alias("log_date"))
        .agg(
            F.count("*").alias("row_count"),
            total("distance_nm").alias("distance_nm"),
            hours(F.sum("engine_step_us")).alias("engine_hours"),
            hours(F.sum("idling_step_us")).alias("idling_hours"),
            F.max(metric_columns(rules)["speed_knots"]).alias("max_knots"),
            *first_and_last_soc("first_soc", "last_soc"),
        )
    )
    cumulative_window = Window.partitionBy("vessel_id").orderBy("log_date")
    return daily_stats.withColumn(
        "odometer_nm", F.sum("distance_nm").over(cumulative_window)
    )


def battery_balance(sensor_log: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Return energy charged and discharged per vessel and day, with minimum voltage and state of charge."""
    is_valid = holds(readings.has_valid_battery_readings(rules))
    steps = with_step(dated_track(sensor_log), is_valid.alias("valid")).rows()
    is_valid_step = (
        is_valid
        & F.col("before.valid")
        & (F.col("step_us") <= seconds_to_micros(rules.max_step_seconds))
    )
    amps = F.col("current_a")
    step_hours = hours("step_us")
    is_charging = is_valid_step & (amps > 0)
    is_discharging = is_valid_step & (amps < 0)
    drawn_ah = total(F.when(is_discharging, -amps * step_hours))
    return steps.groupBy("vessel_id", to_date("ts").alias("log_date")).agg(
        total(F.when(is_charging, readings.battery_watts() * step_hours)).alias(
            "charged_wh"
        ),
        total(F.when(is_discharging, readings.discharge_watts() * step_hours)).alias(
            "drawn_wh"
        ),
        drawn_ah.alias("drawn_ah"),
        (drawn_ah / rules.battery_ah).alias("full_cycles"),
        F.min(F.when(is_valid, F.col("voltage"))).alias("min_voltage"),
        F.min(finite_or_null("soc")).alias("min_soc"),
    )


def propulsion_mode(rules: FlaggedRules = FLAGGED) -> Column:
    """Classify each row as 'motoring', 'sailing', 'underway', 'stationary' or 'unknown'.

    'underway' means moving without valid battery readings; 'unknown' means the speed is missing or out of range.
    """
    knots = readings.knots()
    return (
        F.when(~holds(knots.between(0, rules.max_knots)), "unknown")
        .when(knots < rules.moving_knots, "stationary")
        .when(~holds(readings.has_valid_battery_readings(rules)), "underway")
        .when(readings.is_engine_driving(rules), "motoring")
        .otherwise("sailing")
    )


def hours_by_mode(sensor_log: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Return logged hours per vessel, month and `propulsion_mode`."""
    logged_us = F.when(
        F.col("step_us") <= seconds_to_micros(rules.max_step_seconds), F.col("step_us")
    )
    mode_totals = (
        with_step(dated_track(sensor_log))
        .rows()
        .groupBy(
            "vessel_id",
            truncate_to_month("ts").alias("log_month"),
            propulsion_mode(rules).alias("mode"),
        )
        .agg(F.count("*").alias("row_count"), hours(total(logged_us)).alias("hours"))
    )
    month_hours = F.sum("hours").over(Window.partitionBy("vessel_id", "log_month"))
    return mode_totals.withColumn("share", F.try_divide("hours", month_hours))


def build_rollups(sensor_log: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Downsample the log to minute, hour and day grains.

    The log is scanned once and pre-aggregated into per-minute sums and counts. Every grain is rolled up from
    these, so each mean is over the raw rows rather than an average of averages.
    """
    voltage = F.when(F.col("valid_voltage"), F.col("voltage"))
    minute_stats = (
        sensor_log.where(F.col("ts").isNotNull())
        .withColumns(metric_columns(rules))
        .groupBy("vessel_id", truncate_to_minute("ts").alias("minute"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(voltage).alias("min_voltage"),
            F.max(voltage).alias("max_voltage"),
            F.max(F.when(is_finite("soc"), F.struct(*TRACK_ORDER, "soc"))).alias(
                "last"
            ),
            *[
                F.sum(metric).alias(f"{name}_sum")
                for name, metric in _AVERAGED_COLUMNS.items()
            ],
            *[
                F.count(metric).alias(f"{name}_rows")
                for name, metric in _AVERAGED_COLUMNS.items()
            ],
        )
    )

    period_starts = {
        "minute": F.col("minute"),
        "hour": hour_start("minute"),
        "day": truncate_to_day("minute"),
    }
    period_map = F.create_map(
        *[F.lit(part) for entry in period_starts.items() for part in entry]
    )
    return (
        minute_stats.select("*", F.explode(period_map).alias("grain", "period_start"))
        .groupBy("vessel_id", "grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("min_voltage").alias("min_voltage"),
            F.max("max_voltage").alias("max_voltage"),
            *[
                F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_rows")).alias(
                    f"avg_{name}"
                )
                for name in _AVERAGED_COLUMNS
            ],
            F.max_by("last.soc", "last.ts").alias("last_soc"),
        )
    )
