"""Sessionization of vessel tracks into trips, engine runs and charging sessions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions import readings
from wattwake.functions.clock import hours, seconds_to_micros, micros_between, seconds
from wattwake.functions.numbers import holds, total
from wattwake.operators.series import Series
from wattwake.operators.track import dated_track, sessionize
from wattwake.plans.flagged.enrichment import metric_columns, with_meter_steps
from wattwake.plans.logbook.periods import first_and_last_soc
from wattwake.settings import FLAGGED, FlaggedRules


def is_under_way(rules: FlaggedRules = FLAGGED) -> Column:
    """Check whether the vessel is moving, which makes the row part of a trip."""
    return holds(readings.is_moving(readings.knots(), rules))


def within_max_pause(prev_ts_col: str, rules: FlaggedRules = FLAGGED) -> Column:
    """Check whether the gap from `prev_ts_col` to `ts` is within the maximum pause allowed in a trip."""
    return holds(
        micros_between(prev_ts_col, "ts") <= seconds_to_micros(rules.max_pause_seconds)
    )


def with_trips(
    track: Series, rules: FlaggedRules = FLAGGED, **lag_columns: Column
) -> Series:
    """Add the meter increments, `moved_at` (the previous moving row's timestamp), `departs` and `trip_no`.

    A trip ends only when the gap between moving rows exceeds the maximum pause, regardless of the rows in between.
    Stationary rows keep the preceding trip's number. `lag_columns` is forwarded to `with_meter_steps`.
    """
    steps = with_meter_steps(
        track, rules, moved_at=F.when(is_under_way(rules), F.col("ts")), **lag_columns
    )
    departures = steps.with_columns(
        departs=is_under_way(rules) & ~within_max_pause("moved_at", rules)
    )
    return departures.numbered("trip_no", starts=F.col("departs"))


def trip_rows(track: Series, rules: FlaggedRules = FLAGGED) -> Series:
    """Return the moving rows with the columns added by `with_trips`."""
    return with_trips(track, rules).where(is_under_way(rules))


def summarise_trips(sensor_log: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Return each trip's start and end times, maximum speed, distance and motoring row count."""
    rows = trip_rows(dated_track(sensor_log), rules).rows()
    return rows.groupBy("vessel_id", "trip_no").agg(
        *_start_and_end(),
        F.count("*").alias("points"),
        F.max(readings.knots()).alias("max_knots"),
        total("distance_nm").alias("distance_nm"),
        F.count_if(readings.is_engine_driving(rules)).alias("motoring_points"),
    )


def summarise_engine_runs(
    sensor_log: DataFrame, rules: FlaggedRules = FLAGGED
) -> DataFrame:
    """Return the duration, idling time, peak power and energy of each continuous engine run."""
    track = dated_track(sensor_log).with_columns(**metric_columns(rules))
    lag_columns = ["engine_idling", "engine_watts"]
    rows = sessionize(
        track, "run_no", F.col("engine_on"), rules.max_step_seconds, lag_columns
    ).rows()
    idle_step_us = F.when(
        F.col("engine_idling") & F.col("before.engine_idling"), F.col("step_us")
    )
    return rows.groupBy("vessel_id", "run_no").agg(
        *_start_and_end(),
        F.count("*").alias("row_count"),
        seconds(total("step_us")).alias("seconds"),
        seconds(total(idle_step_us)).alias("idling_seconds"),
        F.max("engine_watts").alias("peak_watts"),
        _hourly_integral("engine_watts").alias("energy_wh"),
    )


def summarise_charging_periods(
    sensor_log: DataFrame, rules: FlaggedRules = FLAGGED
) -> DataFrame:
    """Return the charge and energy added during each continuous charging session."""
    is_charging = readings.has_valid_battery_readings(rules) & (F.col("current_a") > 0)
    track = dated_track(sensor_log).with_columns(watts=readings.battery_watts())
    sessions = sessionize(
        track, "session_no", is_charging, rules.max_step_seconds, ["current_a", "watts"]
    )
    return (
        sessions.with_ordinal("ordinal")
        .rows()
        .groupBy("vessel_id", "session_no")
        .agg(
            *_start_and_end(),
            F.count("*").alias("row_count"),
            F.max("current_a").alias("peak_amps"),
            _hourly_integral("current_a").alias("charge_ah"),
            _hourly_integral("watts").alias("energy_wh"),
            *first_and_last_soc("start_soc", "end_soc"),
        )
    )


def _start_and_end() -> list[Column]:
    return [F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")]


def _hourly_integral(col_name: str) -> Column:
    """Return an aggregate that integrates a column over time, in hours, using the trapezoidal rule.

    The column's previous value must be available in the `before` struct.
    """
    return total((F.col(col_name) + F.col("before")[col_name]) / 2 * hours("step_us"))
