"""Detection of logging faults: missed heartbeats, GPS jumps and frozen GPS readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.functions import readings
from wattwake.functions.clock import SECONDS_PER_HOUR, seconds_to_micros, seconds
from wattwake.functions.geodesy import geodesic_nm, nearby_nm, position
from wattwake.functions.numbers import finite_or_null, holds, is_finite
from wattwake.functions.readings import ROW_KEY
from wattwake.operators.series import Series
from wattwake.operators.track import dated_track, sessionize, whole_track, with_step
from wattwake.settings import FLAGGED, FlaggedRules

MIN_FROZEN_TIMES = 5
_GPS_READINGS = ("gps_lat", "gps_lon", "gps_speed")


def find_heartbeat_gaps(
    sensor_log: DataFrame, rules: FlaggedRules = FLAGGED
) -> DataFrame:
    """Return gaps that exceed the heartbeat threshold, with the state of charge before and after."""
    steps = with_step(dated_track(sensor_log), "soc", "source_file").rows()
    return steps.where(
        F.col("step_us") > seconds_to_micros(rules.max_step_seconds)
    ).select(
        "vessel_id",
        F.col("before.ts").alias("gap_start"),
        F.col("ts").alias("gap_end"),
        seconds("step_us").alias("gap_seconds"),
        (F.col("step_us") > seconds_to_micros(rules.max_pause_seconds)).alias(
            "is_large"
        ),
        finite_or_null("before.soc").alias("soc_before"),
        finite_or_null("soc").alias("soc_after"),
        (F.col("before.source_file") == F.col("source_file")).alias("same_file"),
    )


def find_gps_jumps(sensor_log: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Return the segments excluded from the odometer, each with its `cause`.

    'logging_gap' is real distance covered at a plausible speed while nothing was logged. The other causes,
    'impossible_latitude', 'no_time' and 'too_fast', indicate GPS receiver or clock faults.
    """
    fixes = with_step(
        whole_track(sensor_log).where(readings.has_fix()), position().alias("position")
    ).rows()
    endpoints = F.col("before.position"), position()
    jump_nm = F.col("jump_nm")
    step_seconds = F.col("step_seconds")
    cause = (
        F.when(jump_nm.isNull(), "impossible_latitude")
        .when(~holds(step_seconds > 0), "no_time")
        .when(jump_nm * SECONDS_PER_HOUR / step_seconds > rules.max_knots, "too_fast")
        .otherwise("logging_gap")
    )
    return (
        fixes.where(
            F.col("before").isNotNull()
            & ~holds(nearby_nm(*endpoints) <= rules.max_segment_nm)
        )
        .select(
            *ROW_KEY,
            "ts",
            geodesic_nm(*endpoints).alias("jump_nm"),
            seconds("step_us").alias("step_seconds")
        )
        .withColumn("cause", cause)
    )


def find_frozen_gps_periods(
    sensor_log: DataFrame,
    rules: FlaggedRules = FLAGGED,
    min_timestamps: int = MIN_FROZEN_TIMES,
) -> DataFrame:
    """Return periods where position and speed stay constant even though the speed indicates movement.

    The logger repeats cached values when it loses the GPS receiver. The threshold counts distinct
    timestamps so that duplicate rows alone are not reported as a frozen period.
    """
    reports_motion = (
        readings.has_fix()
        & is_finite("gps_speed")
        & (readings.knots() >= rules.moving_knots)
    )
    sessions = sessionize(
        dated_track(sensor_log),
        "stretch",
        reports_motion,
        rules.max_step_seconds,
        constant=_GPS_READINGS,
    )
    periods = (
        sessions.rows()
        # Nearly every moving row forms a single-row session, so only aggregate the repeated readings.
        .where(F.col("step_us").isNotNull())
        .groupBy("vessel_id", "stretch", *_GPS_READINGS)
        .agg(
            F.min("before.ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            (F.count("*") + 1).alias("row_count"),
            (F.count_if(F.col("step_us") > 0) + 1).alias("times"),
        )
        .where(F.col("times") >= min_timestamps)
    )
    numbered = (
        Series.of(periods, ["vessel_id"], ["stretch"], sized_by=sensor_log)
        .numbered("period_no")
        .rows()
    )
    return numbered.select(
        "vessel_id", "period_no", "start_ts", "end_ts", "row_count", *_GPS_READINGS
    )
