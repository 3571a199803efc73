"""Per-row metrics and running totals of distance, engine time and idling time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions import readings
from wattwake.functions.clock import hours, seconds_to_micros, micros_between, seconds
from wattwake.functions.geodesy import NEARBY_NM, geodesic_nm, nearby_nm, position
from wattwake.functions.numbers import holds
from wattwake.functions.readings import READING_COLUMNS, ROW_KEY
from wattwake.operators.series import Series
from wattwake.operators.track import whole_track
from wattwake.settings import FLAGGED, FlaggedRules

PROCESSED_COLUMNS = (
    *ROW_KEY,
    "ts",
    *READING_COLUMNS,
    "distance_nm",
    "cumulative_distance_nm",
    "speed_knots",
    "engine_watts",
    "engine_current",
    "engine_idling",
    "engine_seconds",
    "engine_hours",
    "idling_seconds",
    "idling_hours",
    "engine_efficiency",
)


def metric_columns(rules: FlaggedRules = FLAGGED) -> dict[str, Column]:
    """Return column expressions for the validity flags, speed, engine power and efficiency.

    Power and current are null while the engine is off. Out-of-range power becomes 0 rather than null,
    because the engine was running.
    """
    knots = readings.knots()
    watts = readings.discharge_watts()
    is_engine_on = readings.engine_on(rules)
    is_valid_power = watts <= rules.max_watts
    return {
        "valid_voltage": holds(readings.valid_voltage(rules)),
        "valid_current": holds(readings.valid_current(rules)),
        "valid_gps": holds(readings.has_fix()),
        "speed_knots": F.when(_has_speed(rules), knots),
        "engine_on": holds(is_engine_on),
        "engine_idling": holds(readings.engine_idling(rules)),
        "engine_watts": F.when(
            is_engine_on, F.when(is_valid_power, watts).otherwise(0.0)
        ),
        "engine_current": F.when(
            is_engine_on, F.when(is_valid_power, -F.col("current_a")).otherwise(0.0)
        ),
        "engine_efficiency": F.when(_has_efficiency(rules), watts / knots),
    }


def efficiency_rows(log_df: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Filter to rows where the engine is driving the boat and add `knots`, `watts`, `efficiency` and `bin_no`.

    Speed bins are one knot wide with an inclusive upper bound. Also supports streaming DataFrames.
    """
    knots = readings.knots()
    watts = readings.discharge_watts()
    return log_df.where(_has_efficiency(rules)).withColumns(
        {
            "knots": knots,
            "watts": watts,
            "efficiency": watts / knots,
            "bin_no": (F.ceil(knots) - 1).cast("int"),
        }
    )


def engine_state(rules: FlaggedRules = FLAGGED) -> Column:
    """Return a struct of the timestamp and the running and idling flags, used to compute engine time."""
    return F.struct(
        F.col("ts"),
        holds(readings.engine_on(rules)).alias("running"),
        holds(readings.engine_idling(rules)).alias("idling"),
    )


def gps_fix() -> Column:
    """Return the row's position, or null if it has no GPS fix."""
    return F.when(readings.has_fix(), position())


def time_steps(
    prev_state: Column, state: Column, rules: FlaggedRules = FLAGGED
) -> dict[str, Column]:
    """Return the engine and idling time deltas between two `engine_state` values; logging gaps count as 0."""
    elapsed_us = micros_between(prev_state["ts"], state["ts"])
    is_contiguous = elapsed_us <= seconds_to_micros(rules.max_step_seconds)
    return {
        "engine_step_us": F.when(
            prev_state["running"] & state["running"] & is_contiguous, elapsed_us
        ).otherwise(0),
        "idling_step_us": F.when(
            prev_state["idling"] & state["idling"] & is_contiguous, elapsed_us
        ).otherwise(0),
    }


def leg_nm(prev_fix: Column, fix: Column, rules: FlaggedRules = FLAGGED) -> Column:
    """Return the distance between two GPS fixes, accurate up to at least `rules.max_segment_nm`."""
    return (nearby_nm if rules.max_segment_nm <= NEARBY_NM else geodesic_nm)(
        prev_fix, fix
    )


def odometer_increment_nm(distance_nm: Column, rules: FlaggedRules = FLAGGED) -> Column:
    """Return the distance to add to the odometer. Legs above `rules.max_segment_nm` are GPS jumps and count as 0."""
    return F.when(distance_nm <= rules.max_segment_nm, distance_nm).otherwise(0.0)


def with_meter_steps(
    track: Series, rules: FlaggedRules = FLAGGED, **lag_columns: Column
) -> Series:
    """Add each row's `time_steps` and `distance_nm`, measured from the last GPS fix and null if the row has none.

    `lag_columns` are forwarded to `Series.previous` to avoid a separate pass over long tracks.
    """
    state = engine_state(rules)
    has_fix = readings.has_fix()
    return (
        track.previous(last_state=state, last_fix=gps_fix(), **lag_columns)
        .with_columns(
            leg_nm=F.when(has_fix, leg_nm(F.col("last_fix"), position(), rules))
        )
        .with_columns(
            distance_nm=F.when(has_fix, odometer_increment_nm(F.col("leg_nm"), rules)),
            **time_steps(F.col("last_state"), state, rules),
        )
    )


def with_meters(deltas: Series) -> Series:
    """Add running totals of distance, and of engine and idling time in microseconds, seconds and hours."""
    totals = deltas.running_total(
        cumulative_distance_nm=F.col("distance_nm"),
        engine_us=F.col("engine_step_us"),
        idling_us=F.col("idling_step_us"),
    )
    return totals.with_columns(
        engine_seconds=seconds("engine_us"),
        engine_hours=hours("engine_us"),
        idling_seconds=seconds("idling_us"),
        idling_hours=hours("idling_us"),
    )


def with_row_metrics(df: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Add the `metric_columns` and replace non-finite readings with null."""
    return df.withColumns({**metric_columns(rules), **readings.finite_readings()})


def processed_log(
    log_df: DataFrame, rules: FlaggedRules = FLAGGED, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Enrich every row with its metrics and the running totals over its vessel's whole track.

    `extra_columns` lists flag or delta columns to select in addition to `PROCESSED_COLUMNS`.
    """
    totals_df = with_meters(with_meter_steps(whole_track(log_df), rules)).rows()
    return with_row_metrics(totals_df, rules).select(*PROCESSED_COLUMNS, *extra_columns)


def _has_speed(rules: FlaggedRules) -> Column:
    return (F.col("gps_speed") > 0) & (readings.knots() <= rules.max_knots)


def _has_efficiency(rules: FlaggedRules) -> Column:
    watts = readings.discharge_watts()
    return (
        readings.is_engine_driving(rules)
        & (watts > 0)
        & (watts <= rules.max_watts)
        & _has_speed(rules)
    )
