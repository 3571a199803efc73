"""The passage logbook: each trip's origin, destination, route and propulsion metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.functions import readings
from wattwake.functions.clock import hours, seconds_to_micros, micros_between
from wattwake.functions.numbers import zero_if_null, total
from wattwake.operators.track import dated_track
from wattwake.plans.logbook.episodes import is_under_way, with_trips, within_max_pause
from wattwake.plans.logbook.geography import mooring_cells, stationary_cell, waypoints
from wattwake.plans.logbook.periods import propulsion_mode
from wattwake.settings import FLAGGED, FlaggedRules
from wattwake.sources.tables import write_table

_TRIP_KEY = ["vessel_id", "trip_no"]
_ENDPOINTS = ("from", "to")
_METRIC_COLUMNS = ("distance_nm", "motoring_hours", "sailing_hours", "motoring_wh")


def write_logbook(
    sensor_log: DataFrame, output_dir: str, rules: FlaggedRules = FLAGGED
) -> DataFrame:
    """Overwrite the `passages` and `waypoints` tables under `output_dir` and return `passages`.

    A passage's origin is the mooring where the vessel was last stationary, and its destination is the one where it
    next stops. Either is null if the stop is more than the maximum pause from the trip or outside any known mooring.
    """
    waypoint_counts = (
        write_table(waypoints(sensor_log, rules=rules), output_dir, "waypoints")
        .groupBy(*_TRIP_KEY)
        .count()
    )
    stationary_cells = sensor_log.select(stationary_cell(rules).alias("cell")).dropna()
    moorings = mooring_cells(stationary_cells.select("cell.*", F.lit(1).alias("rows")))
    passages = _aggregate_trips(sensor_log, rules).join(
        waypoint_counts, _TRIP_KEY, "left"
    )
    mooring_columns = []
    for endpoint in _ENDPOINTS:
        renames = {name: f"{endpoint}_{name}" for name in ("lat_cell", "lon_cell")}
        mooring_lookup = moorings.withColumn(
            f"{endpoint}_cell", F.struct("row", "col")
        ).withColumnsRenamed(renames)
        passages = passages.join(
            mooring_lookup.drop("row", "col"), f"{endpoint}_cell", "left"
        )
        mooring_columns += renames.values()
    output_columns = [
        *_TRIP_KEY,
        "start_ts",
        "end_ts",
        *mooring_columns,
        *_METRIC_COLUMNS,
        zero_if_null("count").alias("waypoints"),
    ]
    return write_table(passages.select(*output_columns), output_dir, "passages")


def _aggregate_trips(sensor_log: DataFrame, rules: FlaggedRules) -> DataFrame:
    """Compute each trip's metrics and its origin and destination cells in a single pass over the track.

    Stationary rows after a trip keep its trip number, so the first of them gives the destination.
    """
    is_moving = is_under_way(rules)
    cell = stationary_cell(rules)
    stationary_fix = F.when(cell.isNotNull(), F.struct("ts", cell.alias("cell")))
    track = with_trips(
        dated_track(sensor_log),
        rules,
        rest=stationary_fix,
        was_moving=F.when(is_moving | cell.isNotNull(), is_moving),
    )
    rows = (
        track.with_ordinal("ordinal")
        .rows()
        .where(is_moving | cell.isNotNull() & F.col("was_moving"))
    )
    step_us = micros_between("last_state.ts", "ts")
    logged_us = F.when(step_us <= seconds_to_micros(rules.max_step_seconds), step_us)
    watts = readings.discharge_watts()
    is_motoring, is_sailing = (
        propulsion_mode(rules) == mode for mode in ("motoring", "sailing")
    )
    return rows.groupBy(*_TRIP_KEY).agg(
        F.min("ts").alias("start_ts"),
        F.max(F.when(is_moving, F.col("ts"))).alias("end_ts"),
        F.max(
            F.when(
                F.col("departs") & within_max_pause("rest.ts", rules),
                F.col("rest.cell"),
            )
        ).alias("from_cell"),
        F.max_by(F.when(within_max_pause("moved_at", rules), cell), "ordinal").alias(
            "to_cell"
        ),
        total(F.when(is_moving, F.col("distance_nm"))).alias("distance_nm"),
        hours(total(F.when(is_motoring, logged_us))).alias("motoring_hours"),
        hours(total(F.when(is_sailing, logged_us))).alias("sailing_hours"),
        total(
            F.when(is_motoring & (watts <= rules.max_watts), watts * hours(logged_us))
        ).alias("motoring_wh"),
    )
