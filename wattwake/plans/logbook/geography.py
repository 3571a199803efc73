"""Geospatial analysis of the fleet: routes, mooring locations and area coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions import readings
from wattwake.functions.geodesy import position
from wattwake.functions.numbers import floor_div
from wattwake.functions.readings import ROW_KEY
from wattwake.operators.components import grid_components
from wattwake.operators.series import Series
from wattwake.operators.simplify import simplify_lines
from wattwake.operators.track import dated_track
from wattwake.plans.logbook.episodes import trip_rows
from wattwake.settings import FLAGGED, FlaggedRules
from wattwake.sources.storage import stage

METRES_PER_DEGREE = 111120.0
ROUTE_TOLERANCE_M = 10.0
MOORING_CELLS_PER_DEGREE = 1000
MIN_MOORING_ROWS = 3
COVERAGE_CELLS_PER_DEGREE = 10_000
_SOUTH, _WEST, _WIDTH = (
    degrees * MOORING_CELLS_PER_DEGREE for degrees in (-90, -180, 360)
)
# 2**14 registers give a standard error of 0.8% using at most 8 KB per vessel.
_SKETCH_BITS = 14


def waypoints(
    sensor_log: DataFrame,
    tolerance_m: float = ROUTE_TOLERANCE_M,
    rules: FlaggedRules = FLAGGED,
) -> DataFrame:
    """Simplify each trip to sequentially numbered waypoints that preserve its shape within `tolerance_m`.

    Each trip is projected onto a local plane, in metres, with its first position as the origin.
    """
    trip_key = ["vessel_id", "trip_no"]
    # The running maximum of this struct identifies the first row of the current trip.
    origin_candidate = F.struct(
        "trip_no", (-F.col("ordinal")).alias("earliness"), position().alias("position")
    )
    fixes = (
        trip_rows(dated_track(sensor_log), rules)
        .where(readings.has_valid_position())
        .numbered("ordinal")
        .greatest_before(origin=origin_candidate)
        .rows()
        .withColumn("origin", F.greatest("origin", origin_candidate)["position"])
    )
    delta_lon = _wrap_longitude(F.col("gps_lon") - F.col("origin.lon"))
    points = fixes.select(
        *ROW_KEY,
        "trip_no",
        "ordinal",
        "ts",
        "gps_lat",
        "gps_lon",
        (METRES_PER_DEGREE * F.cos(F.radians("origin.lat")) * delta_lon).alias("x"),
        (METRES_PER_DEGREE * (F.col("gps_lat") - F.col("origin.lat"))).alias("y"),
    )
    simplified = simplify_lines(points, trip_key, tolerance_m)
    numbered = (
        Series.of(simplified, trip_key, ["ordinal"], sized_by=sensor_log)
        .numbered("waypoint_no")
        .rows()
    )
    return numbered.select(
        *ROW_KEY, "trip_no", "waypoint_no", "ts", "gps_lat", "gps_lon"
    )


def stationary_cell(rules: FlaggedRules = FLAGGED) -> Column:
    """Return a stationary vessel's grid cell (`row`, `col`), or null if it is moving or has no valid position."""
    is_stationary = (F.col("gps_speed") >= 0) & (readings.knots() < rules.moving_knots)
    row = F.floor(F.col("gps_lat") * MOORING_CELLS_PER_DEGREE) - _SOUTH
    col = F.floor(F.col("gps_lon") * MOORING_CELLS_PER_DEGREE) - _WEST
    return F.when(
        is_stationary & readings.has_valid_position() & (F.col("gps_lon") < 180),
        F.struct(row.alias("row"), col.alias("col")),
    )


def mooring_cells(visits: DataFrame, min_rows: int = MIN_MOORING_ROWS) -> DataFrame:
    """Map each cell with at least `min_rows` stationary rows to its mooring (`lat_cell`, `lon_cell`).

    `visits` holds the stationary row counts per cell in its `rows` column. A mooring is a connected component
    of cells, identified by its southernmost cell, with ties going to the westernmost.
    """
    occupied_cells = (
        visits.groupBy("row", "col")
        .agg(F.sum("rows").alias("rows"))
        .where(F.col("rows") >= min_rows)
    )
    component_id = F.col("component")
    return grid_components(occupied_cells, _WIDTH).select(
        "row",
        "col",
        (floor_div(component_id, _WIDTH) + _SOUTH).cast("int").alias("lat_cell"),
        (component_id % _WIDTH + _WEST).cast("int").alias("lon_cell"),
    )


def find_moorings(
    sensor_log: DataFrame,
    min_rows: int = MIN_MOORING_ROWS,
    rules: FlaggedRules = FLAGGED,
) -> DataFrame:
    """Return the harbours and anchorages found by `mooring_cells`, with vessel counts and first and last use."""
    visits = stage(
        sensor_log.withColumn("cell", stationary_cell(rules))
        .where(F.col("cell").isNotNull())
        .groupBy("cell.row", "cell.col", "vessel_id")
        .agg(
            F.count("*").alias("rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return (
        visits.join(mooring_cells(visits, min_rows), ["row", "col"])
        .groupBy("lat_cell", "lon_cell")
        .agg(
            F.count_distinct("row", "col").alias("cells"),
            F.sum("rows").alias("row_count"),
            F.count_distinct("vessel_id").alias("vessels"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
    )


def estimate_coverage(sensor_log: DataFrame) -> DataFrame:
    """Estimate the number of distinct grid cells visited, per vessel and for the fleet.

    Builds one HyperLogLog sketch per vessel and merges them for the fleet, which avoids shuffling individual cells.
    """
    cells_per_degree = COVERAGE_CELLS_PER_DEGREE
    row, col = (
        F.floor(F.col(name) * cells_per_degree) for name in ("gps_lat", "gps_lon")
    )
    cell_id = row * (360 * cells_per_degree + 1) + col
    vessel_sketches = (
        sensor_log.where(readings.has_valid_position())
        .groupBy("vessel_id")
        .agg(
            F.count("*").alias("positions"),
            F.hll_sketch_agg(cell_id, _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        vessel_sketches.rollup("vessel_id")
        .agg(
            F.when(F.grouping("vessel_id") == 1, "fleet")
            .otherwise("vessel")
            .alias("scope"),
            F.sum("positions").alias("positions"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("cells"),
        )
        .select("scope", "vessel_id", "positions", "cells")
    )


def _wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude difference into [-180, 180), leaving in-range values unchanged."""
    return (
        F.when(degrees >= 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )
