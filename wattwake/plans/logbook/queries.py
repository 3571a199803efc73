"""Entry points for the logbook jobs, which read the `sensor_log` table from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattwake.plans.logbook import episodes, faults, geography, passages, periods
from wattwake.sources.storage import unique_folder_path
from wattwake.sources.tables import read_table, write_table


def daily_logbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return distance, engine and idling hours, maximum speed and state of charge per vessel and day."""
    daily_stats = periods.summarise_days(read_table(spark, data_dir, "sensor_log"))
    return write_table(daily_stats, unique_folder_path(spark, "logbook"), "days")


def passage_logbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each trip's origin, destination, route, motoring and sailing time, and energy, and return the passages."""
    return passages.write_logbook(
        read_table(spark, data_dir, "sensor_log"), unique_folder_path(spark, "logbook")
    )


def daily_battery_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return energy charged and discharged per vessel and day, with minimum voltage and state of charge."""
    return periods.battery_balance(read_table(spark, data_dir, "sensor_log"))


def time_at_sea_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's monthly logged hours by mode, such as motoring, sailing or stationary."""
    return periods.hours_by_mode(read_table(spark, data_dir, "sensor_log"))


def telemetry_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the archive to minute, hour and day grains to reduce the data needed for long-range charts."""
    return periods.build_rollups(read_table(spark, data_dir, "sensor_log"))


def trip_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trips from vessel movement and return their start, end, distance and engine use."""
    return episodes.summarise_trips(read_table(spark, data_dir, "sensor_log"))


def engine_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, idling time, energy and peak power of each continuous engine run."""
    return episodes.summarise_engine_runs(read_table(spark, data_dir, "sensor_log"))


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charge and energy added during each charging session."""
    return episodes.summarise_charging_periods(
        read_table(spark, data_dir, "sensor_log")
    )


def logging_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps where a logger missed its heartbeat, with the state of charge before and after."""
    return faults.find_heartbeat_gaps(read_table(spark, data_dir, "sensor_log"))


def gps_jump_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments excluded from the odometer, distinguishing receiver faults from logging gaps."""
    return faults.find_gps_jumps(read_table(spark, data_dir, "sensor_log"))


def frozen_gps_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods where the logger repeats a stale position and speed after losing the GPS receiver."""
    return faults.find_frozen_gps_periods(read_table(spark, data_dir, "sensor_log"))


def route_waypoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trip's track to waypoints that preserve its shape within 10 metres."""
    return geography.waypoints(read_table(spark, data_dir, "sensor_log"))


def mooring_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fleet's harbours and anchorages as connected components of stationary positions."""
    return geography.find_moorings(read_table(spark, data_dir, "sensor_log"))


def approx_waters_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct grid cells visited, per vessel and for the fleet."""
    return geography.estimate_coverage(read_table(spark, data_dir, "sensor_log"))
