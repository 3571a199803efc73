"""Entry points that run each streaming job over all available data in a data folder and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from wattwake.plans.bus.config import MonitorConfig
from wattwake.sources.storage import unique_folder_path
from wattwake.sources.tables import read_tables, stream_table
from wattwake.streaming.live_logger import LiveLogger, SilentSensorAlerts
from wattwake.streaming.logger_service import LoggerService
from wattwake.streaming.monitor_store import MonitorStore
from wattwake.streaming.registries import LatestValues, ServiceRegistry
from wattwake.streaming.signals import LateChangeAudit, PathWatches, UnderwaySessions
from wattwake.streaming.snapshots import (
    EngineMeter,
    FleetEfficiencyCurve,
    QualityAlerts,
)
from wattwake.streaming.uploads import UploadIngest

# Codes the logger service logs in addition to the fleet's monitor list: service class -> path -> code.
SERVICE_CODES = {
    "com.example.battery": {"/Dc/0/Temperature": "temperature"},
    "com.example.gps": {"/Course": "course"},
}


def logger_stream_to_daily_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write throttled snapshots with heartbeats to one CSV log per vessel and day."""
    runs = stream_table(spark, data_dir, "logger_runs")
    job = LiveLogger(
        spark,
        unique_folder_path(spark, "live-logger"),
        runs,
        MonitorConfig.load(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "value_changes"))


def stream_logger_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the logger service with open runs and retention, and return statistics per log and code."""
    config = MonitorConfig.load(spark, data_dir).with_codes(SERVICE_CODES)
    job = LoggerService(
        spark,
        unique_folder_path(spark, "service"),
        stream_table(spark, data_dir, "logger_runs"),
        config,
    )
    job.catch_up(stream_table(spark, data_dir, "value_changes"))
    return job.log_contents()


def stream_monitor_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bus monitor and return each connected device's current values with their display text."""
    events = stream_table(spark, data_dir, "service_events")
    job = MonitorStore(
        spark,
        unique_folder_path(spark, "monitor-store"),
        events,
        MonitorConfig.load(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "bus_messages"))


def stream_silent_sensor_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sensor codes with no valid value for over five minutes while the logger is running."""
    runs = stream_table(spark, data_dir, "logger_runs")
    config = MonitorConfig.load(spark, data_dir)
    job = SilentSensorAlerts(
        spark, unique_folder_path(spark, "silent-sensors"), runs, config
    )
    return job.catch_up(stream_table(spark, data_dir, "value_changes"))


def stream_csv_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each uploaded file exactly once and return a summary per vessel and day."""
    job = UploadIngest(spark, unique_folder_path(spark, "uploads"))
    return job.catch_up(stream_table(spark, data_dir, "log_files"))


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest value per vessel and sensor code."""
    job = LatestValues(
        spark,
        unique_folder_path(spark, "latest-values"),
        MonitorConfig.load(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "value_changes"))


def stream_service_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a registry of the monitored services on each vessel's bus, with class and device instance."""
    job = ServiceRegistry(
        spark,
        unique_folder_path(spark, "services"),
        MonitorConfig.load(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "service_events"))


def stream_path_watches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver every signal for a watched service and path to its watcher until the service disconnects."""
    watches, events = read_tables(spark, data_dir, "path_watches", "service_events")
    job = PathWatches(spark, unique_folder_path(spark, "watches"), watches, events)
    return job.catch_up(stream_table(spark, data_dir, "value_changes"))


def stream_late_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late and duplicate changes received by the live logger, per vessel and hour."""
    job = LateChangeAudit(spark, unique_folder_path(spark, "late-changes"))
    return job.catch_up(stream_table(spark, data_dir, "value_changes"))


def stream_underway_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect departures and arrivals from the stream of speed signals on the bus."""
    job = UnderwaySessions(
        spark,
        unique_folder_path(spark, "underway"),
        MonitorConfig.load(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "value_changes"))


def stream_engine_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each vessel's odometer and hour meters from snapshots that may arrive out of order."""
    job = EngineMeter(spark, unique_folder_path(spark, "engine-meter"))
    return job.catch_up(stream_table(spark, data_dir, "sensor_log"))


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for ten-minute windows in which most snapshots have invalid battery or position readings."""
    job = QualityAlerts(spark, unique_folder_path(spark, "quality-alerts"))
    return job.catch_up(stream_table(spark, data_dir, "sensor_log"))


def stream_fleet_efficiency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the fleet's efficiency and range by month and speed bin as snapshots arrive."""
    job = FleetEfficiencyCurve(spark, unique_folder_path(spark, "efficiency-curve"))
    return job.catch_up(stream_table(spark, data_dir, "sensor_log"))
