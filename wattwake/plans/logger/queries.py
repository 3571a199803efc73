"""Entry points for the logger's batch jobs, which read their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.bus.lookups import monitored_signals
from wattwake.plans.logger import cache, jobs
from wattwake.plans.logger.runs import (
    RUN_SETTINGS,
    get_accepted_runs,
    validate_run_settings,
)
from wattwake.sources.storage import unique_folder_path
from wattwake.sources.tables import read_table, read_tables


def logger_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logger run's effective settings and interval validation result."""
    validated_runs = validate_run_settings(read_table(spark, data_dir, "logger_runs"))
    return validated_runs.select("run_id", "vessel_id", *RUN_SETTINGS, "verdict")


def logger_bootstrap_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's initial sensor values, taken from the services connected at start-up."""
    runs, changes, events = read_tables(
        spark, data_dir, "logger_runs", "value_changes", "service_events"
    )
    config = MonitorConfig.load(spark, data_dir)
    signals = monitored_signals(changes, config)
    return cache.get_initial_values(
        get_accepted_runs(runs), signals, events, config, sized_by=changes
    )


def cache_refresh_on_reconnect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cached values before and after each device connects. Missing readings do not overwrite the cache."""
    changes, events = read_tables(spark, data_dir, "value_changes", "service_events")
    return cache.compute_reconnect_refreshes(
        changes, events, MonitorConfig.load(spark, data_dir)
    )


def snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily logs from the full change history, including late arrivals, with at most one row per second."""
    changes = read_table(spark, data_dir, "value_changes")
    return jobs.backfill(
        changes,
        MonitorConfig.load(spark, data_dir),
        unique_folder_path(spark, "backfill"),
    )


def logger_replay_from_raw_bus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily logs from raw bus messages, including initial values, reconnects, throttling and heartbeats."""
    tables = read_tables(
        spark, data_dir, "bus_messages", "service_events", "logger_runs"
    )
    return jobs.replay(
        *tables,
        MonitorConfig.load(spark, data_dir),
        unique_folder_path(spark, "replay")
    )


def bus_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: log value changes to daily CSV files, then summarise them per vessel."""
    changes, runs = read_tables(spark, data_dir, "value_changes", "logger_runs")
    config = MonitorConfig.load(spark, data_dir)
    return jobs.log_and_summarise(
        changes, runs, config, unique_folder_path(spark, "logger")
    )
