"""Batch jobs that rebuild daily logs from bus history."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.findings import log_rows
from wattwake.functions.clock import add_micros
from wattwake.plans.archive.daily_logs import write_daily_logs
from wattwake.plans.bus.changes import signal_columns
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.bus.monitor import monitored_changes
from wattwake.plans.flagged.statistics import KEY_METRIC_COLUMNS, summary_stats
from wattwake.plans.ingest.job import ingest_files
from wattwake.plans.logger.cache import (
    signals_to_updates,
    get_initial_values,
    get_service_scan_values,
)
from wattwake.plans.logger.runs import (
    RUN_KEY,
    get_accepted_runs,
    join_events_to_runs,
    validate_run_settings,
)
from wattwake.plans.logger.snapshots import (
    build_live_snapshots,
    build_run_snapshots,
    build_per_second_snapshots,
)
from wattwake.settings import FLAGGED, LOGGER, FlaggedRules, LoggerSettings
from wattwake.sources.log_folders import read_log_folders
from wattwake.sources.storage import stage
from wattwake.sources.tables import write_table

logger = logging.getLogger(__name__)


def backfill(changes: DataFrame, config: MonitorConfig, output_dir: str) -> DataFrame:
    """Backfill per-second snapshots from all value changes.

    Writes `<output_dir>/snapshots` and overwrites the affected days in `<output_dir>/logs`.
    """
    snapshots = write_table(
        build_per_second_snapshots(changes, config), output_dir, "snapshots"
    )
    write_daily_logs(snapshots, f"{output_dir}/logs")
    return snapshots


def replay(
    messages: DataFrame,
    events: DataFrame,
    runs: DataFrame,
    config: MonitorConfig,
    output_dir: str,
    settings: LoggerSettings = LOGGER,
) -> DataFrame:
    """Rebuild each run's logs from raw bus messages, including initial values and device reconnects.

    Writes the `snapshots` and `refused_runs` tables and the `logs` folder under `output_dir`.
    """
    validated_runs = validate_run_settings(runs, settings).select(*RUN_KEY, "verdict")
    rejected_runs = write_table(
        validated_runs.where(F.col("verdict") != "accepted"), output_dir, "refused_runs"
    )
    log_rows(
        logger,
        logging.WARNING,
        rejected_runs,
        "vessel {vessel_id}: run {run_id} logs nothing: {verdict}",
    )

    runs = get_accepted_runs(runs, settings)
    signals = stage(
        monitored_changes(messages, events, config).where(F.col("code") != "")
    )
    signals = signals.withColumnRenamed("message_id", "event_id").select(
        *signal_columns(), "code"
    )
    # Treat the monitor's state as of `started_at` (inclusive) as an update just before the run starts.
    initial_values = (
        get_initial_values(runs, signals.drop("code"), events, config, sized_by=signals)
        .join(runs, RUN_KEY)
        .withColumn("event_time", add_micros("started_at", -1))
    )
    valid_scan_values = get_service_scan_values(events, config).where(
        F.col("value").isNotNull()
    )
    run_updates = join_events_to_runs(
        signals_to_updates(signals, "event_id").unionByName(valid_scan_values), runs
    )
    updates = run_updates.where(F.col("event_time") > F.col("started_at")).unionByName(
        initial_values, allowMissingColumns=True
    )

    sizing_keys = signals.select("vessel_id").unionByName(events.select("vessel_id"))
    snapshots = write_table(
        build_run_snapshots(runs, updates, sized_by=sizing_keys),
        output_dir,
        "snapshots",
    )
    write_daily_logs(snapshots, f"{output_dir}/logs", ["run_id"])
    return snapshots


def log_and_summarise(
    changes: DataFrame,
    runs: DataFrame,
    config: MonitorConfig,
    output_dir: str,
    settings: LoggerSettings = LOGGER,
    rules: FlaggedRules = FLAGGED,
) -> DataFrame:
    """Log the changes to daily CSV files in `<output_dir>/logs`, ingest them, and return a summary per vessel."""
    snapshots = write_table(
        build_live_snapshots(changes, runs, config, settings), output_dir, "snapshots"
    )
    write_daily_logs(snapshots, f"{output_dir}/logs", ["run_id"])
    ingest_result = ingest_files(
        read_log_folders(changes.sparkSession, f"{output_dir}/logs"), output_dir
    )
    return summary_stats(ingest_result.rows, rules).select(*KEY_METRIC_COLUMNS)
