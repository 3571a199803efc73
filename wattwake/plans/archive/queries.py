"""Archive jobs. Each runs on its own copy of the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from wattwake.functions.readings import finite_readings
from wattwake.plans.archive import maintenance
from wattwake.plans.archive.daily_logs import build_log_manifest, write_daily_logs
from wattwake.plans.archive.daily_totals import (
    daily_totals,
    open_daily_totals,
    refresh_daily_totals,
)
from wattwake.plans.archive.file_retention import WorkingCopy
from wattwake.plans.ingest.queries import ingest_uploads
from wattwake.sources.storage import unique_folder_path
from wattwake.sources.tables import read_table, write_table


def archive_merge_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and re-uploaded files without duplicating rows and return the resulting archive."""
    archive = maintenance.Archive(spark, unique_folder_path(spark, "archive"))
    archive.add(
        read_table(spark, data_dir, "sensor_log").withColumns(finite_readings())
    )
    return maintenance.merge_uploads(archive, ingest_uploads(spark, data_dir))


def archive_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archived snapshots and flag timestamp conflicts."""
    deduped = maintenance.deduplicate(read_table(spark, data_dir, "sensor_log"))
    return write_table(deduped, unique_folder_path(spark, "archive"), "deduplicated")


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete data more than 30 days older than each vessel's latest day and return the action for every day."""
    archive = maintenance.Archive(spark, unique_folder_path(spark, "archive"))
    archive.add(read_table(spark, data_dir, "sensor_log"))
    plan = maintenance.apply_retention(archive)
    archive.table.clean_up()
    return plan


def daily_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as daily CSV logs per vessel and return their manifest."""
    root = unique_folder_path(spark, "daily-logs")
    write_daily_logs(
        read_table(spark, data_dir, "sensor_log"), root, ["source_file", "line_no"]
    )
    return build_log_manifest(spark, root)


def daily_totals_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily engine totals, then upsert the days affected by late uploads."""
    log = read_table(spark, data_dir, "sensor_log")
    archive = maintenance.Archive(spark, unique_folder_path(spark, "archive"))
    archive.add(log)
    table = open_daily_totals(spark, unique_folder_path(spark, "daily-totals"))
    table.replace(daily_totals(log))
    return refresh_daily_totals(table, archive, ingest_uploads(spark, data_dir))


def log_retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete daily logs older than 30 days from a copy of the vessel folders and return the action for every file."""
    working_copy = WorkingCopy(
        read_table(spark, data_dir, "log_files"), unique_folder_path(spark, "sweep")
    )
    return working_copy.sweep(read_table(spark, data_dir, "logger_runs"))
