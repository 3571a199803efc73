"""Queries that run the ingestion jobs on the uploads in a data directory's `log_files` table."""

from pyspark.sql import DataFrame, SparkSession

from wattwake.plans.ingest.current_profile import profile_files, spot_check
from wattwake.plans.ingest.job import ingest_files
from wattwake.plans.ingest.parsing import IngestResult
from wattwake.plans.ingest.validation import validate_files
from wattwake.sources.storage import unique_folder_path
from wattwake.sources.tables import read_table


def ingest_uploads(spark: SparkSession, data_dir: str) -> IngestResult:
    """Ingest the uploads into a new folder in the shared working directory."""
    return ingest_files(
        read_table(spark, data_dir, "log_files"), unique_folder_path(spark, "ingest")
    )


def csv_folder_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every vessel's CSV logs into one typed table, excluding invalid files and lines."""
    return ingest_uploads(spark, data_dir).rows


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined log lines with their rejection reason, so they can be repaired."""
    return ingest_uploads(spark, data_dir).quarantine.drop("file_path")


def file_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's loaded and quarantined line counts, and the time range of its loaded rows."""
    return ingest_uploads(spark, data_dir).load_counts


def log_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each file and folder, with any missing required columns."""
    files_df = read_table(spark, data_dir, "log_files")
    return validate_files(files_df, unique_folder_path(spark, "validation"), fail=False)


def current_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's battery current range, with its shares of discharge and engine-level draw."""
    return profile_files(
        read_table(spark, data_dir, "log_files"),
        unique_folder_path(spark, "current-profile"),
    )


def current_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of rows with engine-level draw in each folder's first five CSV files."""
    return spot_check(read_table(spark, data_dir, "log_files"))
