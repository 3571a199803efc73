"""Load log files into a typed table, skipping invalid files and quarantining invalid lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.findings import log_rows
from wattwake.plans.ingest.parsing import IngestResult, parse_files
from wattwake.plans.ingest.validation import (
    UnusableFolderError,
    log_skipped_files,
    log_unusable_folders,
)
from wattwake.sources.log_folders import read_log_folders
from wattwake.sources.tables import write_table

logger = logging.getLogger(__name__)


class BadTimestampError(ValueError):
    """Raised when a line's timestamp cannot be parsed and `fail_on_bad_timestamp` is set."""


def ingest_files(
    files_df: DataFrame, output_dir: str, fail_on_bad_timestamp: bool = False
) -> IngestResult:
    """Parse the files and write `kind=rows`, `kind=quarantine` and `kind=files` under `<output_dir>/ingest`.

    Skipped files are logged as warnings and unusable folders as errors; the other vessels still load.
    """
    result = IngestResult(
        write_table(parse_files(files_df), output_dir, "ingest", partition_by=("kind",))
    )
    log_skipped_files(result.files)
    log_unusable_folders(result.files)
    reason_counts_df = result.quarantine.groupBy("reason").agg(
        F.count("*").alias("lines")
    )
    log_rows(
        logger, logging.INFO, reason_counts_df, "quarantined {lines} line(s): {reason}"
    )
    if fail_on_bad_timestamp:
        bad_timestamps_df = result.quarantine.where(F.col("reason") == "bad_timestamp")
        first_bad_row = bad_timestamps_df.orderBy(
            "vessel_id", "file_path", "line_no"
        ).first()
        if first_bad_row:
            location = f"vessel {first_bad_row.vessel_id}, {first_bad_row.file_path}, line {first_bad_row.line_no}"
            raise BadTimestampError(f"unparsable timestamp: {location}")
    return result


def ingest_folders(
    spark: SparkSession,
    root: str,
    output_dir: str,
    vessel_id: int | None = None,
    fail_on_bad_timestamp: bool = False,
) -> IngestResult:
    """Run `ingest_files` on a root with one folder of CSV files per vessel, or on the folder of `vessel_id`.

    Raises `FileNotFoundError` if the root is missing and `UnusableFolderError` if no file can be loaded.
    """
    result = ingest_files(
        read_log_folders(spark, root, vessel_id, out=output_dir),
        output_dir,
        fail_on_bad_timestamp,
    )
    if result.files.where(F.col("status") == "ok").isEmpty():
        raise UnusableFolderError(f"{root} holds no log file that can be loaded")
    return result
