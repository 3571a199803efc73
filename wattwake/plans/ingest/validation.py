"""Validation of uploaded log files and vessel folders."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.findings import log_rows
from wattwake.functions import csv_text
from wattwake.functions.readings import LOG_HEADER
from wattwake.sources.tables import write_table

logger = logging.getLogger(__name__)

FILE_REPORT_COLUMNS = ("file_id", "vessel_id", "file_path", "status", "missing_columns")


class UnusableFolderError(ValueError):
    """Raised when a log folder contains no loadable file."""


def is_log_candidate() -> Column:
    """Check whether the file is directly in its vessel folder and has a `.csv` extension."""
    return ~F.col("file_path").contains("/") & F.col("file_path").endswith(".csv")


def lines_before(files: DataFrame) -> Column:
    """Return each chunk's line offset within its file, or 0 if the files are not chunked."""
    return (
        F.col("lines_before")
        if "lines_before" in files.columns
        else F.lit(0).cast("long")
    )


def with_status(
    files: DataFrame, required_columns: tuple[str, ...] = LOG_HEADER
) -> DataFrame:
    """Add the header `names`, the validation `status`, and `missing_columns` for files with that status."""
    missing_columns = F.array_except(F.lit(list(required_columns)), F.col("names"))
    status = (
        F.when(F.col("vessel_id").isNull(), "no_vessel_folder")
        .when(F.col("file_path").contains("/"), "in_subfolder")
        .when(~is_log_candidate(), "not_csv")
        .when(F.col("content").isNull(), "unreadable")
        .when(F.col("content") == "", "empty")
        .when(F.size(missing_columns) > 0, "missing_columns")
        .otherwise("ok")
    )
    return (
        files.withColumn("names", csv_text.parse_header(F.col("content")))
        .withColumn("status", status)
        .withColumn(
            "missing_columns",
            F.when(
                F.col("status") == "missing_columns", F.array_join(missing_columns, ",")
            ),
        )
    )


def folder_statuses(file_report: DataFrame) -> DataFrame:
    """Return each vessel's folder status.

    The status is 'ok' if any file is valid, 'no_csv' if there are no candidate files, and 'none_valid' otherwise.
    """
    status = (
        F.when(F.bool_or(F.col("status") == "ok"), "ok")
        .when(F.bool_or(is_log_candidate()), "none_valid")
        .otherwise("no_csv")
    )
    return (
        file_report.dropna(subset="vessel_id")
        .groupBy("vessel_id")
        .agg(status.alias("folder_status"))
    )


def log_skipped_files(file_report: DataFrame) -> None:
    """Log warnings for invalid CSV files and for root-level entries that belong to no vessel."""
    skipped = file_report.where(
        (is_log_candidate() | F.col("vessel_id").isNull()) & (F.col("status") != "ok")
    )
    owner = F.coalesce(
        F.concat(F.lit("vessel "), F.col("vessel_id").cast("string")), F.lit("root")
    ).alias("owner")
    reason = F.concat_ws(" ", "status", "missing_columns").alias("fault")
    template = "{owner}: skipped {file_path} ({fault})"
    log_rows(
        logger,
        logging.WARNING,
        skipped.select("vessel_id", owner, "file_path", reason),
        template,
    )


def log_unusable_folders(file_report: DataFrame) -> None:
    """Log errors for folders with no loadable file."""
    template = "vessel {vessel_id}: no usable log file ({folder_status})"
    log_rows(logger, logging.ERROR, _unusable_folders(file_report), template)


def validate_files(files: DataFrame, output_dir: str, fail: bool = True) -> DataFrame:
    """Validate file headers, write `<output_dir>/file_verdicts`, and return the report with folder statuses.

    If `fail` is set and a folder has no usable file, raise `UnusableFolderError` after writing the report.
    """
    file_statuses = with_status(files.where(lines_before(files) == 0)).select(
        *FILE_REPORT_COLUMNS
    )
    report = write_table(file_statuses, output_dir, "file_verdicts")
    log_unusable_folders(report)
    if fail:
        _require_usable_folders(report)
    return report.join(folder_statuses(report), "vessel_id", "left").select(
        *FILE_REPORT_COLUMNS, "folder_status"
    )


def _require_usable_folders(file_report: DataFrame) -> None:
    if file_report.dropna(subset="vessel_id").isEmpty():
        raise UnusableFolderError("found no vessel folder")
    if unusable_count := _unusable_folders(file_report).count():
        raise UnusableFolderError(
            f"{unusable_count} vessel folder(s) hold no usable log file"
        )


def _unusable_folders(file_report: DataFrame) -> DataFrame:
    return folder_statuses(file_report).where(F.col("folder_status") != "ok")
