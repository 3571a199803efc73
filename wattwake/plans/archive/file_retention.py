"""Retention policy for daily log files, matching what a logger does on a clean shutdown.

The library never deletes from its input folders. `plan_file_cleanup` identifies the expired files,
and `WorkingCopy` deletes them from a separate copy of the folders.
"""

import logging
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.findings import log_rows
from wattwake.plans.archive.daily_logs import LOG_PREFIX
from wattwake.plans.ingest.validation import is_log_candidate, lines_before
from wattwake.settings import RETENTION_DAYS
from wattwake.sources import storage
from wattwake.sources.tables import write_table
from wattwake.sources.text_files import remove_own_files, write_text_files

logger = logging.getLogger(__name__)

_FILE_COLUMNS = ("file_id", "vessel_id", "file_path", "modified_at")
# Matches empty, '.' and '..' segments, and characters that a file system may reject.
_UNSAFE_PATH = r"(\A|/)\.{0,2}(/|\z)|[\x00-\x1f\\]"
_MAX_PATH_BYTES = 255


def plan_file_cleanup(
    files: DataFrame, runs: DataFrame, days_to_keep: int = RETENTION_DAYS
) -> DataFrame:
    """Return each file with its vessel's retention `cutoff` and an `action` of 'delete' or 'keep'.

    The cutoff is relative to the vessel's last clean shutdown, never the wall clock, and is compared
    with each daily log's modification time.
    """
    cutoffs = (
        runs.where("clean_stop")
        .groupBy("vessel_id")
        .agg(
            (F.max("ended_at") - F.make_dt_interval(days=F.lit(days_to_keep))).alias(
                "cutoff"
            )
        )
    )
    is_daily_log = is_log_candidate() & F.col("file_path").startswith(LOG_PREFIX)
    action = F.when(
        is_daily_log & (F.col("modified_at") < F.col("cutoff")), "delete"
    ).otherwise("keep")
    return (
        files.where(lines_before(files) == 0)
        .join(cutoffs, "vessel_id", "left")
        .select("file_id", "vessel_id", "file_path", "cutoff", action.alias("action"))
    )


class WorkingCopy:
    """A copy of the vessel folders, written from a `log_files` table to a unique subfolder of `out`.

    `files` lists the contents of the copy. Only files written by this instance are ever deleted.
    """

    def __init__(self, files: DataFrame, out: str) -> None:
        self.out = out
        self.root = f"{out}/folders-{uuid.uuid4().hex}"
        with_paths = files.withColumn("path", _working_copy_path())
        self._written = write_text_files(
            with_paths.withColumn("text", F.coalesce("content", F.lit(""))), self.root
        )
        self.files = with_paths.select(*_FILE_COLUMNS, "path")

    def sweep(self, runs: DataFrame, days_to_keep: int = RETENTION_DAYS) -> DataFrame:
        """Delete expired files from the copy and return the `plan_file_cleanup` result, saved to `<out>/sweep`."""
        plan = write_table(
            plan_file_cleanup(self.files, runs, days_to_keep), self.out, "sweep"
        )
        expired = storage.reliable_checkpoint(
            plan.where(F.col("action") == "delete").select("file_id")
        )
        to_delete = self._written.join(
            self.files.join(expired, "file_id", "left_semi"), "path", "left_semi"
        )
        log_rows(
            logger,
            logging.INFO,
            remove_own_files(to_delete, self.root),
            "removed the expired log {path}",
        )
        self.files = self.files.join(expired, "file_id", "left_anti")
        return plan


def _working_copy_path() -> Column:
    """Build a file's destination path, preserving its relative path unless it risks path traversal or is invalid."""
    file_path = F.col("file_path")
    is_unsafe = file_path.rlike(_UNSAFE_PATH) | (
        F.octet_length(file_path) > _MAX_PATH_BYTES
    )
    return F.when(is_unsafe, F.concat_ws("/", F.lit("renamed"), "file_id")).otherwise(
        F.concat_ws("/", "vessel_id", file_path)
    )
