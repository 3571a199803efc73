"""Export snapshots as one CSV log per vessel and day, in the format that the analyses read."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.functions.clock import to_date, format_iso_timestamp
from wattwake.functions.numbers import finite_or_null
from wattwake.functions.readings import CODE_TO_COLUMN, READING_COLUMNS
from wattwake.operators.track import daily_tracks
from wattwake.plans.ingest.validation import is_log_candidate
from wattwake.sources import storage
from wattwake.sources.log_folders import read_log_folders
from wattwake.sources.text_files import concat_text_files, write_text_files

LOG_PREFIX = "log_"
UNDATED_LOG = "undated"
LOG_KEY = ["vessel_id", "log_date"]
_MISSING_VALUE = "nan"


def write_daily_logs(
    snapshots: DataFrame, root: str, tiebreakers: Sequence[str] = ()
) -> None:
    """Write `<root>/<vessel id>/log_<yyyyMMdd>.csv`, overwriting the days that the snapshots cover.

    Lines are sorted by timestamp, then by `tiebreakers`; rows with a null timestamp go to `undated.csv`. A day
    is always one file. If a stuck clock or heavy duplication makes it too large for one task, its slices are
    sorted and formatted in parallel and then concatenated as raw bytes.
    """
    order_by = ["ts", *tiebreakers]
    header = _format_header(CODE_TO_COLUMN)
    logs = daily_tracks(snapshots.withColumn("log_date", to_date("ts")), order_by)
    lines = (
        logs.with_slice("slice")
        .rows()
        .select(
            log_path().alias("path"), "slice", *order_by, _format_line(READING_COLUMNS)
        )
    )
    write_text_files(lines.where(F.col("slice").isNull()), root, order_by, header)
    if logs.is_cut is not None:
        slices = lines.where(F.col("slice").isNotNull()).withColumn(
            "path", F.concat_ws("/", "path", "slice")
        )
        with storage.staging_scope(snapshots.sparkSession):
            scratch_dir = storage.create_scratch_folder(snapshots.sparkSession)
            concat_text_files(
                write_text_files(slices, scratch_dir, order_by),
                scratch_dir,
                root,
                header,
            )


def append_daily_logs(
    snapshots: DataFrame,
    updates: DataFrame,
    root: str,
    tiebreakers: Sequence[str] = (),
    code_to_column: Mapping[str, str] = CODE_TO_COLUMN,
) -> None:
    """Append to each log in `updates` (`vessel_id`, `log_date`, `news_from`) its snapshots from `news_from` on.

    Existing lines at or after that time are overwritten, so the append is idempotent.
    `code_to_column` maps header codes to snapshot columns.
    """
    order_by = ["ts", *tiebreakers]
    path = log_path().alias("path")
    joined = snapshots.withColumn("log_date", to_date("ts")).join(
        updates.select(*LOG_KEY, "news_from"), LOG_KEY
    )
    lines = joined.where(F.col("ts") >= F.col("news_from")).select(
        path, *order_by, _format_line(code_to_column.values())
    )
    cutoffs = updates.select(
        path,
        F.lit("").alias("text"),
        format_iso_timestamp("news_from").alias("keep_below"),
    )
    write_text_files(
        cutoffs.unionByName(lines, allowMissingColumns=True),
        root,
        order_by,
        _format_header(code_to_column),
    )


def build_log_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count, time range and missing-reading count of each log `write_daily_logs` wrote under `root`.

    Each file is aggregated in the task that reads it. Its lines are in time order, so only two of them are parsed.
    """

    def count_occurrences(substring: str) -> Column:
        removed_bytes = F.octet_length("content") - F.octet_length(
            F.replace("content", F.lit(substring))
        )
        return (removed_bytes / len(substring)).cast("long")

    def parse_line_timestamp(line: Column) -> Column:
        return F.substring_index(line, ",", 1).try_cast("timestamp_ntz")

    chunks = read_log_folders(spark, root).where(is_log_candidate())
    return chunks.groupBy("vessel_id", F.col("file_path").alias("file_name")).agg(
        F.sum(count_occurrences("\n") - 1).alias("row_count"),
        F.min(
            parse_line_timestamp(
                F.substring_index(F.substring_index("content", "\n", 2), "\n", -1)
            )
        ).alias("first_ts"),
        F.max(parse_line_timestamp(F.substring_index("content", "\n", -2))).alias(
            "last_ts"
        ),
        F.sum(count_occurrences(f",{_MISSING_VALUE}")).alias("missing_readings"),
    )


def log_name() -> Column:
    """Return the log file name for the row's `log_date`."""
    stem = F.concat(
        F.lit(LOG_PREFIX), F.replace(F.col("log_date").cast("string"), F.lit("-"))
    )
    return F.concat(F.coalesce(stem, F.lit(UNDATED_LOG)), F.lit(".csv"))


def log_path() -> Column:
    """Return the log path for the row's vessel and `log_date`, relative to the root."""
    return F.concat_ws("/", "vessel_id", log_name())


def _format_header(codes: Iterable[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(["timestamp", *codes])
    return buffer.getvalue()


def _format_line(reading_cols: Iterable[str]) -> Column:
    """Format a snapshot as a CSV line in `text`. Java prints doubles with enough digits to round-trip exactly."""
    values = [
        F.coalesce(finite_or_null(name).cast("string"), F.lit(_MISSING_VALUE))
        for name in reading_cols
    ]
    return F.concat(
        F.concat_ws(",", F.coalesce(format_iso_timestamp("ts"), F.lit("")), *values),
        F.lit("\n"),
    ).alias("text")
