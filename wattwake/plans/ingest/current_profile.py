"""Profile each file's battery current: the share of discharge and of engine-level draw.

Only the `current` column is required, so this also covers files that the full ingestion rejects.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwake.functions import csv_text
from wattwake.functions.numbers import total
from wattwake.plans.ingest.parsing import split_files
from wattwake.plans.ingest.validation import (
    FILE_REPORT_COLUMNS,
    is_log_candidate,
    lines_before,
    log_skipped_files,
)
from wattwake.sources.storage import stage
from wattwake.sources.tables import write_table

ENGINE_LEVEL_A = -2.0
SPOT_CHECK_FILES = 5


def profile_files(
    files_df: DataFrame, output_dir: str, threshold_a: float = ENGINE_LEVEL_A
) -> DataFrame:
    """Write each CSV file's profile or error to `<output_dir>/current_profiles`; log errors and return profiles."""
    profiles_df = write_table(
        _compute_profiles(files_df.where(is_log_candidate()), threshold_a),
        output_dir,
        "current_profiles",
    )
    log_skipped_files(profiles_df)
    return profiles_df.where(F.col("status") == "ok").drop(
        "file_id", "status", "missing_columns"
    )


def spot_check(
    files_df: DataFrame,
    file_count: int = SPOT_CHECK_FILES,
    threshold_a: float = ENGINE_LEVEL_A,
) -> DataFrame:
    """Compute the percentage of engine-level rows in each vessel's first `file_count` CSV files, ordered by path.

    Files are selected by path alone, and only the selected files are parsed.
    """
    join_keys = ["vessel_id", "file_path"]
    paths_df = files_df.where(
        is_log_candidate() & (lines_before(files_df) == 0)
    ).select(*join_keys)
    path_rank = F.row_number().over(
        Window.partitionBy("vessel_id").orderBy("file_path")
    )
    selected_df = stage(
        paths_df.withColumn("rank", path_rank).where(F.col("rank") <= file_count)
    )
    profiles_df = _compute_profiles(
        files_df.join(selected_df, join_keys, "left_semi"), threshold_a
    )
    return profiles_df.groupBy("vessel_id").agg(
        F.count("*").alias("files_taken"),
        F.max("file_path").alias("last_file"),
        F.count_if(F.col("status") == "ok").alias("files_profiled"),
        total("total_rows").alias("total_rows"),
        total("engine_rows").alias("engine_rows"),
        F.try_divide(100.0 * F.sum("engine_rows"), F.sum("total_rows")).alias(
            "engine_pct"
        ),
    )


def _compute_profiles(files_df: DataFrame, threshold_a: float) -> DataFrame:
    """Return one row per file with its status and profile; files that cannot be profiled have zero counts."""
    amps = F.col("amps")
    is_numeric_or_missing = amps.isNotNull() | ~csv_text.is_present(F.col("current"))
    is_well_formed = (F.col("line_no") > 1) & F.col("shape_fault").isNull()
    lines_df = split_files(files_df, ("current",)).withColumn(
        "amps", F.when(is_well_formed, csv_text.to_number(F.col("current")))
    )
    total_rows = F.count_if(is_well_formed & is_numeric_or_missing)
    negative_rows = F.count_if(amps < 0)
    engine_amps = F.when(amps <= threshold_a, amps)
    return lines_df.groupBy(*FILE_REPORT_COLUMNS).agg(
        total_rows.alias("total_rows"),
        F.min(amps).alias("min_current"),
        F.max(amps).alias("max_current"),
        negative_rows.alias("negative_rows"),
        F.try_divide(100.0 * negative_rows, total_rows).alias("negative_pct"),
        F.count(engine_amps).alias("engine_rows"),
        F.min(engine_amps).alias("engine_min"),
        F.max(engine_amps).alias("engine_max"),
    )
