"""End-to-end flagged analysis, from CSV files to the processed log, speed bins and summary."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.findings import log_rows
from wattwake.operators.concurrent import run_concurrently
from wattwake.plans.flagged.enrichment import processed_log
from wattwake.plans.flagged.statistics import (
    KEY_METRIC_COLUMNS,
    SUMMARY_INPUTS,
    quality_counts,
    speed_bins,
    summarise,
)
from wattwake.plans.ingest.job import ingest_folders
from wattwake.settings import FLAGGED, FlaggedRules
from wattwake.sources.log_folders import EXPORT_FOLDER
from wattwake.sources.storage import result_folder, stage, staging_scope
from wattwake.sources.tables import write_table

logger = logging.getLogger(__name__)

# Use standard CSV quoting, and preserve microsecond precision and whitespace in file names.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_QUALITY_WARNING_TEMPLATE = (
    "of {total_rows} rows, {invalid_voltage} have an invalid voltage, {invalid_current} an invalid current, "
    "{invalid_gps} no position, {over_speed} an impossible speed and {over_power} an impossible power"
)


def analyse(
    log_df: DataFrame, output_dir: str, rules: FlaggedRules = FLAGGED
) -> DataFrame:
    """Analyse typed rows, write the results to `<output_dir>/processed_data` and return ten key metrics per vessel.

    `processed_log` holds every enriched row as CSV; `speed_bins`, `quality_counts` and `summary` are
    Parquet tables. A rerun overwrites all four. The track is sorted only once across all outputs.
    """
    spark = log_df.sparkSession
    export_dir = f"{output_dir}/{EXPORT_FOLDER}"
    csv_dir = result_folder(spark, export_dir, "processed_log")
    with staging_scope(spark):
        processed_df, _, _ = run_concurrently(
            spark,
            lambda: stage(processed_log(log_df, rules, SUMMARY_INPUTS)),
            lambda: _report_quality(log_df, export_dir, rules),
            lambda: write_table(speed_bins(log_df, rules), export_dir, "speed_bins"),
        )
        summary_df, _ = run_concurrently(
            spark,
            lambda: write_table(summarise(processed_df), export_dir, "summary"),
            lambda: processed_df.drop(*SUMMARY_INPUTS)
            .write.mode("overwrite")
            .options(**_LOSSLESS_CSV_OPTIONS)
            .csv(csv_dir),
        )
    return summary_df.select(*KEY_METRIC_COLUMNS)


def analyse_folders(
    spark: SparkSession,
    root: str,
    log_level: int | str = logging.INFO,
    output_dir: str | None = None,
    vessel_id: int | None = None,
    rules: FlaggedRules = FLAGGED,
) -> DataFrame:
    """Load the log folders with `ingest_folders` and run `analyse` on the result.

    `output_dir` defaults to `root`. The export folder is not a vessel folder, so a rerun does not ingest it.
    """
    logging.getLogger("wattwake").setLevel(log_level)
    output_dir = output_dir or root
    return analyse(
        ingest_folders(spark, root, f"{output_dir}/{EXPORT_FOLDER}", vessel_id).rows,
        output_dir,
        rules,
    )


def _report_quality(log_df: DataFrame, export_dir: str, rules: FlaggedRules) -> None:
    quality_df = write_table(
        quality_counts(log_df, rules), export_dir, "quality_counts"
    ).drop("vessel_id")
    totals_df = quality_df.agg(
        *[F.sum(name).alias(name) for name in quality_df.columns]
    )
    log_rows(
        logger,
        logging.WARNING,
        totals_df.where(F.col("clean_rows") < F.col("total_rows")),
        _QUALITY_WARNING_TEMPLATE,
    )
