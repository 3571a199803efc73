"""Queries that run the flagged analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wattwake.functions.readings import ROW_KEY
from wattwake.plans.flagged import comparisons, enrichment, job, statistics
from wattwake.plans.flagged.increments import ProcessedLog
from wattwake.plans.ingest.queries import ingest_uploads
from wattwake.sources.storage import unique_folder_path
from wattwake.sources.tables import read_table, write_table


def flagged_analysis_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full flagged analysis on the uploaded CSV files, export the enriched rows and return the summary."""
    return job.analyse(
        ingest_uploads(spark, data_dir).rows,
        unique_folder_path(spark, "flagged-analysis"),
    )


def flagged_row_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's validity flags, speed in knots, engine power, idling flag and watts per knot."""
    metrics = [expr.alias(name) for name, expr in enrichment.metric_columns().items()]
    return read_table(spark, data_dir, "sensor_log").select(*ROW_KEY, "ts", *metrics)


def flagged_track_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return segment and cumulative distance per row, ignoring missing positions and GPS jumps."""
    processed_df = enrichment.processed_log(read_table(spark, data_dir, "sensor_log"))
    return processed_df.select(*ROW_KEY, "ts", "distance_nm", "cumulative_distance_nm")


def flagged_engine_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative engine and idling time per row, excluding logging gaps."""
    processed_df = enrichment.processed_log(read_table(spark, data_dir, "sensor_log"))
    return processed_df.select(
        *ROW_KEY,
        "ts",
        "engine_seconds",
        "engine_hours",
        "idling_seconds",
        "idling_hours"
    )


def flagged_speed_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean efficiency, its standard deviation and full-battery range per vessel and one-knot speed bin."""
    return statistics.speed_bins(read_table(spark, data_dir, "sensor_log"))


def flagged_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vessel's invalid readings and out-of-range speed and power values."""
    return statistics.quality_counts(read_table(spark, data_dir, "sensor_log"))


def flagged_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's lifetime distance, engine and idling hours, speed, power and efficiency."""
    return statistics.summary_stats(read_table(spark, data_dir, "sensor_log"))


def processed_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full sensor log with distances, speed, power, efficiency and cumulative engine times."""
    processed_df = enrichment.processed_log(read_table(spark, data_dir, "sensor_log"))
    return write_table(
        processed_df, unique_folder_path(spark, "export"), job.EXPORT_FOLDER
    )


def processed_log_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed log year by year from saved state and return each year's closing state."""
    processed_log = ProcessedLog(spark, unique_folder_path(spark, "processed-log"))
    processed_log.extend_by_year(read_table(spark, data_dir, "sensor_log"))
    return processed_log.closing_states()


def remaining_range_by_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vessel's remaining range and runtime at each speed from its latest state of charge."""
    return comparisons.estimate_remaining_range(
        read_table(spark, data_dir, "sensor_log")
    )


def fleet_efficiency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vessels in each speed bin by watts per knot and compare them with the fleet median."""
    return comparisons.rank_fleet(read_table(spark, data_dir, "sensor_log"))


def efficiency_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's speed-adjusted monthly consumption, an indicator of hull fouling and drive wear."""
    return comparisons.monthly_trend(read_table(spark, data_dir, "sensor_log"))


def strict_flagged_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the strict and flagged analyses to explain why their distances and engine hours differ."""
    return comparisons.reconcile_analyses(read_table(spark, data_dir, "sensor_log"))
