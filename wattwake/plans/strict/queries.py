"""Queries that run the strict analysis on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.functions.clock import seconds
from wattwake.functions.readings import ROW_KEY
from wattwake.plans.ingest.queries import ingest_uploads
from wattwake.plans.strict import charts, cleaning, job, report, statistics
from wattwake.sources.storage import unique_folder_path
from wattwake.sources.tables import read_table, write_table


def strict_efficiency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full strict analysis on the uploaded CSV files: distance, power, efficiency, time and energy."""
    return job.analyse(
        ingest_uploads(spark, data_dir).rows,
        unique_folder_path(spark, "strict-analysis"),
    )


def strict_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `sensor_log` rows that pass the strict filters, with speed, consumption and power."""
    cleaned = cleaning.clean_rows(read_table(spark, data_dir, "sensor_log"))
    return cleaned.select(
        *ROW_KEY, "ts", "speed_knots", "current_consumption", "power_watts", "motion"
    )


def strict_clean_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning stage per vessel."""
    return cleaning.build_cleaning_audit(read_table(spark, data_dir, "sensor_log"))


def strict_track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and time between consecutive cleaned rows, and flag gaps."""
    return statistics.build_track_segments(
        read_table(spark, data_dir, "sensor_log")
    ).select(
        *ROW_KEY,
        "ts",
        F.col("segment_nm").alias("distance_nm"),
        seconds("segment_us").alias("step_seconds"),
        "is_gap",
    )


def strict_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's mean efficiency and power in the four motoring speed bands."""
    return statistics.speed_bands(read_table(spark, data_dir, "sensor_log")).drop(
        "from_knots"
    )


def strict_operation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's time range, power and speed under engine, split into idle and moving operation."""
    return statistics.compute_operation_breakdown(
        read_table(spark, data_dir, "sensor_log")
    )


def strict_engine_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's engine hours, distance under engine, gap count and estimated energy."""
    return statistics.compute_engine_usage(read_table(spark, data_dir, "sensor_log"))


def strict_efficiency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of each vessel's watts per knot while moving."""
    return charts.build_efficiency_histogram(read_table(spark, data_dir, "sensor_log"))


def strict_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart series for efficiency over time, efficiency by speed and power by speed."""
    return charts.build_chart_series(read_table(spark, data_dir, "sensor_log"))


def power_speed_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fleet-wide 2D histogram of power versus speed."""
    return charts.build_power_speed_grid(read_table(spark, data_dir, "sensor_log"))


def chart_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, deterministic sample of at most 500 points per vessel for scatter charts."""
    return charts.sample_points(read_table(spark, data_dir, "sensor_log"))


def strict_report_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the strict summary in long format, with one row per vessel, section and metric."""
    log = read_table(spark, data_dir, "sensor_log")
    metrics = report.build_report_metrics(
        statistics.compute_vessel_summary(log), statistics.speed_bands(log)
    )
    return write_table(metrics, unique_folder_path(spark, "strict-report"), "metrics")


def strict_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the strict summaries as text, write one file per vessel, and return the reports."""
    log = read_table(spark, data_dir, "sensor_log")
    output_dir = unique_folder_path(spark, "strict-report")
    reports = report.render_reports(
        statistics.compute_vessel_summary(log), statistics.speed_bands(log)
    )
    stored_reports = write_table(reports, output_dir, "texts")
    report.write_reports(stored_reports, f"{output_dir}/reports")
    return stored_reports
