"""End-to-end strict analysis job, from CSV files to tables, chart data and text reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.findings import log_rows
from wattwake.operators.concurrent import run_concurrently
from wattwake.plans.ingest.job import ingest_folders
from wattwake.plans.strict import charts, report
from wattwake.plans.strict.cleaning import build_cleaning_audit, is_strict
from wattwake.plans.strict.statistics import speed_bands, compute_vessel_summary
from wattwake.settings import STRICT, StrictRules
from wattwake.sources.storage import stage, staging_scope
from wattwake.sources.tables import write_table

logger = logging.getLogger(__name__)

HEADLINE_COLUMNS = (
    "vessel_id",
    "data_points",
    "first_ts",
    "last_ts",
    "distance_nm",
    "avg_watts",
    "max_watts",
    "avg_knots",
    "max_knots",
    "avg_efficiency",
    "idle_points",
    "moving_points",
    "engine_hours",
    "large_gaps",
    "energy_kwh",
)


def analyse(log: DataFrame, output_dir: str, rules: StrictRules = STRICT) -> DataFrame:
    """Analyse typed log rows, overwrite the results under `output_dir`, and return the key metrics.

    Writes the tables `cleaning_audit`, `summary`, `speed_bands`, `chart_points` and `chart_histogram`,
    plus one text summary per vessel under `reports`.
    """
    spark = log.sparkSession
    with staging_scope(spark):
        vessels, cleaned = run_concurrently(
            spark,
            lambda: _write_cleaning_audit(log, output_dir, rules),
            lambda: stage(log.where(is_strict(rules)).drop("soc")),
        )
        summary, bands, _ = run_concurrently(
            spark,
            lambda: write_table(
                compute_vessel_summary(cleaned, rules), output_dir, "summary"
            ),
            lambda: write_table(speed_bands(cleaned, rules), output_dir, "speed_bands"),
            lambda: write_table(
                charts.build_chart_series(cleaned, rules), output_dir, "chart_points"
            ),
        )
        # Include vessels with no rows left after cleaning, so a zero-row report overwrites any stale one.
        full_summary = vessels.join(summary, "vessel_id", "left").fillna(
            {"data_points": 0}
        )
        run_concurrently(
            spark,
            lambda: write_table(
                charts.build_efficiency_histogram(cleaned, rules, summary),
                output_dir,
                "chart_histogram",
            ),
            lambda: report.write_reports(
                report.render_reports(full_summary, bands, rules),
                f"{output_dir}/reports",
            ),
        )
    return summary.select(*HEADLINE_COLUMNS)


def analyse_folders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    vessel_id: int | None = None,
    rules: StrictRules = STRICT,
) -> DataFrame:
    """Load log folders into `<output_dir>/ingest` with `ingest_folders`, then run `analyse` on the rows."""
    return analyse(
        ingest_folders(spark, input_dir, output_dir, vessel_id).rows, output_dir, rules
    )


def _write_cleaning_audit(
    log: DataFrame, output_dir: str, rules: StrictRules
) -> DataFrame:
    """Write the cleaning audit, log the removed row count per stage, and return all vessel IDs."""
    audit = write_table(build_cleaning_audit(log, rules), output_dir, "cleaning_audit")
    removed_counts = audit.groupBy("stage_no", "stage").agg(
        F.sum("removed").alias("removed")
    )
    log_rows(
        logger,
        logging.INFO,
        removed_counts,
        "cleaning stage {stage_no}, {stage}: removed {removed} row(s)",
    )
    return audit.where(F.col("stage_no") == 1).select("vessel_id")
