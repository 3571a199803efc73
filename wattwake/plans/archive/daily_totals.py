"""Daily engine totals, refreshed incrementally for late and re-uploaded files."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.functions.clock import to_date, seconds
from wattwake.operators.track import dated_track
from wattwake.plans.archive.maintenance import FILE_KEY, Archive, loaded_file_keys
from wattwake.plans.flagged.enrichment import with_meter_steps
from wattwake.plans.ingest.parsing import IngestResult
from wattwake.settings import FLAGGED, FlaggedRules
from wattwake.sources.commit_table import CommitTable
from wattwake.sources.storage import stage

DAY_KEY = ["vessel_id", "log_date"]
_TOTAL_COLUMNS = ("row_count", "engine_seconds", "idling_seconds")
_SCHEMA = "vessel_id bigint, log_date date, row_count bigint, engine_seconds double, idling_seconds double"


def open_daily_totals(spark: SparkSession, path: str) -> CommitTable:
    """Open the `daily_totals` table at `path`."""
    return CommitTable(spark, path, _SCHEMA, DAY_KEY, day="log_date")


def daily_totals(log: DataFrame, rules: FlaggedRules = FLAGGED) -> DataFrame:
    """Aggregate row count, engine time and idling time per vessel and day.

    Each step is attributed to the day on which it ends.
    """
    steps = with_meter_steps(dated_track(log), rules).rows()
    return steps.groupBy("vessel_id", to_date("ts").alias("log_date")).agg(
        F.count("*").alias("row_count"),
        seconds(F.sum("engine_step_us")).alias("engine_seconds"),
        seconds(F.sum("idling_step_us")).alias("idling_seconds"),
    )


def refresh_daily_totals(
    table: CommitTable,
    archive: Archive,
    uploads: IngestResult,
    rules: FlaggedRules = FLAGGED,
) -> DataFrame:
    """Upsert the totals affected by new or replacement files, whether or not they are in the archive yet.

    Only days that gain or lose rows are recomputed, plus the day after each, because its first step may
    start on the previous day. The archive is read once, limited to those days and adjacent ones. Returns
    every day with its new totals and its `change`: 'inserted', 'updated', 'deleted' or 'unchanged'.
    """
    uploaded_files = loaded_file_keys(uploads)
    uploaded_days = uploads.rows.select("vessel_id", to_date("ts").alias("log_date"))
    dirty_days = stage(
        archive.days_of(uploaded_files)
        .select(*DAY_KEY)
        .unionByName(uploaded_days)
        .dropna()
        .distinct()
    )
    target_days = _expand_to_adjacent_days(dirty_days, 0, 1)
    input_days = _expand_to_adjacent_days(dirty_days, -1, 1)

    merged = (
        archive.read(input_days)
        .join(uploaded_files, FILE_KEY, "left_anti")
        .unionByName(uploads.rows)
    )
    input_rows = stage(
        merged.withColumn("log_date", to_date("ts")).join(
            input_days, DAY_KEY, "left_semi"
        )
    )
    totals = daily_totals(input_rows, rules).join(target_days, DAY_KEY, "left_semi")
    changes = stage(
        _find_changed_days(
            table.read(days=target_days).join(target_days, DAY_KEY, "left_semi"), totals
        )
    )

    unchanged = (
        table.read()
        .join(changes, DAY_KEY, "left_anti")
        .withColumn("change", F.lit("unchanged"))
    )
    if not changes.isEmpty():
        is_deleted = F.col("change") == "deleted"
        table.upsert(changes.where(~is_deleted), delete=changes.where(is_deleted))
    return unchanged.unionByName(changes)


def _expand_to_adjacent_days(
    days: DataFrame, start_offset: int, end_offset: int
) -> DataFrame:
    dates = F.array(
        *[
            F.date_add("log_date", offset)
            for offset in range(start_offset, end_offset + 1)
        ]
    )
    return days.select("vessel_id", F.explode(dates).alias("log_date"))


def _find_changed_days(old_totals: DataFrame, new_totals: DataFrame) -> DataFrame:
    """Return the days whose totals differ. Seconds derive from integer microseconds, so exact comparison is safe."""
    joined = old_totals.select(*DAY_KEY, F.struct(*_TOTAL_COLUMNS).alias("old")).join(
        new_totals, DAY_KEY, "full"
    )
    change = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("row_count").isNull(), "deleted")
        .when(
            ~reduce(
                and_, [F.col("old")[name] == F.col(name) for name in _TOTAL_COLUMNS]
            ),
            "updated",
        )
    )
    return joined.select(*DAY_KEY, *_TOTAL_COLUMNS, change.alias("change")).where(
        F.col("change").isNotNull()
    )
