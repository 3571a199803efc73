"""Build the processed log incrementally, without rereading its history."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwake.findings import log_rows
from wattwake.functions.clock import to_date, seconds
from wattwake.functions.numbers import holds
from wattwake.functions.readings import ROW_KEY, has_fix
from wattwake.operators.series import Series
from wattwake.operators.track import TRACK_ORDER
from wattwake.plans.flagged.enrichment import (
    with_meter_steps,
    with_meters,
    with_row_metrics,
)
from wattwake.settings import FLAGGED, FlaggedRules
from wattwake.sources.commit_table import COMPACTION_INTERVAL, CommitTable
from wattwake.sources.storage import stage, staging_scope
from wattwake.sources.tables import SCHEMAS

logger = logging.getLogger(__name__)

# A year with a smaller share of the rows (e.g. one caused by a faulty clock) is merged into the next increment.
MIN_INCREMENT_SHARE = 0.05

_METERS_SCHEMA = "total_rows bigint, cumulative_distance_nm double, engine_us bigint, idling_us bigint"
_ROWS_SCHEMA = (
    f"{SCHEMAS['sensor_log']}, log_date date, distance_nm double, speed_knots double, engine_watts double, "
    "engine_current double, engine_idling boolean, engine_efficiency double, engine_seconds double, "
    f"engine_hours double, idling_seconds double, idling_hours double, {_METERS_SCHEMA}"
)
_STATES_SCHEMA = (
    "vessel_id bigint, log_year int, ts timestamp_ntz, source_file string, line_no bigint, voltage double, "
    f"current_a double, gps_lat double, gps_lon double, {_METERS_SCHEMA}"
)
_POSITION_COLUMNS = ("gps_lat", "gps_lon")


class ProcessedLog:
    """Incremental log that stores enriched rows in `<path>/rows` and per-vessel state in `<path>/states`.

    A state row resembles a sensor log row: it holds the last row's sort key and battery readings, the last
    position and the running totals. The next increment prepends it to the vessel's new rows, so the delta
    across the increment boundary is computed like any other and the totals match a full recompute.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: FlaggedRules = FLAGGED
    ) -> None:
        self.spark = spark
        self.rows = CommitTable(spark, f"{path}/rows", _ROWS_SCHEMA, day="log_date")
        self.states = CommitTable(
            spark, f"{path}/states", _STATES_SCHEMA, ["vessel_id", "log_year"]
        )
        self.refused = CommitTable(
            spark, f"{path}/refused", SCHEMAS["sensor_log"], ROW_KEY
        )
        self.rules = rules

    def extend(self, increment_df: DataFrame) -> bool:
        """Append the timestamped rows past each vessel's high-water mark; return False if there are none.

        Rows already in the log are ignored. Late-arriving rows would change running totals that are already
        written, so they go to the `refused` table. The state is committed last, so an increment interrupted
        between the writes is simply rewritten on retry.
        """
        with staging_scope(self.spark):
            commit_id = self.states.next_commit()
            prev_states_df = stage(self._latest_states())
            high_water_marks_df = prev_states_df.select(
                "vessel_id", F.struct(*TRACK_ORDER).alias("reached")
            )
            timestamped_df = increment_df.where(F.col("ts").isNotNull()).join(
                high_water_marks_df, "vessel_id", "left"
            )
            is_old = holds(F.struct(*TRACK_ORDER) <= F.col("reached"))
            old_count, new_count = timestamped_df.agg(
                F.count_if(is_old), F.count_if(~is_old)
            ).first()
            if old_count:
                self._refuse_unknown(
                    timestamped_df.where(is_old).withColumn("log_date", to_date("ts")),
                    commit_id,
                )
                increment_df = timestamped_df.where(~is_old).drop("reached")
            if new_count:
                appended_df = self.rows.append(
                    self._continued(increment_df, prev_states_df), commit_id
                )
                self.states.upsert(
                    _compute_closing_states(appended_df, prev_states_df), commit_id
                )
                for table in (self.rows, self.states, self.refused):
                    if table.pending_commits() >= COMPACTION_INTERVAL:
                        table.compact()
        return new_count > 0

    def extend_by_year(self, log_df: DataFrame) -> None:
        """Apply a log as one increment per calendar year, oldest first.

        The log is staged once, partitioned by increment, so each increment reads only its own rows.
        """
        timestamped_df = log_df.where(F.col("ts").isNotNull())
        year_col = F.year(to_date("ts"))
        year_counts = sorted(timestamped_df.groupBy(year_col).count().collect())
        min_rows = MIN_INCREMENT_SHARE * sum(count for _, count in year_counts)
        boundary_years = []
        pending_rows = 0
        for year, count in year_counts[:-1]:
            if (pending_rows := pending_rows + count) >= min_rows:
                boundary_years.append(year)
                pending_rows = 0
        increment_col = sum(
            ((year_col > boundary).cast("int") for boundary in boundary_years), F.lit(0)
        )
        with staging_scope(self.spark):
            partitioned_df = stage(
                timestamped_df.withColumn("increment", increment_col),
                partition_by=["increment"],
            )
            for increment_id in range(len(boundary_years) + 1):
                self.extend(
                    partitioned_df.where(F.col("increment") == increment_id).drop(
                        "increment"
                    )
                )

    def closing_states(self) -> DataFrame:
        """Return each vessel's running totals and last position at the end of each year in which it has rows."""
        return self.states.read().select(
            "vessel_id",
            "log_year",
            "total_rows",
            F.col("ts").alias("last_ts"),
            "cumulative_distance_nm",
            seconds("engine_us").alias("engine_seconds"),
            seconds("idling_us").alias("idling_seconds"),
            F.col("gps_lat").alias("last_lat"),
            F.col("gps_lon").alias("last_lon"),
        )

    def _latest_states(self) -> DataFrame:
        states_df = self.states.read()
        latest_values = [
            F.max_by(name, "total_rows").alias(name)
            for name in states_df.columns
            if name != "vessel_id"
        ]
        return states_df.groupBy("vessel_id").agg(*latest_values)

    def _refuse_unknown(self, old_df: DataFrame, commit_id: int) -> None:
        late_df = stage(
            old_df.join(
                self.rows.read(commit_id, days=old_df), [*ROW_KEY, "ts"], "left_anti"
            )
        )
        if not late_df.isEmpty():
            count_df = self.refused.upsert(late_df).groupBy("vessel_id").count()
            log_rows(
                logger,
                logging.WARNING,
                count_df,
                "vessel {vessel_id}: refused {count} row(s) that came too late",
            )

    def _continued(
        self, increment_df: DataFrame, prev_states_df: DataFrame
    ) -> DataFrame:
        """Enrich the increment. Each prepended state row seeds the running totals by using its totals as deltas."""
        timestamped_df = increment_df.where(F.col("ts").isNotNull())
        is_new = F.col("is_new")
        combined_df = timestamped_df.withColumn("is_new", F.lit(True)).unionByName(
            prev_states_df.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
        deltas = with_meter_steps(
            Series.of(combined_df, ["vessel_id"], TRACK_ORDER), self.rules
        )
        seeded_deltas = deltas.with_columns(
            distance_nm=F.when(is_new, F.col("distance_nm")).otherwise(
                F.col("cumulative_distance_nm")
            ),
            engine_step_us=F.when(is_new, F.col("engine_step_us")).otherwise(
                F.col("engine_us")
            ),
            idling_step_us=F.when(is_new, F.col("idling_step_us")).otherwise(
                F.col("idling_us")
            ),
        )
        numbered_deltas = seeded_deltas.running_total(
            total_rows=F.when(is_new, 1).otherwise(F.col("total_rows"))
        )
        enriched_df = with_row_metrics(
            with_meters(numbered_deltas).rows().where(is_new), self.rules
        )
        return enriched_df.withColumn("log_date", to_date("ts"))


def _compute_closing_states(appended_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Compute the closing state per vessel and year in `appended_df`, forward-filling the last known position."""
    row_no = F.col("total_rows")
    value_columns = [
        name
        for name in states_df.columns
        if name not in ("vessel_id", "log_year", *_POSITION_COLUMNS)
    ]
    yearly_df = (
        appended_df.withColumn("log_year", F.year("log_date"))
        .unionByName(states_df, allowMissingColumns=True)
        .groupBy("vessel_id", "log_year")
        .agg(
            *[F.max_by(name, row_no).alias(name) for name in value_columns],
            *[
                F.max_by(name, F.when(has_fix(), row_no)).alias(name)
                for name in _POSITION_COLUMNS
            ],
            F.count("log_date").alias("new_rows"),
        )
    )
    window = Window.partitionBy("vessel_id").orderBy("log_year")
    filled_df = yearly_df.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(window)
            for name in _POSITION_COLUMNS
        }
    )
    return filled_df.where(F.col("new_rows") > 0)
