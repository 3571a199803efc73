"""Base class and helpers for streaming jobs that process logger runs incrementally.

Runs arrive on a second stream as status updates with the `logger_runs` schema. A run is open while its
`ended_at` is null; a later update with the same id closes it.

Each vessel has its own watermark (`horizon`): the latest `received_at` of its changes minus the allowed delay.
All on-time changes before the watermark should have arrived, so a run's output is computed and appended
(settled) up to that point. If one still arrives, the runs it falls into are recomputed and their output is
replaced. The result is therefore independent of arrival order, and in-order data is never processed twice.
A batch reads only the unfinished runs and the days it affects, never the full history.
"""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattwake.functions.clock import to_date, date_range, seconds_to_micros, add_micros
from wattwake.functions.numbers import holds, total
from wattwake.operators.concurrent import run_concurrently
from wattwake.plans.bus.changes import is_on_time, signal_columns
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.logger.runs import (
    RUN_KEY,
    join_events_to_runs,
    validate_run_settings,
)
from wattwake.settings import LOGGER, LoggerSettings
from wattwake.sources.storage import stage
from wattwake.streaming.job import StreamJob, append_deduplicated

_JOURNAL_SCHEMA = (
    "event_id bigint, vessel_id bigint, service string, path string, event_time timestamp_ntz, value double, "
    "code string, received_at timestamp_ntz, on_time boolean, log_date date"
)
_WATERMARKS_SCHEMA = (
    "vessel_id bigint, horizon timestamp_ntz, latest timestamp_ntz, "
    "last_start struct<started_at:timestamp_ntz,run_id:bigint>, late_changes bigint"
)
# Sort order for a run's status updates: the maximum is the latest.
_RUN_STATUS_COLUMNS = (
    "last_seen_at",
    "clean_stop",
    "started_at",
    "min_interval_ms",
    "max_interval_ms",
)
_RUNS_SCHEMA = (
    "vessel_id bigint, run_id bigint, last_seen_at timestamp_ntz, clean_stop boolean, started_at timestamp_ntz, "
    "min_interval_ms int, max_interval_ms int, ended_at timestamp_ntz, settled_at timestamp_ntz"
)
_SPAN_COLUMNS = (
    *RUN_KEY,
    "started_at",
    "ended_at",
    "min_interval_ms",
    "max_interval_ms",
    "resume_at",
    "since",
    "until",
)


def select_run_spans(due_runs: DataFrame) -> DataFrame:
    """Select only the columns of `due_runs` that need to be joined onto each run's changes."""
    return due_runs.select(*_SPAN_COLUMNS)


def join_changes_to_spans(due_runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Join each run's pending span, from `since` to `until`, to the changes that fall within it."""
    return join_events_to_runs(changes, select_run_spans(due_runs), ("since", "until"))


def reaches_run_end() -> Column:
    """Return whether the current step processes the run through to its end."""
    return F.col("until").eqNullSafe(F.col("ended_at"))


class RunProgressTracker(StreamJob):
    """Maintains a deduplicated journal of logged changes and tracks how far each run has been processed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs: DataFrame,
        config: MonitorConfig,
        settings: LoggerSettings = LOGGER,
    ) -> None:
        if not runs.isStreaming:
            raise ValueError(
                "the runs must be a stream, such as stream_table(spark, data_dir, 'logger_runs')"
            )
        super().__init__(spark, folder)
        self.config = config
        self.settings = settings
        self._notices = runs
        self._journal = self._table("journal", _JOURNAL_SCHEMA, day="log_date")
        self._clocks = self._table("clocks", _WATERMARKS_SCHEMA, ["vessel_id"])
        self._finished = self._table(
            "finished_runs",
            f"{_RUNS_SCHEMA}, log_date date",
            ["run_id", "log_date"],
            day="log_date",
        )
        self._running = self._table("running", _RUNS_SCHEMA, ["run_id"])

    @abstractmethod
    def settle(self, due_runs: DataFrame, changes: DataFrame, commit: int) -> None:
        """Commit the output of `due_runs` for the interval (`resume_at`, `until`].

        `resume_at` is null for a new run, or for one being recomputed (`is_rewound`), whose previous output extends
        to `settled_at`. `ended_at` is null for an open run. `changes` holds the on-time changes for the affected days.
        """

    def is_open(self) -> Column:
        """Return whether the run is still open, based on its latest status and its vessel's watermark state."""
        return F.col("last_seen_at").isNull()

    def stops_now(self) -> Column:
        """Return whether to flush the run without waiting for the watermark, as its stop was not known in advance."""
        return F.col("was_open")

    def prepare(self, stream: DataFrame) -> DataFrame:
        changes = stream.select(
            *signal_columns(),
            self.config.logged_code().alias("code"),
            "received_at",
            is_on_time(self.settings.allowed_delay_seconds).alias("on_time"),
            to_date("event_time").alias("log_date"),
        )
        validated_runs = validate_run_settings(
            self._notices, self.settings
        ).withColumnRenamed("ended_at", "last_seen_at")
        run_statuses = validated_runs.select(
            "vessel_id",
            F.struct("run_id", "verdict", *_RUN_STATUS_COLUMNS).alias("notice"),
        )
        return changes.unionByName(run_statuses, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        logged_changes = batch.where(F.col("code").isNotNull()).drop("notice")
        max_timestamps = [
            F.max(name).alias(name) for name in ("received_at", "event_time")
        ]
        new_changes, batch_summary = run_concurrently(
            self.spark,
            lambda: append_deduplicated(
                self._journal, logged_changes, ["event_id"], batch_id
            ),
            lambda: stage(batch.groupBy("vessel_id", "notice").agg(*max_timestamps)),
        )
        watermarks = self._wind_clocks(batch_summary, new_changes, batch_id)

        on_time = new_changes.where("on_time").select(
            "vessel_id", "event_time", "log_date"
        )
        run_statuses = batch_summary.where(
            F.col("notice.verdict") == "accepted"
        ).select("vessel_id", "notice.*")
        days = on_time.select("log_date").union(
            run_statuses.select(to_date("started_at"))
        )
        commit = self._running.next_commit()
        stored_runs = self._running.read().unionByName(
            self._finished.read(commit, days).drop("log_date").distinct()
        )
        out_of_order = join_events_to_runs(
            on_time,
            stored_runs.where(F.col("settled_at").isNotNull()),
            ("started_at", "settled_at"),
        )
        runs = stored_runs.unionByName(
            run_statuses, allowMissingColumns=True
        ).unionByName(
            out_of_order.select(*RUN_KEY, F.lit(True).alias("has_straggler")),
            allowMissingColumns=True,
        )
        self._advance(runs, watermarks, flush=False)

    def stop(self, query: StreamingQuery) -> None:
        """Stop the query, then flush each run through its end, or through its vessel's last change if still open."""
        super().stop(query)
        self._advance(
            self._running.read().withColumn("has_straggler", F.lit(False)),
            self._clocks.read(),
            flush=True,
        )

    def late_counts(self) -> DataFrame:
        """Return the number of logged changes per vessel that were excluded for arriving too late."""
        return (
            self._clocks.read()
            .select("vessel_id", "late_changes")
            .where(F.col("late_changes") > 0)
        )

    def _wind_clocks(
        self, batch_summary: DataFrame, new_changes: DataFrame, batch_id: int
    ) -> DataFrame:
        """Advance and return the watermarks of the vessels in the batch."""
        batch_watermarks = batch_summary.select(
            "vessel_id",
            add_micros(
                "received_at", -seconds_to_micros(self.settings.allowed_delay_seconds)
            ).alias("horizon"),
            F.col("event_time").alias("latest"),
            F.struct("notice.started_at", "notice.run_id").alias("last_start"),
            F.lit(True).alias("in_batch"),
        )
        late_changes = new_changes.where(~F.col("on_time")).select(
            "vessel_id", F.lit(1).alias("late_changes")
        )
        max_columns = [F.max(name).alias(name) for name in batch_watermarks.columns[1:]]
        watermarks = (
            batch_watermarks.unionByName(late_changes, allowMissingColumns=True)
            .unionByName(self._clocks.read(batch_id), allowMissingColumns=True)
            .groupBy("vessel_id")
            .agg(*max_columns, total("late_changes").alias("late_changes"))
        )
        return self._clocks.upsert(watermarks.where("in_batch"), batch_id)

    def _plan(self, runs: DataFrame, watermarks: DataFrame, flush: bool) -> DataFrame:
        """Merge stored state, status updates and out-of-order flags into one row per run with the span to process."""
        started, ended, settled, until = (
            F.col(name) for name in ("started_at", "ended_at", "settled_at", "until")
        )
        merged = runs.groupBy(*RUN_KEY).agg(
            F.max(F.struct(*_RUN_STATUS_COLUMNS)).alias("notice"),
            F.max(settled).alias("settled_at"),
            holds(F.bool_or(settled == ended)).alias("was_finished"),
            F.bool_or(settled.isNotNull() & ended.isNull()).alias("was_open"),
            holds(F.bool_or("has_straggler")).alias("has_straggler"),
        )
        should_flush = F.lit(flush) | ended.isNotNull() & (
            F.col("was_finished") | self.stops_now()
        )
        flush_bound = F.coalesce(ended, F.greatest(started, "latest"))
        watermark_bound = F.least(F.greatest("horizon", started, settled), flush_bound)
        is_extended = F.col("was_finished") & (until > settled)
        resume_at = F.when(~F.col("is_rewound"), settled)
        can_advance = F.coalesce(
            until > settled, should_flush | holds(F.col("horizon") >= started)
        )
        is_due = (
            F.col("is_rewound")
            | can_advance
            | reaches_run_end() & settled.isNotNull() & ~F.col("was_finished")
        )
        return (
            merged.select("*", "notice.*")
            .join(watermarks, "vessel_id")
            .withColumn(
                "ended_at",
                F.when(F.col("was_finished") | ~self.is_open(), F.col("last_seen_at")),
            )
            .withColumn(
                "until", F.when(should_flush, flush_bound).otherwise(watermark_bound)
            )
            .withColumn(
                "is_rewound",
                F.col("has_straggler") | holds(settled > until) | is_extended,
            )
            .withColumns(
                {
                    "resume_at": resume_at,
                    "since": F.coalesce(resume_at, started),
                    "is_due": is_due,
                }
            )
            .where(F.col("is_due") | settled.isNull())
            .select(
                *_SPAN_COLUMNS,
                "last_seen_at",
                "clean_stop",
                "settled_at",
                "is_rewound",
                "is_due",
            )
        )

    def _advance(self, runs: DataFrame, watermarks: DataFrame, flush: bool) -> None:
        """Process the runs that are due and save their progress.

        The `running` table supplies the commit number and is written last, so the next step overwrites
        an interrupted one.
        """
        plan = stage(self._plan(runs, watermarks, flush))
        if plan.isEmpty():
            return
        commit = self._running.next_commit()
        due_runs = plan.where("is_due")
        days = due_runs.select(
            F.explode(date_range("since", "until")).alias("log_date")
        )
        changes = (
            self._journal.read(days=days)
            .where("on_time")
            .drop("received_at", "on_time", "log_date")
        )
        updated_runs = plan.withColumn(
            "settled_at", F.when(F.col("is_due"), F.col("until"))
        )
        is_done = F.col("is_due") & reaches_run_end()
        # Store a finished run in every day partition it spans, so an out-of-order change can be matched to it by day.
        finished_by_day = updated_runs.where(is_done).withColumn(
            "log_date", F.explode(date_range("started_at", "until"))
        )
        run_concurrently(
            self.spark,
            lambda: self.settle(due_runs, changes, commit),
            lambda: self._finished.upsert(finished_by_day, commit),
        )
        self._running.upsert(
            updated_runs.where(~is_done), commit, delete=updated_runs.where(is_done)
        )
