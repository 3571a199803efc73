"""Streaming jobs for live snapshot logging and silent sensor alerts."""

import logging
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattwake.findings import log_rows
from wattwake.functions.clock import (
    to_date,
    date_range,
    seconds_to_micros,
    micros_between,
    seconds,
)
from wattwake.functions.numbers import holds
from wattwake.functions.readings import CODE_TO_COLUMN
from wattwake.operators.concurrent import run_concurrently
from wattwake.operators.series import Series
from wattwake.plans.archive.daily_logs import LOG_KEY, append_daily_logs
from wattwake.plans.bus.changes import CHANGE_ORDER
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.logger.cache import signals_to_updates
from wattwake.plans.logger.runs import RUN_KEY
from wattwake.plans.logger.snapshots import build_run_snapshots, get_run_updates
from wattwake.settings import LOGGER, LoggerSettings
from wattwake.sources.storage import stage
from wattwake.sources.tables import write_table
from wattwake.streaming.run_follower import (
    RunProgressTracker,
    reaches_run_end,
    join_changes_to_spans,
    select_run_spans,
)

logger = logging.getLogger(__name__)

MAX_SILENCE_SECONDS = 300

_SNAPSHOTS_SCHEMA = (
    "run_id bigint, ts timestamp_ntz, vessel_id bigint, reason string, log_date date"
)
_LAST_CHANGES_SCHEMA = (
    "run_id bigint, service string, path string, event_time timestamp_ntz, event_id bigint, "
    "code string, value double"
)
_LAST_MARKS_SCHEMA = "run_id bigint, code string, mark timestamp_ntz, vessel_id bigint, until timestamp_ntz"
_ALERTS_SCHEMA = (
    "run_id bigint, code string, silent_from timestamp_ntz, vessel_id bigint, silent_until timestamp_ntz, "
    "silent_seconds double, recovered boolean, run_date date"
)


class LiveLogger(RunProgressTracker):
    """Builds snapshots from the stream of value changes and maintains one CSV log per vessel and day.

    `codes` sets the log columns and defaults to the six used by the analyses. It must not change for a given folder.

    The only state a run needs is the last actual change per service and path. That is enough to restore
    the cached values, distinguish repeated values from changes, and schedule the next heartbeat.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs: DataFrame,
        config: MonitorConfig,
        settings: LoggerSettings = LOGGER,
        log_folder: str | None = None,
        codes: Sequence[str] = tuple(CODE_TO_COLUMN),
    ) -> None:
        super().__init__(spark, folder, runs, config, settings)
        self.log_folder = log_folder or f"{folder}/logs"
        self.columns = {code: _code_to_column_name(code) for code in codes}
        schema = ", ".join(
            [_SNAPSHOTS_SCHEMA, *[f"{name} double" for name in self.columns.values()]]
        )
        self._snapshots = self._table(
            "snapshots", schema, ["run_id", "log_date"], day="log_date"
        )
        self._last_changes = self._table(
            "last_changes", _LAST_CHANGES_SCHEMA, ["run_id"]
        )

    def start_buffered(self, stream: DataFrame) -> StreamingQuery:
        """Run until stopped, using the time a busy run takes to fill its buffer as the trigger interval."""
        return self.start(
            stream, self.settings.buffer_size * self.settings.min_interval_ms / 1000
        )

    def stop(self, query: StreamingQuery) -> None:
        """Stop the query, flush pending output, and write the `late_counts` table to the job's folder."""
        super().stop(query)
        late_counts = write_table(self.late_counts(), self.folder, "late_counts")
        log_rows(
            logger,
            logging.WARNING,
            late_counts,
            "vessel {vessel_id}: {late_changes} late change(s) were set aside",
        )

    def settle(self, due_runs: DataFrame, changes: DataFrame, commit: int) -> None:
        state = self._last_changes.read(commit).join(
            select_run_spans(due_runs).where(F.col("resume_at").isNotNull()), "run_id"
        )
        updates = stage(
            get_run_updates(
                join_changes_to_spans(due_runs, changes), sized_by=changes, known=state
            )
        )
        last_change = F.max(F.struct(*CHANGE_ORDER, "code", "value")).alias("last")
        last_changes = (
            updates.where(~reaches_run_end())
            .groupBy("run_id", "service", "path")
            .agg(last_change)
        )
        run_concurrently(
            self.spark,
            lambda: self.publish(
                due_runs, self._take_snapshots(due_runs, updates, commit), commit
            ),
            lambda: self._last_changes.append(
                last_changes.select("*", "last.*"), commit, delete=due_runs
            ),
        )

    def publish(
        self, due_runs: DataFrame, changed_logs: DataFrame, commit: int
    ) -> None:
        """Update each log in `changed_logs`, starting from its earliest added or deleted snapshot."""
        append_daily_logs(
            self._snapshots.read(commit + 1, changed_logs),
            changed_logs,
            self.log_folder,
            ["run_id"],
            self.columns,
        )

    def result(self) -> DataFrame:
        """Return all snapshots written so far, with the reason each was taken."""
        return self._snapshots.read().drop("log_date")

    def _take_snapshots(
        self, due_runs: DataFrame, updates: DataFrame, commit: int
    ) -> DataFrame:
        """Write the snapshots that are due and return the earliest changed timestamp per log."""
        runs, updates = (
            df.withColumn("ended_at", F.col("until"))
            for df in (select_run_spans(due_runs), updates)
        )
        snapshots = build_run_snapshots(
            runs,
            signals_to_updates(updates, "event_id"),
            carried=["resume_at"],
            columns=self.columns,
        )
        new_snapshots = snapshots.where(
            ~holds(F.col("ts") <= F.col("resume_at"))
        ).withColumn("log_date", to_date("ts"))
        rewound_days = due_runs.where("is_rewound").withColumn(
            "log_date", F.explode(date_range("started_at", "settled_at"))
        )
        added = self._snapshots.append(new_snapshots, commit, delete=rewound_days)
        deleted = self._snapshots.read(commit, days=rewound_days).join(
            rewound_days, "run_id", "left_semi"
        )
        return stage(
            added.unionByName(deleted)
            .groupBy(*LOG_KEY)
            .agg(F.min("ts").alias("news_from"))
        )


def _code_to_column_name(code: str) -> str:
    """Return the column name for a sensor code.

    Codes are arbitrary, case-sensitive text, so in unmapped codes any character outside [a-z0-9] is escaped
    as its code point.
    """
    return CODE_TO_COLUMN.get(code) or "code_" + re.sub(
        "[^a-z0-9]", lambda match: f"_{ord(match[0])}_", code
    )


class SilentSensorAlerts(RunProgressTracker):
    """Alerts on sensor codes that go too long without a valid value while the logger repeats cached values.

    A `mark` is the timestamp of a run's start, its end, or a valid value. An alert is a gap between consecutive
    marks longer than `max_silence_seconds`. It opens, with a null `silent_until`, as soon as the run has been
    processed that far past the earlier mark.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs: DataFrame,
        config: MonitorConfig,
        settings: LoggerSettings = LOGGER,
        max_silence_seconds: float = MAX_SILENCE_SECONDS,
    ) -> None:
        super().__init__(spark, folder, runs, config, settings)
        self.silence_us = seconds_to_micros(max_silence_seconds)
        self._alerts = self._table(
            "alerts", _ALERTS_SCHEMA, ["run_id", "run_date"], day="run_date"
        )
        self._last_marks = self._table("last_marks", _LAST_MARKS_SCHEMA, ["run_id"])

    def settle(self, due_runs: DataFrame, changes: DataFrame, commit: int) -> None:
        sensor_columns = [*RUN_KEY, "code", "started_at", "ended_at", "until"]
        run_date = to_date("started_at")
        is_starting = F.col("resume_at").isNull()
        run_bounds = F.array_compact(
            F.array(
                F.when(is_starting, F.col("started_at")),
                F.when(reaches_run_end(), F.col("ended_at")),
            )
        )
        started_runs = due_runs.where(F.col("started_at") <= F.col("until"))
        run_sensors = started_runs.withColumn(
            "code", F.explode(self.config.all_codes())
        )
        previous_marks = (
            self._last_marks.read(commit)
            .select("run_id", "code", "mark")
            .join(due_runs.where(~is_starting), "run_id")
        )
        valid_changes = join_changes_to_spans(
            due_runs, changes.where(F.col("value").isNotNull())
        )
        marks = (
            run_sensors.select(*sensor_columns, F.explode(run_bounds).alias("mark"))
            .unionByName(previous_marks.select(*sensor_columns, "mark"))
            .unionByName(
                valid_changes.select(*sensor_columns, F.col("event_time").alias("mark"))
            )
        )
        # A gap over the threshold cannot fit in a threshold-sized window, so keep only each window's first and last mark.
        activity = stage(
            marks.groupBy(
                *sensor_columns, F.window("mark", f"{self.silence_us} microseconds")
            )
            .agg(F.min("mark").alias("silent_until"), F.max("mark").alias("mark"))
            .drop("window")
        )
        gaps = (
            Series.of(activity, ["run_id", "code"], ["mark"])
            .previous(silent_from=F.col("mark"))
            .rows()
        )
        gap_us = micros_between("silent_from", "silent_until")
        recovered = F.col("silent_until") < F.col("until")
        alerts = gaps.where(gap_us > self.silence_us).withColumns(
            {
                "silent_seconds": seconds(gap_us),
                "recovered": recovered,
                "run_date": run_date,
            }
        )
        self._alerts.append(
            alerts,
            commit,
            delete=due_runs.where("is_rewound").withColumn("run_date", run_date),
        )
        last_marks = (
            activity.where(~reaches_run_end())
            .groupBy(*sensor_columns)
            .agg(F.max("mark").alias("mark"))
        )
        self._last_marks.append(last_marks, commit, delete=due_runs)

    def open_alerts(self) -> DataFrame:
        """Return the currently silent sensors of running loggers, with the seconds of silence so far."""
        gap_us = micros_between("mark", "until")
        silent = (
            self._last_marks.read()
            .where(gap_us > self.silence_us)
            .withColumn("silent_seconds", seconds(gap_us))
        )
        return (
            silent.withColumnRenamed("mark", "silent_from")
            .withColumn("recovered", F.lit(False))
            .drop("until")
        )

    def result(self) -> DataFrame:
        """Return both closed and open alerts."""
        return (
            self._alerts.read()
            .drop("run_date")
            .unionByName(self.open_alerts(), allowMissingColumns=True)
        )
