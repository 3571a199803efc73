"""Long-running logger service that logs every configured code and deletes expired logs on clean stops."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.findings import log_rows
from wattwake.functions.clock import add_micros
from wattwake.functions.numbers import holds
from wattwake.operators.time_joins import asof_join
from wattwake.plans.archive.daily_logs import (
    LOG_KEY,
    append_daily_logs,
    log_name,
    log_path,
)
from wattwake.plans.bus.config import MonitorConfig
from wattwake.settings import LOGGER, RETENTION_DAYS, LoggerSettings
from wattwake.sources.storage import stage
from wattwake.sources.text_files import remove_own_files, with_exists_flag
from wattwake.streaming.live_logger import LiveLogger
from wattwake.streaming.run_follower import reaches_run_end

logger = logging.getLogger(__name__)

_LOG_SCHEMA = "vessel_id bigint, log_date date, last_ts timestamp_ntz"
_CREATED_LOGS_SCHEMA = "vessel_id bigint, log_date date, created_by string"
_EXPIRED_LOGS_SCHEMA = (
    f"{_LOG_SCHEMA}, path string, stopped_at timestamp_ntz, removed boolean"
)


class LoggerService(LiveLogger):
    """A `LiveLogger` with a retention policy and a log column for every code in the monitor list.

    A vessel's latest run is considered open until it stops cleanly or another run starts; until then its `ended_at`
    is only a last-seen time. A log expires once a clean stop occurs more than `days_to_keep` days after its last row.

    The service only deletes files that it created during the current Spark application. Other expired
    logs are reported and left for the folder's owner to handle.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs: DataFrame,
        config: MonitorConfig,
        settings: LoggerSettings = LOGGER,
        log_folder: str | None = None,
        days_to_keep: int = RETENTION_DAYS,
    ) -> None:
        super().__init__(
            spark, folder, runs, config, settings, log_folder, config.code_names()
        )
        self.days_to_keep = days_to_keep
        self._stops = self._table(
            "last_stops", "vessel_id bigint, stopped_at timestamp_ntz", ["vessel_id"]
        )
        self._created = self._table("created_logs", _CREATED_LOGS_SCHEMA, LOG_KEY)
        self._kept = self._table("kept_logs", _LOG_SCHEMA, LOG_KEY)
        self._expired = self._table(
            "expired_logs", _EXPIRED_LOGS_SCHEMA, LOG_KEY, day="log_date"
        )

    def is_open(self) -> Column:
        is_latest_run = F.col("last_start") == F.struct("started_at", "run_id")
        return super().is_open() | is_latest_run & ~holds(F.col("clean_stop"))

    def stops_now(self) -> Column:
        return super().stops_now() | holds(F.col("clean_stop"))

    def expired_logs(self) -> DataFrame:
        """Return each expired log with its vessel's last clean stop at cleanup time and a `removed` flag."""
        return self._expired.read()

    def log_contents(self) -> DataFrame:
        """Summarize every log ever written, per code: row count, value stats and the first clean stop that expired it."""
        logs = self._snapshots.read().groupBy(*LOG_KEY)
        logs = logs.agg(
            F.count("*").alias("row_count"),
            F.max("ts").alias("last_ts"),
            self._per_code().alias("codes"),
        )
        stops = (
            self._finished.read().where("clean_stop").select("vessel_id", "ended_at")
        )
        with_expiry = logs.withColumn("due_at", add_micros(self._expiry(), 1))
        with_stop = asof_join(
            with_expiry,
            stops,
            ["vessel_id"],
            ("due_at",),
            ("ended_at",),
            "stop",
            stops,
            forward=True,
        )
        return with_stop.select("*", F.inline("codes")).select(
            "vessel_id",
            log_name().alias("file_name"),
            "code",
            "row_count",
            "last_ts",
            "value_count",
            "min_value",
            "max_value",
            F.col("stop.ended_at").alias("removed_at"),
        )

    def publish(
        self, due_runs: DataFrame, changed_logs: DataFrame, commit: int
    ) -> None:
        """Write the logs, then apply retention. Logs missing from `kept_logs` (new or removed) are written in full."""
        snapshots = self._snapshots.read(commit + 1, changed_logs)
        retained = self._kept.read(commit)
        time_ranges = snapshots.groupBy(*LOG_KEY).agg(
            F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
        )
        with_ranges = changed_logs.join(time_ranges, LOG_KEY, "left").join(
            retained.withColumnRenamed("last_ts", "kept_to"), LOG_KEY, "left"
        )
        full_write_from = F.when(F.col("kept_to").isNull(), F.col("first_ts"))
        with_paths = with_ranges.withColumns(
            {"path": log_path(), "news_from": F.least("news_from", full_write_from)}
        )
        to_write = stage(with_exists_flag(with_paths, self.log_folder))
        logs = to_write.unionByName(
            retained.join(to_write, LOG_KEY, "left_anti"), allowMissingColumns=True
        )

        # Record ownership of new files first, in a separate commit, so a retried step still knows it created them.
        new_files = to_write.where(~F.col("exists")).withColumn(
            "created_by", self._application()
        )
        self._created.upsert(
            new_files, delete=self._created.read().join(logs, LOG_KEY, "left_anti")
        )
        append_daily_logs(
            snapshots, to_write, self.log_folder, ["run_id"], self.columns
        )
        self._sweep(logs.join(self._last_stops(due_runs, commit), "vessel_id"), commit)

    def _sweep(self, logs: DataFrame, commit: int) -> None:
        # A null `last_ts` means all of the log's snapshots were deleted because a run ended earlier than assumed.
        has_expired = F.col("last_ts").isNull() | holds(
            self._expiry() < F.col("stopped_at")
        )
        candidates = stage(
            logs.join(self._created.read(), LOG_KEY, "left").withColumn(
                "path", log_path()
            )
        )
        expired = candidates.where(has_expired).withColumn(
            "removed", holds(F.col("created_by") == self._application())
        )
        updated = candidates.where(~has_expired & F.col("news_from").isNotNull())
        self._kept.upsert(updated, commit, delete=expired)
        self._expired.upsert(
            expired, commit, delete=updated.where(F.col("kept_to").isNull())
        )
        remove_own_files(expired.where("removed"), self.log_folder)
        log_rows(
            logger,
            logging.INFO,
            expired.select("path", "removed"),
            "the log {path} expired; removed: {removed}",
        )

    def _application(self) -> Column:
        return F.lit(self.spark.sparkContext.applicationId)

    def _expiry(self) -> Column:
        return F.col("last_ts") + F.make_dt_interval(days=F.lit(self.days_to_keep))

    def _per_code(self) -> Column:
        stats = [
            F.struct(F.lit(code), F.count(column), F.min(column), F.max(column))
            for code, column in self.columns.items()
        ]
        return F.array(*stats).cast(
            "array<struct<code:string,value_count:bigint,min_value:double,max_value:double>>"
        )

    def _last_stops(self, due_runs: DataFrame, commit: int) -> DataFrame:
        """Upsert and return the latest clean stop, if any, for each vessel in `due_runs`."""
        stopped_at = F.when(reaches_run_end() & F.col("clean_stop"), F.col("ended_at"))
        stops = due_runs.select("vessel_id", stopped_at.alias("stopped_at"))
        previous_stops = self._stops.read(commit).join(
            due_runs, "vessel_id", "left_semi"
        )
        latest_stops = (
            stops.unionByName(previous_stops)
            .groupBy("vessel_id")
            .agg(F.max("stopped_at").alias("stopped_at"))
        )
        return self._stops.upsert(latest_stops, commit)
