"""Streaming jobs over value changes that must count each signal once despite duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.functions import readings
from wattwake.functions.clock import (
    to_date,
    date_range,
    hour_start,
    seconds_to_micros,
    micros_between,
    add_micros,
    seconds,
)
from wattwake.functions.numbers import finite_or_null, holds
from wattwake.operators.series import Series
from wattwake.operators.time_joins import COARSE_CELLS, asof_join, interval_join
from wattwake.plans.bus.changes import PATH_KEY, delay_micros, is_on_time, logged
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.bus.services import EVENT_ORDER, SERVICE_KEY, is_appearance
from wattwake.settings import FLAGGED, LOGGER, FlaggedRules
from wattwake.sources.storage import reliable_checkpoint, stage
from wattwake.sources.tables import SCHEMAS
from wattwake.streaming.job import StreamJob, upsert_aggregates, append_deduplicated

_DELIVERIES_SCHEMA = (
    "watch_id bigint, event_id bigint, vessel_id bigint, event_time timestamp_ntz, value double, "
    "text string, log_date date"
)
_SIGNALS_SCHEMA = f"{SCHEMAS['value_changes']}, log_date date, timing string"
_HOURLY_STATS_SCHEMA = (
    "vessel_id bigint, hour_start timestamp_ntz, deliveries bigint, signals bigint, late_signals bigint, "
    "max_delay_seconds double, log_date date"
)
_SPEEDS_SCHEMA = "event_id bigint, vessel_id bigint, event_time timestamp_ntz, knots double, log_date date"
_SESSIONS_SCHEMA = (
    "vessel_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, signals bigint, "
    "knots_sum double, max_knots double, log_date date"
)


def with_watch_end_time(watches: DataFrame, events: DataFrame) -> DataFrame:
    """Add `ends_at`: when the service first goes offline at or after the watch starts, or null if it never does."""
    offline_events = events.where(~is_appearance()).select(*SERVICE_KEY, *EVENT_ORDER)
    watch_order = ("started_at", "watch_id")
    joined = asof_join(
        watches,
        offline_events,
        SERVICE_KEY,
        watch_order,
        EVENT_ORDER,
        "vanishing",
        forward=True,
    )
    return joined.select(
        *watches.columns, F.col("vanishing.event_time").alias("ends_at")
    )


class PathWatches(StreamJob):
    """Delivers every signal of a watched service and path to its watcher until the service goes offline."""

    def __init__(
        self, spark: SparkSession, folder: str, watches: DataFrame, events: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._watches = stage(with_watch_end_time(watches, events))
        self._deliveries = self._table("deliveries", _DELIVERIES_SCHEMA, day="log_date")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "event_id",
            *PATH_KEY,
            "event_time",
            finite_or_null("value").alias("value"),
            "text",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        watched = batch.join(
            self._watches.select(*PATH_KEY).distinct(), PATH_KEY, "left_semi"
        )
        matched = interval_join(
            watched,
            self._watches,
            PATH_KEY,
            "event_time",
            ("started_at", "ends_at"),
            COARSE_CELLS,
        )
        deliveries = matched.withColumn("log_date", to_date("event_time")).select(
            *self._deliveries.schema.names
        )
        append_deduplicated(
            self._deliveries, deliveries, ["watch_id", "event_id"], batch_id
        )

    def result(self) -> DataFrame:
        return self._deliveries.read().drop("log_date")


class LateChangeAudit(StreamJob):
    """Counts late and duplicate changes per vessel and hour, and stores the late ones separately."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_delay_seconds: float = LOGGER.allowed_delay_seconds,
    ) -> None:
        super().__init__(spark, folder)
        self.allowed_delay_seconds = allowed_delay_seconds
        self._signals = self._table(
            "signals", _SIGNALS_SCHEMA, partition_by=["timing"], day="log_date"
        )
        self._hours = self._table(
            "hours",
            _HOURLY_STATS_SCHEMA,
            ["vessel_id", "log_date", "hour_start"],
            day="log_date",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        timing = F.when(is_on_time(self.allowed_delay_seconds), "on_time").otherwise(
            "late"
        )
        return stream.withColumns({"log_date": to_date("event_time"), "timing": timing})

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        new_signals = append_deduplicated(self._signals, batch, ["event_id"], batch_id)
        is_signal = F.col("is_signal")
        partial_aggs = (
            batch.withColumn("is_signal", F.lit(False))
            .unionByName(new_signals.withColumn("is_signal", F.lit(True)))
            .groupBy(
                "vessel_id", "log_date", hour_start("event_time").alias("hour_start")
            )
            .agg(
                F.count_if(~is_signal).alias("deliveries"),
                F.count_if(is_signal).alias("signals"),
                F.count_if(is_signal & (F.col("timing") == "late")).alias(
                    "late_signals"
                ),
                seconds(F.max(delay_micros())).alias("max_delay_seconds"),
            )
        )
        sums = {name: F.sum(name) for name in ("deliveries", "signals", "late_signals")}
        upsert_aggregates(
            self._hours,
            partial_aggs,
            batch_id,
            **sums,
            max_delay_seconds=F.max("max_delay_seconds"),
        )

    def late_changes(self) -> DataFrame:
        """Return the deduplicated late changes for backfilling. They are stored in a separate partition."""
        return (
            self._signals.read()
            .where(F.col("timing") == "late")
            .drop("log_date", "timing")
        )

    def result(self) -> DataFrame:
        return self._hours.read().drop("log_date")


class UnderwaySessions(StreamJob):
    """Sessionises speed signals from the bus to detect departures and arrivals.

    Each batch is merged with adjacent stored sessions, so a signal that fills a gap merges two sessions
    into one, and each vessel's open session is always in the table. A session is stored once for each
    date it spans, so new signals can look it up by date.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        config: MonitorConfig,
        allowed_delay_seconds: float = LOGGER.allowed_delay_seconds,
        rules: FlaggedRules = FLAGGED,
    ) -> None:
        super().__init__(spark, folder)
        self.config = config
        self.allowed_delay_seconds = allowed_delay_seconds
        self.rules = rules
        self._speeds = self._table("speed_signals", _SPEEDS_SCHEMA, day="log_date")
        self._sessions = self._table(
            "sessions",
            _SESSIONS_SCHEMA,
            ["vessel_id", "start_time", "log_date"],
            day="log_date",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        knots = readings.knots("value")
        return (
            logged(stream.where(is_on_time(self.allowed_delay_seconds)), self.config)
            .where(
                (F.col("code") == "gps_speed") & readings.is_moving(knots, self.rules)
            )
            .select("event_id", "vessel_id", "event_time", knots.alias("knots"))
            .withColumn("log_date", to_date("event_time"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        max_gap_us = seconds_to_micros(self.rules.max_pause_seconds)
        new_speeds = append_deduplicated(self._speeds, batch, ["event_id"], batch_id)
        # Gaps within a window cannot exceed max_gap_us, so each window belongs to a single session.
        partial_sessions = new_speeds.groupBy(
            "vessel_id", F.window("event_time", f"{max_gap_us} microseconds")
        ).agg(
            F.min("event_time").alias("start_time"),
            F.max("event_time").alias("end_time"),
            F.count("*").alias("signals"),
            F.sum("knots").alias("knots_sum"),
            F.max("knots").alias("max_knots"),
        )
        lookup_dates = date_range(
            add_micros("event_time", -max_gap_us), add_micros("event_time", max_gap_us)
        )
        lookup_keys = new_speeds.select(
            "vessel_id", F.explode(lookup_dates).alias("log_date")
        )
        stored = self._sessions.read(batch_id, days=lookup_keys).join(
            lookup_keys, lookup_keys.columns, "left_semi"
        )
        merge_candidates = reliable_checkpoint(stored.drop("log_date").distinct())
        merged = _merge_sessions(
            partial_sessions.drop("window").unionByName(merge_candidates), max_gap_us
        )
        self._sessions.append(
            _explode_by_day(merged), batch_id, delete=_explode_by_day(merge_candidates)
        )

    def result(self) -> DataFrame:
        avg_knots = (F.col("knots_sum") / F.col("signals")).alias("avg_knots")
        sessions = self._sessions.read().where(
            F.col("log_date") == to_date("start_time")
        )
        return sessions.select(
            "vessel_id", "start_time", "end_time", "signals", avg_knots, "max_knots"
        )


def _explode_by_day(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn(
        "log_date", F.explode(date_range("start_time", "end_time"))
    )


def _merge_sessions(sessions: DataFrame, max_gap_us: int) -> DataFrame:
    """Merge each vessel's partial sessions that overlap or are at most `max_gap_us` apart."""
    series = Series.of(
        sessions, ["vessel_id"], ["start_time", "end_time"]
    ).greatest_before(reached=F.col("end_time"))
    numbered = series.numbered(
        "session", starts=~holds(micros_between("reached", "start_time") <= max_gap_us)
    )
    return (
        numbered.rows()
        .groupBy("vessel_id", "session")
        .agg(
            F.min("start_time").alias("start_time"),
            *[F.max(name).alias(name) for name in ("end_time", "max_knots")],
            *[F.sum(name).alias(name) for name in ("signals", "knots_sum")],
        )
    )
