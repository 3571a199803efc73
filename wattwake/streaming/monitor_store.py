"""Streaming bus monitor that derives each connected device's current values from raw signals and service events.

Decoded signals and service events with their admission outcome are stored in journals partitioned by day. For each
day with data, a vessel's active connections and their values are saved as an end-of-day snapshot. A batch resumes
each vessel from the last snapshot before its earliest row. In-order data replays only the current day, while a
late row replays every day from its own onward, so the result does not depend on arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattwake.functions.clock import to_date, add_micros
from wattwake.functions.numbers import finite_or_null, zero_if_null
from wattwake.operators.time_joins import COARSE_CELLS, interval_join
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.bus.monitor import detect_changes, monitored_entries
from wattwake.plans.bus.services import (
    is_admitted,
    is_appearance,
    scan_item,
    with_admission,
    with_lifetime,
)
from wattwake.sources.commit_table import CommitTable
from wattwake.sources.storage import stage
from wattwake.streaming.job import StreamJob, append_deduplicated

_DAY_KEY = ["vessel_id", "log_date"]
_VALUE_FIELDS_SCHEMA = "value double, sent_text string, shown_text string"
_SIGNALS_SCHEMA = f"message_id bigint, path string, vessel_id bigint, event_time timestamp_ntz, sender string, {_VALUE_FIELDS_SCHEMA}"
_CACHED_VALUE_SCHEMA = (
    f"path string, {_VALUE_FIELDS_SCHEMA}, changed_at timestamp_ntz, changes bigint"
)
# `scan_items` holds a connection's value per monitored path: initially from its scan, then from the latest change.
_CONNECTIONS_SCHEMA = (
    "service_event_id bigint, vessel_id bigint, event_time timestamp_ntz, service string, new_owner string, "
    f"outcome string, device_instance bigint, log_date date, scan_items array<struct<{_CACHED_VALUE_SCHEMA}>>"
)
_CHANGES_SCHEMA = (
    "message_id bigint, path string, vessel_id bigint, event_time timestamp_ntz, service string, "
    f"service_event_id bigint, device_instance bigint, code string, old_value double, {_VALUE_FIELDS_SCHEMA}, log_date date"
)
_CURRENT_VALUES_SCHEMA = (
    f"vessel_id bigint, service string, path string, device_instance bigint, {_VALUE_FIELDS_SCHEMA}, "
    "changed_at timestamp_ntz, changes bigint"
)


class MonitorStore(StreamJob):
    """Tracks current device values from a `bus_messages` stream and the given `service_events` stream."""

    def __init__(
        self, spark: SparkSession, folder: str, events: DataFrame, config: MonitorConfig
    ) -> None:
        super().__init__(spark, folder)
        self.config = config
        self._announcements = events
        self._signals = self._table(
            "signals", f"{_SIGNALS_SCHEMA}, log_date date", day="log_date"
        )
        self._events = self._table("events", _CONNECTIONS_SCHEMA, day="log_date")
        self._calendars = self._table(
            "calendars",
            "vessel_id bigint, days array<date>, first_day date",
            ["vessel_id"],
        )
        self._closings = self._table(
            "closings", _CONNECTIONS_SCHEMA, _DAY_KEY, day="log_date"
        )
        self._changes = self._table(
            "changes", _CHANGES_SCHEMA, _DAY_KEY, day="log_date"
        )
        self._current = self._table(
            "current_values", _CURRENT_VALUES_SCHEMA, ["vessel_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        initial_values = F.when(
            is_admitted(),
            F.transform(F.map_keys(self.config.paths()), _cached_value_from_scan),
        )
        events = with_admission(self._announcements, self.config).withColumn(
            "scan_items", initial_values
        )
        combined = monitored_entries(stream, self.config).unionByName(
            events, allowMissingColumns=True
        )
        return combined.withColumn("log_date", to_date("event_time"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = stage(batch)
        for journal, dedup_key in (
            (self._signals, ["message_id", "path"]),
            (self._events, ["service_event_id"]),
        ):
            append_deduplicated(
                journal,
                batch.dropna(subset=dedup_key).to(journal.schema),
                dedup_key,
                batch_id,
            )
        calendars = self._extend_calendars(batch, batch_id)
        first_day = F.col("first_day")
        replay_days = _days(
            calendars, F.explode(F.filter("days", lambda day: day >= first_day))
        )
        previous_days = _days(
            calendars, F.array_max(F.filter("days", lambda day: day < first_day))
        )

        initial_state = _read_vessel_days(self._closings, batch_id, previous_days)
        events = stage(
            initial_state.unionByName(
                _read_vessel_days(self._events, batch_id + 1, replay_days)
            )
        )
        signals = _read_vessel_days(self._signals, batch_id + 1, replay_days)
        detected_changes = detect_changes(
            signals, events.drop("log_date"), self.config, sized_by=signals
        )
        changes = self._changes.append(detected_changes, batch_id, delete=replay_days)
        snapshots = self._closings.append(
            _closings(replay_days, events, changes), batch_id, delete=replay_days
        )
        current = snapshots.join(
            _days(calendars, F.array_max("days")), _DAY_KEY, "left_semi"
        )
        self._current.append(
            current.select("*", F.inline("scan_items")), batch_id, delete=calendars
        )

    def changes(self) -> DataFrame:
        """Return all monitored value changes so far with their display text, including those of past connections."""
        return self._changes.read().drop("log_date")

    def result(self) -> DataFrame:
        """Return the current value of each monitored path for every admitted, connected service."""
        return self._current.read()

    def _extend_calendars(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Upsert and return, for each vessel in the batch, all `days` with data and its `first_day` in the batch."""
        batch_days = batch.groupBy("vessel_id").agg(
            F.collect_set("log_date").alias("new_days")
        )
        calendars = batch_days.join(
            self._calendars.read(batch_id), "vessel_id", "left"
        ).withColumns(
            {
                "days": F.array_union("new_days", F.coalesce("days", "new_days")),
                "first_day": F.array_min("new_days"),
            }
        )
        return self._calendars.upsert(calendars, batch_id)


def _cached_value_from_scan(path: Column) -> Column:
    item = scan_item(path)
    cached_value = F.struct(
        path,
        finite_or_null(item["value"]),
        item["text"],
        item["text"],
        F.lit(None),
        F.lit(0),
    )
    return cached_value.cast(f"struct<{_CACHED_VALUE_SCHEMA}>")


def _days(calendars: DataFrame, day: Column) -> DataFrame:
    return calendars.select("vessel_id", day.alias("log_date"))


def _read_vessel_days(
    table: CommitTable, before_commit: int, days: DataFrame
) -> DataFrame:
    return table.read(before_commit, days).join(days, _DAY_KEY, "left_semi")


def _closings(days: DataFrame, events: DataFrame, changes: DataFrame) -> DataFrame:
    """Build end-of-day snapshots of each vessel's active connections and their latest values."""
    day_ends = days.withColumn(
        "day_end", add_micros(F.date_add("log_date", 1).cast("timestamp_ntz"), -1)
    )
    connections = with_lifetime(events.drop("log_date")).where(is_appearance())
    active = interval_join(
        day_ends,
        connections,
        ["vessel_id"],
        "day_end",
        ("event_time", "superseded_at"),
        COARSE_CELLS,
    )

    path_key = ["service_event_id", "path"]
    change = F.struct(
        F.col("event_time").alias("changed_at"),
        "message_id",
        "value",
        "sent_text",
        "shown_text",
    )
    daily = changes.groupBy(*path_key, "log_date").agg(
        F.count("*").alias("count"), F.max(change).alias("last")
    )
    running_window = Window.partitionBy(*path_key).orderBy("log_date")
    path_values = (
        active.select("*", F.inline_outer("scan_items"))
        .join(daily, [*path_key, "log_date"], "left")
        .withColumns(
            {
                "count": F.sum("count").over(running_window),
                "last": F.max("last").over(running_window),
            }
        )
    )
    latest_fields = [
        F.when(F.col("last").isNull(), F.col(name))
        .otherwise(F.col("last")[name])
        .alias(name)
        for name in ("value", "sent_text", "shown_text", "changed_at")
    ]
    cached_value = F.struct(
        "path",
        *latest_fields,
        (F.col("changes") + zero_if_null("count")).alias("changes"),
    )
    return path_values.groupBy(*events.drop("scan_items").columns).agg(
        F.collect_list(F.when(F.col("path").isNotNull(), cached_value)).alias(
            "scan_items"
        )
    )
