"""Wide-format cache snapshots, throttled to a minimum interval, with heartbeats when nothing changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.functions.clock import (
    MICROS_PER_MS,
    MICROS_PER_SECOND,
    epoch_micros,
    micros_between,
    add_micros,
)
from wattwake.functions.numbers import floor_div
from wattwake.functions.readings import CODE_TO_COLUMN, READING_COLUMNS
from wattwake.operators.ranges import explode_range
from wattwake.operators.series import Series
from wattwake.plans.bus.changes import (
    CHANGE_ORDER,
    differs_from_old,
    is_on_time,
    logged,
    with_old_value,
)
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.logger.cache import UPDATE_ORDER, signals_to_updates
from wattwake.plans.logger.runs import RUN_KEY, get_accepted_runs, join_events_to_runs
from wattwake.settings import LOGGER, LoggerSettings


def with_cached_readings(
    updates: Series, columns: Mapping[str, str] = CODE_TO_COLUMN
) -> Series:
    """Add one forward-filled column per code, holding its value as of each update (`code`, `value`).

    Values are wrapped in a struct to distinguish an update to null from no update.
    """
    update_cols = {
        name: F.when(F.col("code") == code, F.struct("value"))
        for code, name in columns.items()
    }
    return updates.latest(**update_cols).with_columns(
        **{name: F.col(name)["value"] for name in update_cols}
    )


def build_per_second_snapshots(changes: DataFrame, config: MonitorConfig) -> DataFrame:
    """Snapshot the cache at the end of each second in which a logged value changed, including late events."""
    updates = with_old_value(logged(changes, config)).where(differs_from_old())
    cache_states = with_cached_readings(
        Series.of(updates, ["vessel_id"], CHANGE_ORDER, sized_by=changes)
    )
    micros_to_next_second = MICROS_PER_SECOND - F.pmod(
        epoch_micros("event_time"), F.lit(MICROS_PER_SECOND)
    )
    return (
        cache_states.with_ordinal("ordinal")
        .rows()
        .groupBy(
            "vessel_id", add_micros("event_time", micros_to_next_second).alias("ts")
        )
        .agg(
            F.count("*").alias("changes"),
            *[F.max_by(name, "ordinal").alias(name) for name in READING_COLUMNS]
        )
    )


def get_run_updates(
    run_events: DataFrame, sized_by: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Filter `run_events` to those that change the value for their run, service and path.

    A run starts with all values null, or resumes from the updates in `known`, which are also returned.
    """
    changes = run_events.withColumn("is_known", F.lit(False))
    if known is not None:
        changes = changes.unionByName(known.withColumn("is_known", F.lit(True)))
    with_previous = with_old_value(changes, [*RUN_KEY, "service", "path"], sized_by)
    return with_previous.where(F.col("is_known") | differs_from_old()).drop(
        "old_value", "copies", "is_known"
    )


def build_run_snapshots(
    runs: DataFrame,
    updates: DataFrame,
    sized_by: DataFrame | None = None,
    carried: Sequence[str] = (),
    columns: Mapping[str, str] = CODE_TO_COLUMN,
) -> DataFrame:
    """Build snapshot rows for accepted `runs` from their `updates`, which must include the run's columns.

    A run ticks once per minimum interval. The first tick emits a 'start' row, which includes updates
    timestamped just before the start. Later ticks emit a 'change' row after an update, or a 'heartbeat'
    once the maximum interval has elapsed since the last row. Idle ticks are never materialized: heartbeats
    are derived from the gap between consecutive changes. `carried` lists extra run columns to pass through,
    and `columns` maps each logged code to its output column.
    """
    tick_us = F.col("min_interval_ms").cast("long") * MICROS_PER_MS
    first_visible_tick = floor_div(
        micros_between("started_at", "event_time") + tick_us, tick_us
    )
    events = (
        updates.withColumn("tick", first_visible_tick)
        .unionByName(
            runs.withColumn("tick", F.lit(0).cast("long")), allowMissingColumns=True
        )
        .where(F.col("started_at") <= F.col("ended_at"))
    )
    series = Series.of(events, RUN_KEY, ["tick", *UPDATE_ORDER], sized_by)
    cache_states = (
        with_cached_readings(series, columns).following(next_tick=F.col("tick")).rows()
    )

    # Emit each state at its tick and repeat it through `until`. Skip states superseded within the same tick.
    last_tick = floor_div(micros_between("started_at", "ended_at"), tick_us)
    state_intervals = cache_states.withColumn(
        "until", F.least(F.col("next_tick") - 1, last_tick)
    )
    heartbeat_ticks = F.ceil(F.col("max_interval_ms") / F.col("min_interval_ms"))
    valid_intervals = state_intervals.where(F.col("tick") <= F.col("until"))
    snapshots = explode_range(
        valid_intervals, "at", F.col("tick"), F.col("until"), heartbeat_ticks, RUN_KEY
    )
    reason = (
        F.when(F.col("at") == 0, "start")
        .when(F.col("at") == F.col("tick"), "change")
        .otherwise("heartbeat")
    )
    ts = add_micros("started_at", F.col("at") * tick_us)
    return snapshots.select(
        "run_id",
        ts.alias("ts"),
        "vessel_id",
        reason.alias("reason"),
        *columns.values(),
        *carried
    )


def build_live_snapshots(
    changes: DataFrame,
    runs: DataFrame,
    config: MonitorConfig,
    settings: LoggerSettings = LOGGER,
) -> DataFrame:
    """Compute the live logger's output for `changes` as a single batch, dropping late events."""
    runs = get_accepted_runs(runs, settings)
    run_events = join_events_to_runs(
        logged(changes.where(is_on_time(settings.allowed_delay_seconds)), config), runs
    )
    updates = get_run_updates(run_events, sized_by=changes)
    return build_run_snapshots(
        runs, signals_to_updates(updates, "event_id"), sized_by=changes
    )
