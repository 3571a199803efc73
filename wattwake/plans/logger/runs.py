"""Logger runs: settings validation and assignment of events to runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.operators.time_joins import TEN_MINUTE_CELLS, interval_join
from wattwake.settings import (
    INTERVAL_CEILING_MS,
    INTERVAL_FLOOR_MS,
    LOGGER,
    LoggerSettings,
)

RUN_KEY = ["vessel_id", "run_id"]
RUN_SETTINGS = ("buffer_size", "min_interval_ms", "max_interval_ms")


def validate_run_settings(
    runs: DataFrame, defaults: LoggerSettings = LOGGER
) -> DataFrame:
    """Fill missing run settings with defaults and add the interval validation result as `verdict`."""
    min_interval = F.col("min_interval_ms")
    max_interval = F.col("max_interval_ms")
    status = (
        F.when(min_interval <= INTERVAL_FLOOR_MS, "min_too_small")
        .when(max_interval <= min_interval, "max_not_above_min")
        .when(max_interval > INTERVAL_CEILING_MS, "max_too_large")
        .otherwise("accepted")
    )
    return runs.fillna(
        {name: getattr(defaults, name) for name in RUN_SETTINGS}
    ).withColumn("verdict", status)


def get_accepted_runs(runs: DataFrame, defaults: LoggerSettings = LOGGER) -> DataFrame:
    """Return the runs that pass validation, with their effective logging intervals."""
    accepted_runs = validate_run_settings(runs, defaults).where(
        F.col("verdict") == "accepted"
    )
    return accepted_runs.select(
        *RUN_KEY, "started_at", "ended_at", "min_interval_ms", "max_interval_ms"
    )


def join_events_to_runs(
    events: DataFrame,
    runs: DataFrame,
    interval_columns: tuple[str, str] = ("started_at", "ended_at"),
) -> DataFrame:
    """Join each event to every run of the same vessel whose [start, end) interval contains `event_time`."""
    return interval_join(
        events, runs, ["vessel_id"], "event_time", interval_columns, TEN_MINUTE_CELLS
    )
