"""Initialisation and refresh of the logger's cache, which holds one value per sensor code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.operators.series import Series
from wattwake.operators.time_joins import interval_join
from wattwake.plans.bus.changes import logged
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.bus.lookups import with_stored_value
from wattwake.plans.bus.services import (
    is_admitted,
    scanned_value,
    with_admission,
    with_coded_paths,
    with_lifetime,
)
from wattwake.plans.logger.runs import RUN_KEY

# On timestamp ties, values scanned when a device connects sort before signals.
UPDATE_ORDER = ("event_time", "is_signal", "update_id", "path")


def signals_to_updates(signals: DataFrame, id_col: str) -> DataFrame:
    """Convert signals with sensor codes into cache updates that have the `UPDATE_ORDER` columns."""
    return signals.withColumnRenamed(id_col, "update_id").withColumn(
        "is_signal", F.lit(True)
    )


def get_service_scan_values(events: DataFrame, config: MonitorConfig) -> DataFrame:
    """Return the values scanned on each admitted connection, for every sensor code in the service's class.

    `value` is null if the reading is missing or not finite.
    """
    return with_coded_paths(
        with_admission(events, config).where(is_admitted()), config
    ).select(
        "vessel_id",
        "event_time",
        F.lit(False).alias("is_signal"),
        F.col("service_event_id").alias("update_id"),
        "path",
        "service",
        "code",
        scanned_value().alias("value"),
    )


def get_initial_values(
    runs: DataFrame,
    signals: DataFrame,
    events: DataFrame,
    config: MonitorConfig,
    sized_by: DataFrame,
) -> DataFrame:
    """Return the monitor's value for each sensor code at the start of each accepted run.

    If several services have a valid value, the first by service name is used. `signals` must be deduplicated
    value changes, and `sized_by` is their source table.
    """
    connections = (
        with_admission(with_lifetime(events), config)
        .where(is_admitted())
        .select(
            "vessel_id",
            "service",
            "scan_items",
            F.col("event_time").alias("connected_at"),
            "superseded_at",
        )
    )
    run_starts = runs.select(*RUN_KEY, F.col("started_at").alias("asked_at"))
    active_services = interval_join(
        run_starts,
        connections,
        ["vessel_id"],
        "asked_at",
        ("connected_at", "superseded_at"),
    )
    run_codes = runs.select(*RUN_KEY, F.explode(config.all_codes()).alias("code"))
    sizing_keys = sized_by.select("vessel_id").unionByName(
        run_codes.select("vessel_id")
    )
    stored_values = with_stored_value(
        with_coded_paths(active_services, config), signals, "run_id", sizing_keys
    )
    valid_values = stored_values.where(F.col("value").isNotNull())
    return (
        valid_values.select(
            *RUN_KEY, "code", F.struct("service", "path", "value").alias("candidate")
        )
        .unionByName(run_codes, allowMissingColumns=True)
        .groupBy("run_id", "code", "vessel_id")
        .agg(
            F.min("candidate")["service"].alias("service"),
            F.min("candidate")["value"].alias("value"),
        )
    )


def compute_reconnect_refreshes(
    changes: DataFrame, events: DataFrame, config: MonitorConfig
) -> DataFrame:
    """Return the cached values before and after each service scan.

    A signal can overwrite a cached value with null, but a scan cannot.
    """
    updates = signals_to_updates(logged(changes, config), "event_id").unionByName(
        get_service_scan_values(events, config)
    )
    sizing_keys = changes.select("vessel_id").unionByName(events.select("vessel_id"))
    series = Series.of(
        updates, ["vessel_id", "code"], UPDATE_ORDER, sizing_keys, merge_copies=True
    )
    is_valid = F.col("value").isNotNull()
    replayed = series.previous(
        cached=F.when(F.col("is_signal") | is_valid, F.struct("value"))
    ).rows()
    return replayed.where(~F.col("is_signal")).select(
        F.col("update_id").alias("service_event_id"),
        "path",
        "vessel_id",
        "service",
        "code",
        F.col("cached.value").alias("value_before"),
        F.coalesce("value", "cached.value").alias("value_after"),
        is_valid.alias("refreshed"),
    )
