"""Historical monitor lookups: point-in-time values and path availability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.functions.numbers import finite_or_null, holds, zero_if_null
from wattwake.operators.time_joins import asof_join
from wattwake.plans.bus.changes import CHANGE_ORDER, PATH_KEY, signal_columns
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.bus.services import (
    EVENT_ORDER,
    SERVICE_KEY,
    is_admitted,
    scan_item,
    with_admission,
)


def monitored_signals(changes: DataFrame, config: MonitorConfig) -> DataFrame:
    """Return the distinct changes on monitored paths, excluding ignored services."""
    monitored = changes.where(
        config.is_any_path() & ~config.is_ignored() & config.is_monitored()
    )
    return monitored.select(*signal_columns()).distinct()


def with_stored_value(
    requests: DataFrame, signals: DataFrame, id_column: str, sized_by: DataFrame
) -> DataFrame:
    """Add `was_seen` and the finite `value` stored for each request's path as of `asked_at`.

    Each request must include the `connected_at` and `scan_items` of its service's current connection. The
    latest signal since `connected_at` is used, even if invalid. If there is none, the scanned value is used.
    """
    matched = asof_join(
        requests,
        signals,
        PATH_KEY,
        ("asked_at", id_column),
        CHANGE_ORDER,
        "last",
        sized_by,
    )
    has_signal = holds(F.col("last.event_time") >= F.col("connected_at"))
    scanned_item = scan_item(F.col("path"))
    return matched.withColumns(
        {
            "was_seen": has_signal | scanned_item.isNotNull(),
            "value": F.when(has_signal, F.col("last.value")).otherwise(
                finite_or_null(scanned_item["value"])
            ),
        }
    ).drop("last")


def resolve_requests(
    requests: DataFrame, changes: DataFrame, events: DataFrame, config: MonitorConfig
) -> DataFrame:
    """Resolve each request's `answer` to the stored value, or to the caller's default with the reason in `status`."""
    connections = with_admission(events, config).select(
        *SERVICE_KEY, *EVENT_ORDER, "outcome", "scan_items"
    )
    matched = asof_join(
        requests,
        connections,
        SERVICE_KEY,
        ("asked_at", "request_id"),
        EVENT_ORDER,
        "event",
    )
    enriched_requests = matched.select(
        *requests.columns,
        "event.outcome",
        "event.scan_items",
        F.col("event.event_time").alias("connected_at")
    )
    combined_keys = requests.select(*PATH_KEY).unionByName(changes.select(*PATH_KEY))
    resolved = with_stored_value(
        enriched_requests,
        monitored_signals(changes, config),
        "request_id",
        combined_keys,
    )
    status = (
        F.when(~holds(is_admitted()), "no_service")
        .when(~config.is_monitored(), "not_monitored")
        .when(~F.col("was_seen"), "never_seen")
        .when(F.col("value").isNull(), "invalid")
        .otherwise("found")
    )
    answer = F.when(F.col("status") == "found", F.col("value")).otherwise(
        F.col("default_value")
    )
    return resolved.withColumn("status", status).select(
        "request_id", "vessel_id", "status", answer.alias("answer")
    )


def path_availability(
    changes: DataFrame, events: DataFrame, config: MonitorConfig
) -> DataFrame:
    """Report whether each monitored path appeared in the scan or in any signal, per admitted connection."""
    combined_keys = events.select(*SERVICE_KEY).unionByName(
        changes.select(*SERVICE_KEY)
    )
    signals = monitored_signals(changes, config).drop("value")
    service_events = events.select(*SERVICE_KEY, *EVENT_ORDER)
    signal_counts = (
        asof_join(
            signals,
            service_events,
            SERVICE_KEY,
            CHANGE_ORDER,
            EVENT_ORDER,
            "event",
            combined_keys,
        )
        .groupBy("event.service_event_id", "path")
        .count()
    )
    connection_paths = (
        with_admission(events, config)
        .where(is_admitted())
        .withColumn("path", F.explode(F.map_keys(config.paths())))
        .select(
            "service_event_id",
            "path",
            *SERVICE_KEY,
            scan_item(F.col("path")).isNotNull().alias("in_scan")
        )
    )
    return (
        connection_paths.join(signal_counts, ["service_event_id", "path"], "left")
        .select(*connection_paths.columns, zero_if_null("count").alias("signals"))
        .withColumn("seen", F.col("in_scan") | (F.col("signals") > 0))
    )
