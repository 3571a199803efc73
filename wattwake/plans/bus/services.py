"""Admission, uptime and sender id resolution for bus services."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions.clock import seconds_to_micros, micros_between, seconds
from wattwake.functions.numbers import finite_or_null, total
from wattwake.operators.series import Series
from wattwake.operators.time_joins import asof_join, max_active_value
from wattwake.plans.bus.config import MonitorConfig, service_class

INSTANCE_PATH = "/DeviceInstance"
DROPOUT_SECONDS = 300
SERVICE_KEY = ["vessel_id", "service"]
EVENT_ORDER = ("event_time", "service_event_id")


def is_appearance() -> Column:
    """Check whether the service event has a new owner. An empty owner means the service disconnected."""
    return F.col("new_owner") != ""


def is_admitted() -> Column:
    """Check whether the `outcome` from `with_admission` marks the service as tracked by the monitor."""
    return F.col("outcome") == "admitted"


def scan_item(path: Column | str, items_column: str = "scan_items") -> Column:
    """Return the first scan item matching `path`, or null."""
    return F.get(F.filter(items_column, lambda item: item["path"] == path), 0)


def scanned_value(items_column: str = "scan_items") -> Column:
    """Return the scanned value for the row's `path`, or null if it is missing or non-finite."""
    return finite_or_null(scan_item(F.col("path"), items_column)["value"])


def with_admission(events: DataFrame, config: MonitorConfig) -> DataFrame:
    """Classify each event independently, adding `service_class`, `outcome` and, if admitted, `device_instance`."""
    published = scan_item(INSTANCE_PATH)["value"]
    instance = F.when(config.has_fixed_instance(), 0).when(
        published < 2.0**63, published.try_cast("long")
    )
    outcome = (
        F.when(~is_appearance(), "vanished")
        .when(config.is_ignored(), "ignored")
        .when(config.paths().isNull(), "unknown_class")
        .when(F.col("scan_items").isNull(), "scan_failed")
        .when(F.col("device_instance").isNull(), "no_instance")
        .otherwise("admitted")
    )
    return (
        events.withColumns(
            {"service_class": service_class(), "device_instance": instance}
        )
        .withColumn("outcome", outcome)
        .withColumn("device_instance", F.when(is_admitted(), F.col("device_instance")))
    )


def with_coded_paths(services: DataFrame, config: MonitorConfig) -> DataFrame:
    """Explode each service into one row per logged path of its class, adding `path` and `code`."""
    return services.select("*", F.explode(config.paths()).alias("path", "code")).where(
        F.col("code") != ""
    )


def with_lifetime(events: DataFrame) -> DataFrame:
    """Add `superseded_at`: the time of the service's next event, or null if there is none."""
    return (
        Series.of(events, SERVICE_KEY, EVENT_ORDER)
        .following(superseded_at=F.col("event_time"))
        .rows()
    )


def with_sender_owner(
    signals: DataFrame, events: DataFrame, sized_by: DataFrame
) -> DataFrame:
    """Add `owner`: a struct of the service event that owned the signal's `sender` id at its event time.

    Ids are reused and one id can own several service names at once, so ownership is resolved on the smaller
    events table first: whenever an id is acquired or released, its owner is the latest event still active.
    `sized_by` is the messages table that the signals are derived from.
    """
    keys = ["vessel_id", "sender"]
    details = [
        name
        for name in events.columns
        if name not in ("vessel_id", "new_owner", *EVENT_ORDER)
    ]
    appearances = (
        with_lifetime(events)
        .where(is_appearance())
        .withColumnRenamed("new_owner", "sender")
    )
    intervals = appearances.select(
        *keys, "event_time", "superseded_at", F.struct(*EVENT_ORDER).alias("newest")
    )
    latest_active = max_active_value(
        intervals, keys, ("event_time", "superseded_at"), "newest"
    )
    lookup = events.select(
        F.struct(*EVENT_ORDER).alias("newest"),
        F.struct(*EVENT_ORDER, *details).alias("event"),
    )
    # Salt rows that have no owner with a join key that matches no event, because null keys would skew to one task.
    salted_key = F.struct(
        F.lit(None).alias("event_time"),
        F.xxhash64(*keys, "turn").alias("service_event_id"),
    )
    owners = latest_active.withColumn("newest", F.coalesce("newest", salted_key)).join(
        lookup, "newest", "left"
    )
    combined_keys = sized_by.select(*keys).union(
        events.where(is_appearance()).select("vessel_id", "new_owner")
    )
    resolved = asof_join(
        signals,
        owners,
        keys,
        ("event_time", "message_id"),
        ("turn",),
        "owner",
        combined_keys,
    )
    return resolved.withColumn("owner", F.col("owner.event"))


def compute_uptime(
    events: DataFrame, dropout_seconds: float = DROPOUT_SECONDS
) -> DataFrame:
    """Aggregate connection counts, closed connection time and quick reconnects per vessel and service.

    Duplicate events count once. An appearance followed by another, e.g. after a power failure, is counted
    as `unclosed`: its end time is unknown, so it contributes no connected time.
    """
    dedup_key = F.struct("event_time", "new_owner")
    with_previous = (
        Series.of(events, SERVICE_KEY, EVENT_ORDER)
        .previous(before=dedup_key)
        .with_ordinal("ordinal")
    )
    # A dropped duplicate equals the previous event, so `before` remains correct for the next event.
    deduped = with_previous.rows().where(~dedup_key.eqNullSafe(F.col("before")))
    is_present = is_appearance()
    was_present = F.col("before.new_owner") != ""
    elapsed = micros_between("before.event_time", "event_time")
    return deduped.groupBy(*SERVICE_KEY).agg(
        F.count_if(is_present).alias("appearances"),
        F.count_if(~is_present).alias("vanishings"),
        seconds(total(F.when(was_present & ~is_present, elapsed))).alias(
            "connected_seconds"
        ),
        F.count_if(was_present & is_present).alias("unclosed"),
        F.count_if(
            ~was_present & is_present & (elapsed <= seconds_to_micros(dropout_seconds))
        ).alias("dropouts"),
        F.max("event_time").alias("last_event_time"),
        F.max_by(is_present, "ordinal").alias("present"),
    )
