"""End-to-end monitor pipeline: detect value changes of admitted services from raw signals and service events."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.findings import log_rows
from wattwake.functions.numbers import finite_or_null
from wattwake.operators.concurrent import run_concurrently
from wattwake.operators.series import Series
from wattwake.plans.bus.changes import differs_from_old
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.bus.decoding import decode_messages
from wattwake.plans.bus.services import (
    SERVICE_KEY,
    is_admitted,
    is_appearance,
    scanned_value,
    with_admission,
    with_sender_owner,
)
from wattwake.sources.tables import write_table

logger = logging.getLogger(__name__)

_CHANGE_COLUMNS = (
    "message_id",
    "path",
    "vessel_id",
    "event_time",
    "service",
    "device_instance",
    "code",
    "value",
    "old_value",
)
_TEXT_COLUMNS = ("sent_text", "shown_text")


def monitored_entries(messages: DataFrame, config: MonitorConfig) -> DataFrame:
    """Decode the entries on any monitored path, replacing non-finite values with null. Supports streaming input."""
    entries = decode_messages(messages).where(config.is_any_path())
    return entries.withColumn("value", finite_or_null("value")).drop("is_invalid")


def detect_changes(
    entries: DataFrame,
    admissions: DataFrame,
    config: MonitorConfig,
    sized_by: DataFrame,
) -> DataFrame:
    """Return entries that change an admitted service's monitored value, with `service`, `code` and `old_value`.

    Each time a service appears, its state is reset to the values from that appearance's scan.
    """
    attributed = (
        with_sender_owner(entries, admissions, sized_by)
        .select(
            *entries.drop("sender").columns,
            *[
                f"owner.{name}"
                for name in (
                    "service_event_id",
                    "service",
                    "device_instance",
                    "outcome",
                )
            ],
            scanned_value("owner.scan_items").alias("scanned"),
        )
        .where(is_admitted() & config.is_monitored())
    )
    partition_keys = ["vessel_id", "service_event_id", "path"]
    series = Series.of(
        attributed,
        partition_keys,
        ["event_time", "message_id"],
        sized_by=sized_by.select("vessel_id"),
    )
    old_value = F.when(F.col("before").isNull(), F.col("scanned")).otherwise(
        F.col("before.value")
    )
    with_previous = series.previous(before=F.struct("value")).rows()
    return with_previous.withColumns(
        {"code": config.listed_code(), "old_value": old_value}
    ).where(differs_from_old())


def monitored_changes(
    messages: DataFrame,
    events: DataFrame,
    config: MonitorConfig,
    with_text: bool = False,
) -> DataFrame:
    """Run `detect_changes` on raw signals and service events. `with_text` includes `sent_text` and `shown_text`."""
    admissions = with_admission(events, config).drop("old_owner", "service_class")
    changes = detect_changes(
        monitored_entries(messages, config), admissions, config, sized_by=messages
    )
    return changes.select(*_CHANGE_COLUMNS, *(_TEXT_COLUMNS if with_text else ()))


def refused_services(events: DataFrame, config: MonitorConfig) -> DataFrame:
    """Count the service appearances that were not admitted, by vessel, service and reason."""
    refused = with_admission(events, config).where(is_appearance() & ~is_admitted())
    return refused.groupBy(*SERVICE_KEY, "outcome").agg(
        F.count("*").alias("appearances")
    )


def run_monitor(
    messages: DataFrame, events: DataFrame, config: MonitorConfig, out: str
) -> DataFrame:
    """Write the `changes` and `refused_services` tables under `out` and return `changes`."""
    refused, changes = run_concurrently(
        messages.sparkSession,
        lambda: write_table(refused_services(events, config), out, "refused_services"),
        lambda: write_table(
            monitored_changes(messages, events, config), out, "changes"
        ),
    )
    log_rows(
        logger,
        logging.INFO,
        refused,
        "vessel {vessel_id}: {service} refused {appearances} time(s): {outcome}",
    )
    return changes
