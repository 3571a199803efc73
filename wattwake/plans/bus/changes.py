"""Routing, change detection, source conflicts and traffic profiling for decoded value changes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwake.functions.clock import seconds_to_micros, micros_between
from wattwake.functions.numbers import finite_or_null
from wattwake.operators.series import Series
from wattwake.plans.bus.config import MonitorConfig, service_class

TAKEOVER_SECONDS = 60
PATH_KEY = ["vessel_id", "service", "path"]
CHANGE_ORDER = ("event_time", "event_id")


def signal_columns() -> list[Column | str]:
    """Return a change's key, ordering and value columns, with non-finite values replaced by null."""
    return ["event_id", *PATH_KEY, "event_time", finite_or_null("value").alias("value")]


def delay_micros() -> Column:
    """Return the delay between event time and arrival at the collector, in microseconds."""
    return micros_between("event_time", "received_at")


def is_on_time(allowed_delay_seconds: float) -> Column:
    """Check whether the change reached the collector within the delay allowed for live processing."""
    return delay_micros() <= seconds_to_micros(allowed_delay_seconds)


def differs_from_old() -> Column:
    """Check whether `value` differs from `old_value`, using a null-safe comparison."""
    return ~F.col("value").eqNullSafe(F.col("old_value"))


def route_changes(
    changes: DataFrame, monitor_list: DataFrame, ignored_services: DataFrame
) -> DataFrame:
    """Deduplicate changes and add the service class, routing `outcome` and, for logged changes, the `code`.

    Both lists are joined as tables, so they can be any size. Ignored services are found by matching
    every prefix of each distinct service name against the ignore list.
    """
    lengths = F.explode(F.sequence(F.lit(0), F.length("service"))).alias("length")
    prefixes = changes.select("service").distinct().select("service", lengths)
    ignored = (
        prefixes.join(
            ignored_services,
            F.left("service", "length") == F.col("prefix"),
            "left_semi",
        )
        .select("service", F.lit(True).alias("is_ignored"))
        .distinct()
    )
    classes = monitor_list.select(
        "service_class", F.lit(True).alias("has_class")
    ).distinct()
    paths = monitor_list.select(
        "service_class", "path", F.coalesce("code", F.lit("")).alias("code")
    ).distinct()
    outcome = (
        F.when(F.col("is_ignored"), "ignored")
        .when(F.col("has_class").isNull(), "unknown_class")
        .when(F.col("code").isNull(), "unknown_path")
        .when(F.col("code") == "", "no_code")
        .otherwise("logged")
    )
    deduped = (
        changes.select("event_id", *PATH_KEY)
        .distinct()
        .withColumn("service_class", service_class())
    )
    return (
        deduped.join(ignored, "service", "left")
        .join(classes, "service_class", "left")
        .join(paths, ["service_class", "path"], "left")
        .select(
            *deduped.columns,
            outcome.alias("outcome"),
            F.when(outcome == "logged", F.col("code")).alias("code")
        )
    )


def logged(changes: DataFrame, config: MonitorConfig) -> DataFrame:
    """Return the logged changes with their sensor `code`. Keeps duplicates and supports streaming input."""
    with_code = changes.select(*signal_columns(), config.logged_code().alias("code"))
    return with_code.where(config.is_any_path() & F.col("code").isNotNull())


def with_old_value(
    signals: DataFrame,
    keys: Sequence[str] = PATH_KEY,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate signals, adding the occurrence count as `copies` and the previous value per key as `old_value`."""
    series = Series.of(signals, keys, CHANGE_ORDER, sized_by, merge_copies=True)
    with_previous = series.previous(before=F.struct("value")).rows()
    return with_previous.withColumn("old_value", F.col("before.value")).drop("before")


def real_changes(changes: DataFrame) -> DataFrame:
    """Return the changes whose value differs from the path's previous value, which is initially null."""
    return (
        with_old_value(changes.select(*signal_columns()))
        .where(differs_from_old())
        .drop("copies")
    )


def find_source_conflicts(
    changes: DataFrame,
    config: MonitorConfig,
    takeover_seconds: float = TAKEOVER_SECONDS,
) -> DataFrame:
    """Count how often each service overwrites another's value, for codes with multiple sources on a vessel."""
    code_key = ["vessel_id", "code"]
    series = Series.of(
        logged(changes, config),
        code_key,
        CHANGE_ORDER,
        sized_by=changes,
        merge_copies=True,
    )
    is_takeover = (F.col("before.service") != F.col("service")) & (
        micros_between("before.event_time", "event_time")
        <= seconds_to_micros(takeover_seconds)
    )
    source_stats = (
        series.previous(before=F.struct("service", "event_time", "value"))
        .rows()
        .groupBy(*code_key, "service")
        .agg(
            F.count("*").alias("signals"),
            F.count_if(is_takeover).alias("takeovers"),
            F.max(
                F.when(is_takeover, F.abs(F.col("value") - F.col("before.value")))
            ).alias("max_jump"),
        )
    )
    code_window = Window.partitionBy(*code_key)
    ranked = source_stats.withColumns(
        {
            "is_main": F.row_number().over(
                code_window.orderBy(F.desc("signals"), "service")
            )
            == 1,
            "sources": F.count("*").over(code_window),
        }
    )
    return ranked.where(F.col("sources") > 1).drop("sources")


def profile_traffic(changes: DataFrame, config: MonitorConfig) -> DataFrame:
    """Aggregate fleet-wide traffic by service class, path and routing outcome."""
    aggregations = {
        "deliveries": F.sum("copies"),
        "signals": F.count("*"),
        "invalid_signals": F.count_if(F.col("value").isNull()),
        "real_changes": F.count_if(differs_from_old()),
    }
    with_previous = with_old_value(changes.select(*signal_columns()))
    per_path = with_previous.groupBy(*PATH_KEY).agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    return per_path.groupBy(
        service_class().alias("service_class"),
        "path",
        config.outcome().alias("outcome"),
    ).agg(
        F.sum("deliveries").alias("deliveries"),
        F.sum("signals").alias("signals"),
        F.count_distinct("vessel_id").alias("vessels"),
        F.sum("invalid_signals").alias("invalid_signals"),
        F.sum("real_changes").alias("real_changes"),
        (F.sum("real_changes") / F.sum("signals")).alias("change_rate"),
    )
