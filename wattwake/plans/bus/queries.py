"""Bus jobs that run on the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from wattwake.plans.bus import changes, decoding, lookups, monitor, services
from wattwake.plans.bus.config import MonitorConfig
from wattwake.sources.storage import unique_folder_path
from wattwake.sources.tables import read_table, read_tables


def bus_monitor_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full monitor on raw signals and return the value changes of admitted services on monitored paths."""
    messages, events = read_tables(spark, data_dir, "bus_messages", "service_events")
    config = MonitorConfig.load(spark, data_dir)
    return monitor.run_monitor(
        messages, events, config, unique_folder_path(spark, "monitor")
    )


def bus_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw single-path and multi-path signals into one row per path and value."""
    return decoding.decode_messages(read_table(spark, data_dir, "bus_messages"))


def bus_sender_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the service that sent each raw signal, accounting for changed and reused sender ids."""
    messages, events = read_tables(spark, data_dir, "bus_messages", "service_events")
    resolved = services.with_sender_owner(
        messages, events.drop("old_owner", "scan_items"), sized_by=messages
    )
    return resolved.select(
        "message_id", "vessel_id", "sender", "owner.service", "owner.service_event_id"
    )


def service_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the admission outcome and device instance for each service event."""
    events = read_table(spark, data_dir, "service_events")
    admissions = services.with_admission(events, MonitorConfig.load(spark, data_dir))
    return admissions.select(
        "service_event_id",
        "vessel_id",
        "service",
        "service_class",
        "outcome",
        "device_instance",
    )


def service_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute uptime metrics per service: connections, connected time and quick reconnects."""
    return services.compute_uptime(read_table(spark, data_dir, "service_events"))


def change_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each value change against the ignore and monitor lists and add its sensor code."""
    return changes.route_changes(
        *read_tables(
            spark, data_dir, "value_changes", "monitor_list", "ignored_services"
        )
    )


def changed_values_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out changes that repeat the previous value for the same service and path."""
    return changes.real_changes(read_table(spark, data_dir, "value_changes"))


def code_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensor codes where devices overwrite each other's values, to help decide which device to ignore."""
    signals = read_table(spark, data_dir, "value_changes")
    return changes.find_source_conflicts(signals, MonitorConfig.load(spark, data_dir))


def bus_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much fleet traffic is ignored, unchanged, invalid or logged, per service class and path."""
    signals = read_table(spark, data_dir, "value_changes")
    return changes.profile_traffic(signals, MonitorConfig.load(spark, data_dir))


def value_lookup_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve point-in-time requests for a service's value, falling back to the caller's default."""
    tables = read_tables(
        spark, data_dir, "value_requests", "value_changes", "service_events"
    )
    return lookups.resolve_requests(*tables, MonitorConfig.load(spark, data_dir))


def seen_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which monitored paths each service connection published, including those with invalid values."""
    tables = read_tables(spark, data_dir, "value_changes", "service_events")
    return lookups.path_availability(*tables, MonitorConfig.load(spark, data_dir))
