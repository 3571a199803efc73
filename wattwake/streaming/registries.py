"""Streaming tables of the latest state per key. Key cardinality is low, so they use Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.plans.bus.changes import CHANGE_ORDER, logged
from wattwake.plans.bus.config import MonitorConfig
from wattwake.plans.bus.services import (
    EVENT_ORDER,
    SERVICE_KEY,
    is_admitted,
    with_admission,
)
from wattwake.sources.storage import reliable_checkpoint
from wattwake.streaming.job import StreamJob

_LATEST_VALUES_SCHEMA = "vessel_id bigint, code string, event_id bigint, event_time timestamp_ntz, service string, value double"
_REGISTRY_SCHEMA = (
    "vessel_id bigint, service string, service_class string, device_instance bigint, owner string, "
    "present_since timestamp_ntz"
)


class LatestValues(StreamJob):
    """Tracks the latest value per vessel and sensor code. A late change never overwrites a newer one."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, config: MonitorConfig) -> None:
        super().__init__(spark, folder)
        self.config = config
        self._latest = self._table(
            "latest_values", _LATEST_VALUES_SCHEMA, ["vessel_id", "code"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_change = F.max(F.struct(*CHANGE_ORDER, "service", "value")).alias(
            "newest"
        )
        per_code = (
            logged(stream, self.config).groupBy("vessel_id", "code").agg(latest_change)
        )
        return per_code.select("vessel_id", "code", "newest.*")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._latest.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._latest.read()


class ServiceRegistry(StreamJob):
    """Tracks the monitored services currently on each vessel's bus.

    Disconnected services stay in the state as tombstones, so a late appearance event cannot re-register them.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, config: MonitorConfig) -> None:
        super().__init__(spark, folder)
        self.config = config
        self._registry = self._table("registry", _REGISTRY_SCHEMA, SERVICE_KEY)

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_event = F.max(
            F.struct(
                *EVENT_ORDER, "outcome", "service_class", "device_instance", "new_owner"
            )
        )
        per_service = (
            with_admission(stream, self.config)
            .groupBy(*SERVICE_KEY)
            .agg(latest_event.alias("newest"))
        )
        return per_service.select(*SERVICE_KEY, "newest.*").withColumnsRenamed(
            {"new_owner": "owner", "event_time": "present_since"}
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        updates = reliable_checkpoint(batch)
        self._registry.upsert(
            updates.where(is_admitted()), batch_id, delete=updates.where(~is_admitted())
        )

    def result(self, service_class: str | None = None) -> DataFrame:
        """Return the connected services, optionally filtered by `service_class`."""
        services = self._registry.read()
        return (
            services
            if service_class is None
            else services.where(F.col("service_class") == service_class)
        )
