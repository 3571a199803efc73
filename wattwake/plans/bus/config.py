"""Monitor configuration: the monitored services and paths, and the sensor code for each path."""

import json
import zlib
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.functions.readings import CODE_TO_COLUMN
from wattwake.sources.tables import read_tables

_CLASS_PARTS = 3
_CLASSES_PER_BUCKET = 8


def service_class() -> Column:
    """Extract the first three dot-separated parts of `service`, or the whole name if it has fewer."""
    return F.substring_index("service", ".", _CLASS_PARTS)


@dataclass(frozen=True)
class MonitorConfig:
    """Monitor configuration shared by all vessels. Its size is independent of the data volume.

    It is compiled into column expressions over `service` and `path`, so routing needs no join,
    supports streaming input, and filters out unwanted signals before any shuffle.
    """

    codes: Mapping[str, Mapping[str, str | None]]
    """Service class -> path -> sensor code. A path without a code is monitored but not logged."""

    ignored_prefixes: tuple[str, ...] = ()
    namespace: str = "com.example"

    @classmethod
    def from_tables(
        cls, monitor_list: DataFrame, ignored_services: DataFrame
    ) -> "MonitorConfig":
        """Build the configuration by collecting both tables to the driver."""
        combined = monitor_list.select("service_class", "path", "code").unionByName(
            ignored_services.select("prefix"), allowMissingColumns=True
        )
        rows = combined.collect()
        codes: dict[str, dict[str, str | None]] = {}
        for row in rows:
            if row.prefix is None:
                codes.setdefault(row.service_class, {})[row.path] = row.code
        return cls(codes, tuple(sorted({row.prefix for row in rows} - {None})))

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "MonitorConfig":
        """Load the configuration from the `monitor_list` and `ignored_services` tables in `data_dir`."""
        return cls.from_tables(
            *read_tables(spark, data_dir, "monitor_list", "ignored_services")
        )

    def with_codes(
        self, updates: Mapping[str, Mapping[str, str | None]]
    ) -> "MonitorConfig":
        """Return a copy with `updates` merged in, overriding entries with the same class and path."""
        classes = {*self.codes, *updates}
        return replace(
            self,
            codes={
                name: {**self.codes.get(name, {}), **updates.get(name, {})}
                for name in classes
            },
        )

    def code_names(self) -> list[str]:
        """Return the distinct sensor codes: standard codes in log header order, then the rest sorted."""
        codes = {
            code for paths in self.codes.values() for code in paths.values() if code
        }
        return [code for code in CODE_TO_COLUMN if code in codes] + sorted(
            codes - set(CODE_TO_COLUMN)
        )

    def all_codes(self) -> Column:
        """Return `code_names` as an array column."""
        return _literal(self.code_names(), "array<string>")

    def is_ignored(self) -> Column:
        """Check whether the service name starts with an ignored prefix, using one lookup per prefix length."""
        by_length: dict[int, list[str]] = {}
        for prefix in self.ignored_prefixes:
            by_length.setdefault(len(prefix), []).append(prefix)
        matches = [
            F.when(F.substring("service", 1, n).isin(prefixes), True)
            for n, prefixes in by_length.items()
        ]
        return F.coalesce(*matches, F.lit(False))

    def has_fixed_instance(self) -> Column:
        """Check whether this is a system service, which publishes no device instance and is assigned 0."""
        is_exact_match = F.col("service").isin(
            f"{self.namespace}.settings", f"{self.namespace}.platform"
        )
        return is_exact_match | F.col("service").startswith(f"{self.namespace}.canbus.")

    def paths(self) -> Column:
        """Return a map of the service's monitored paths to their codes, or null for an unknown class."""
        return _lookup_by_service_class(self.codes)

    def is_any_path(self) -> Column:
        """Check whether any class monitors the path. Used to prefilter signals before their service is resolved."""
        return F.col("path").isin(
            sorted({path for paths in self.codes.values() for path in paths})
        )

    def is_monitored(self) -> Column:
        """Check whether the path is configured for the service's class; null for an unknown class."""
        return F.map_contains_key(self.paths(), F.col("path"))

    def listed_code(self) -> Column:
        """Return the code configured for the class and path, which may be null or empty."""
        return F.try_element_at(self.paths(), F.col("path"))

    def logged_code(self) -> Column:
        """Return the code under which the signal is logged, or null if it is not logged."""
        logged = {
            name: {path: code for path, code in paths.items() if code}
            for name, paths in self.codes.items()
        }
        return F.when(
            ~self.is_ignored(),
            F.try_element_at(_lookup_by_service_class(logged), F.col("path")),
        )

    def outcome(self) -> Column:
        """Return the routing outcome: 'logged', or the reason the signal is not logged."""
        return (
            F.when(self.is_ignored(), "ignored")
            .when(self.paths().isNull(), "unknown_class")
            .when(~self.is_monitored(), "unknown_path")
            .when(self.listed_code() != "", "logged")
            .otherwise("no_code")
        )


def _lookup_by_service_class(codes: Mapping[str, Mapping[str, str | None]]) -> Column:
    """Look up the path-to-code map for the row's service class.

    Spark map lookups are linear scans, so the classes are hash-bucketed into an array of small maps.
    """
    buckets: list[dict] = [{} for _ in range(len(codes) // _CLASSES_PER_BUCKET + 1)]
    for name, paths in sorted(codes.items()):
        buckets[zlib.crc32(name.encode()) % len(buckets)][name] = dict(paths)
    bucket_index = (F.crc32(service_class()) % len(buckets)).cast("int")
    return F.try_element_at(
        _literal(buckets, "array<map<string,map<string,string>>>")[bucket_index],
        service_class(),
    )


def _literal(value: list, data_type: str) -> Column:
    """Build a constant column of any size from a single JSON literal, which the optimizer parses once."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
