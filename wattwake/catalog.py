"""Catalog of named queries: functions in the `queries` modules that take a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SUBJECTS = (
    "ingest",
    "archive",
    "strict",
    "flagged",
    "logbook",
    "models",
    "bus",
    "logger",
)
_PACKAGES = (
    *[f"wattwake.plans.{subject}" for subject in _SUBJECTS],
    "wattwake.streaming",
)


def named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, ordered by package."""
    modules = [import_module(f"{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
    }
