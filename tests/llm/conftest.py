"""Fixtures for the text operator tests."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> dict[str, list[dict]]:
    """Load each corpus table as a list of row dicts, keyed by table name."""
    table_names = ("documents", "labels", "benchmark", "pages")
    return {
        name: pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()
        for name in table_names
    }
