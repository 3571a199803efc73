"""Helpers for running reference SQL queries and comparing tables regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from wattwake.sources.tables import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match: floats to eight significant digits, all other values exactly."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    exact_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    order = [
        (name, "ascending")
        for name in [*exact_cols, *sorted(set(actual.column_names) - set(exact_cols))]
    ]
    for row, expected_row in zip(
        actual.sort_by(order).to_pylist(),
        expected.sort_by(order).to_pylist(),
        strict=False,
    ):
        mismatches = {
            name: expected_row[name]
            for name in row
            if not _values_match(row[name], expected_row[name])
        }
        assert not mismatches, f"expected {mismatches} in {row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected
