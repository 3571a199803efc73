"""Check that every query with a SQL definition returns exactly the same rows as that definition.

Query planning dominates the run time, so several queries run concurrently.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.comparison import assert_same_rows, run_sql
from wattwake.catalog import named_queries
from wattwake.sql_definitions import has_sql, load_sql_definition

QUERIES = {name: query for name, query in named_queries().items() if has_sql(name)}


@pytest.fixture(scope="module")
def settings(
    spark, strained_spark, fleet_dir, odd_fleet_dir
) -> dict[str, tuple[SparkSession, str]]:
    return {
        "fleet": (spark, fleet_dir),
        "odd_fleet_in_slices": (strained_spark, odd_fleet_dir),
    }


@pytest.fixture(scope="module")
def results(request, settings) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the query for each selected test in this module and yield the futures."""

    def run_query(name: str, setting: str):
        return QUERIES[name](*settings[setting]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["setting"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("setting", ["fleet", "odd_fleet_in_slices"])
def test_query_matches_sql_definition(results, settings, name, setting):
    expected = run_sql(load_sql_definition(name), settings[setting][1])
    assert expected.num_rows > 0
    assert_same_rows(results[name, setting].result(), expected)
