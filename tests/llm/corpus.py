"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Ünïcode İstanbul ǅ 𝒳 😀\xa0x y\x1cz",
    "nul\x00byte",
    "a\r\nb\n\n",
]


def prose(rng: random.Random, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate `n_words` random words of two to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with at most two partitions, stored in the JVM so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    data = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(data, struct).coalesce(2)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns that collide with an operator's output or temporary columns, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit("clash") for name in (*column_names, "odd.name")}
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python, pandas or Arrow operators."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Pandas", "InArrow"))
