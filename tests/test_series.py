"""Compare `Series` with plain Python reference implementations, with and without slicing."""

import random
from collections import Counter
from itertools import groupby, pairwise

from pyspark.sql import functions as F

from tests.builders import frame, collect_tuples
from wattwake.operators.limits import SERIES_ROWS_SETTING
from wattwake.operators.series import Series

SCHEMA = "key int, time int, id int, value double"


def make_skewed_rows() -> list[tuple]:
    """Generate rows skewed towards one hot key, with mostly tied or null times."""
    rng = random.Random(3)
    return [
        (
            rng.choice([1] * 8 + [2, 3]),
            rng.choice([None, 5, 5, rng.randrange(100)]),
            row_id,
            rng.random() if rng.random() < 0.02 else None,
        )
        for row_id in range(1500)
    ]


def test_window_operations_match_python_reference(either_spark):
    rows, expected = make_skewed_rows(), []
    ordered = sorted(
        rows, key=lambda row: (row[0], -1 if row[1] is None else row[1], row[2])
    )
    for _, group in groupby(ordered, key=lambda row: row[0]):
        group_rows, seen = list(group), []
        for row_number, (_, _, row_id, value) in enumerate(group_rows, start=1):
            preceding = (seen[-1] if seen else None, max(seen, default=None))
            seen += [] if value is None else [value]
            next_id = (
                group_rows[row_number][2] if row_number < len(group_rows) else None
            )
            expected.append(
                (
                    row_id,
                    *preceding,
                    seen[-1] if seen else None,
                    next_id,
                    row_number,
                    len(seen),
                )
            )

    value = F.col("value")
    series = (
        Series.of(frame(either_spark, rows, SCHEMA), ["key"], ["time", "id"])
        .previous(previous=value)
        .greatest_before(greatest=value)
        .latest(latest=value)
        .following(next_id=F.col("id"))
        .numbered("place")
        .numbered("stretch", starts=value.isNotNull())
    )
    columns = ("id", "previous", "greatest", "latest", "next_id", "place", "stretch")
    assert collect_tuples(series.rows(), *columns) == sorted(expected)


def test_hot_key_with_tied_times_has_balanced_slices_and_monotonic_totals(
    strained_spark,
):
    series = Series.of(
        frame(strained_spark, make_skewed_rows(), SCHEMA), ["key"], ["time", "id"]
    )
    rows = (
        series.running_total(total=F.col("value"))
        .with_ordinal("ordinal")
        .frame.where("key = 1")
        .collect()
    )
    assert max(Counter(row["_slice"] for row in rows).values()) < len(rows) / 10
    assert all(
        a.total <= b.total
        for a, b in pairwise(sorted(rows, key=lambda row: row.ordinal))
    )


def test_slicing_scales_to_large_partition_counts(spark):
    session = spark.newSession()
    session.conf.set(SERIES_ROWS_SETTING, "1")
    session.conf.set("spark.sql.shuffle.partitions", "3000")
    df = session.range(45_000, numPartitions=2).withColumn(
        "key", F.least("id", F.lit(1))
    )
    series = (
        Series.of(df, ["key"], ["id"])
        .previous(before=F.col("id"))
        .numbered("place")
        .where(F.col("id") > 1)
    )
    is_correct = (F.col("before") == F.col("id") - 1) & (F.col("place") == F.col("id"))
    assert tuple(
        series.frame.agg(F.count_if(is_correct), F.max("_slice") > 2**15).first()
    ) == (44_998, True)


def test_then_by_breaks_ties(either_spark):
    rows = make_skewed_rows()
    ordered = sorted(
        (row for row in rows if row[0] == 1),
        key=lambda row: (-1 if row[1] is None else row[1], row[2]),
    )
    series = (
        Series.of(frame(either_spark, rows[::-1], SCHEMA), ["key"], ["time"])
        .then_by("id")
        .numbered("place")
    )
    assert collect_tuples(series.rows().where("key = 1"), "place", "id") == [
        (n, row[2]) for n, row in enumerate(ordered, 1)
    ]


def test_merge_copies_deduplicates_and_counts_rows(either_spark):
    df = frame(either_spark, [(1, 1, 1, 2.0)] * 500 + [(1, 2, 2, 3.0)], SCHEMA)
    series = Series.of(df, ["key"], ["time", "id"], merge_copies=True).previous(
        before=F.col("value")
    )
    assert collect_tuples(series.rows(), "id", "copies", "before") == [
        (1, 500, None),
        (2, 1, 2.0),
    ]
