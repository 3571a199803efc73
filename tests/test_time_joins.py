"""Compare the temporal joins with brute-force reference implementations."""

import random

import pytest

from tests.builders import at, frame, collect_tuples
from wattwake.operators.time_joins import asof_join, max_active_value, interval_join


def random_points(seed: int, count: int) -> list[tuple]:
    """Generate (id, key, timestamp) rows seconds to decades apart, before and after 1970, with many ties."""
    rng = random.Random(seed)
    units = [1, 600, 10**6, 3 * 10**8]
    return [
        (n, rng.randrange(3), at(rng.randrange(-9, 9) * rng.choice(units)))
        for n in range(count)
    ]


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_row(either_spark, forward):
    left_rows = random_points(1, 200)
    right_rows = random_points(2, 40)
    joined_df = asof_join(
        frame(either_spark, left_rows, "id int, key int, asked timestamp_ntz"),
        frame(either_spark, right_rows, "fact_id int, key int, known timestamp_ntz"),
        ["key"],
        ("asked", "id"),
        ("known", "fact_id"),
        "fact",
        forward=forward,
    )

    def find_nearest(key: int, ts) -> int | None:
        candidates = [
            (n, t)
            for n, k, t in reversed(right_rows)
            if k == key and (t >= ts if forward else t <= ts)
        ]
        return min(candidates, key=lambda row: abs(row[1] - ts), default=(None,))[0]

    assert collect_tuples(joined_df.select("id", "fact.fact_id")) == [
        (n, find_nearest(key, t)) for n, key, t in left_rows
    ]


def test_interval_join_handles_short_long_empty_and_open_ended_intervals(spark):
    points = random_points(3, 200)
    ends = [None if n % 7 == 0 else ts for n, _, ts in random_points(5, 80)]
    intervals = [
        (*start, end) for start, end in zip(random_points(4, 80), ends, strict=True)
    ]
    joined_df = interval_join(
        frame(spark, points, "id int, key int, time timestamp_ntz"),
        frame(
            spark,
            intervals,
            "interval_id int, key int, opens timestamp_ntz, closes timestamp_ntz",
        ),
        ["key"],
        "time",
        ("opens", "closes"),
    )
    assert collect_tuples(joined_df, "id", "interval_id") == [
        (point_id, interval_id)
        for point_id, key, ts in points
        for interval_id, interval_key, start, end in intervals
        if key == interval_key and start <= ts and (end is None or ts < end)
    ]


def test_max_active_value_matches_python_reference(either_spark):
    rng, intervals = random.Random(6), []
    for value in range(400):
        start = rng.randrange(300)
        end = (
            None
            if rng.random() < 0.005
            else at(start + rng.choice([-1, 0, 1, 2, 3, 9, 70]))
        )
        intervals.append((rng.choice([1, 1, 1, 2]), at(start), end, value))
    non_empty = [row for row in intervals if row[2] is None or row[1] < row[2]]

    def max_value_at(key: int, ts) -> int | None:
        return max(
            (
                v
                for k, start, end, v in non_empty
                if k == key and start <= ts < (end or at(999))
            ),
            default=None,
        )

    boundaries = sorted(
        {(key, ts) for key, *endpoints, _ in non_empty for ts in endpoints if ts}
    )
    intervals_df = frame(
        either_spark,
        intervals,
        "key int, opens timestamp_ntz, closes timestamp_ntz, value int",
    )
    result_df = max_active_value(intervals_df, ["key"], ("opens", "closes"), "value")
    assert collect_tuples(result_df) == [
        (key, ts, max_value_at(key, ts)) for key, ts in boundaries
    ]
