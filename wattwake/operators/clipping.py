"""Iterative outlier removal (sigma clipping) for groups of any size."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from wattwake.functions.numbers import sample_stddev
from wattwake.operators.groups import apply_to_groups, compute_group_sizes
from wattwake.sources.storage import stage

_RESULT_TYPE = pa.struct(
    {
        "rounds": pa.int32(),
        "kept": pa.int64(),
        "removed": pa.int64(),
        "mean": pa.float64(),
        "std": pa.float64(),
    }
)


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, num_stddevs: float
) -> DataFrame:
    """Remove values more than `num_stddevs` standard deviations from their group's mean, iterating to convergence.

    Returns the keys, the number of `rounds` that removed values, the `kept` and `removed` row counts, and the
    `mean` and sample `std` of the remaining values. Groups that fit in one task are shuffled once and clipped
    locally. Larger groups stay distributed and need one aggregation per iteration.
    """
    if num_stddevs < 1:
        raise ValueError("clipping at less than one deviation could remove every value")
    keys = list(keys)
    values = df.select(*keys, F.col(value_col).alias("value"))
    sizes = compute_group_sizes(values, keys)
    if sizes.oversized is None:
        return _clip_in_tasks(values, keys, sizes.rows, num_stddevs)
    oversized_groups = stage(sizes.oversized)
    local_results = _clip_in_tasks(
        values.join(oversized_groups, keys, "left_anti"), keys, sizes.rows, num_stddevs
    )
    distributed_results = _clip_by_aggregation(
        stage(values.join(oversized_groups, keys)), keys, num_stddevs
    )
    return reduce(DataFrame.unionByName, distributed_results, local_results)


def _clip_in_tasks(
    values: DataFrame, keys: list[str], row_count: int, num_stddevs: float
) -> DataFrame:
    def clip_groups(groups: pa.Table, group_offsets: np.ndarray) -> pa.Table:
        results = [
            _clip_sorted(group, num_stddevs)
            for group in np.split(groups["value"].to_numpy(), group_offsets[1:])
        ]
        columns = dict(
            zip(
                _RESULT_TYPE.names,
                pa.array(results, _RESULT_TYPE).flatten(),
                strict=True,
            )
        )
        return pa.table(
            {name: groups[name].take(group_offsets) for name in keys} | columns
        )

    schema = StructType(
        values.select(*keys).schema.fields + from_arrow_type(_RESULT_TYPE).fields
    )
    return apply_to_groups(values, keys, "value", row_count, clip_groups, schema)


def _clip_sorted(
    values: np.ndarray, num_stddevs: float
) -> tuple[int, int, int, float, float]:
    remaining, rounds = values, 0
    while True:
        mean = remaining.mean()
        std = remaining.std(ddof=1) if remaining[0] < remaining[-1] else 0.0
        is_inlier = np.abs(remaining - mean) <= num_stddevs * std
        if std == 0 or is_inlier.all():
            return rounds, len(remaining), len(values) - len(remaining), mean, std
        remaining = remaining[is_inlier]
        rounds = rounds + 1


def _clip_by_aggregation(
    values: DataFrame, keys: list[str], num_stddevs: float
) -> Iterator[DataFrame]:
    """Yield the groups that converge in each iteration. An iteration needs only the previous one's statistics."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    mean = F.col("mean")
    max_deviation = num_stddevs * F.col("std")
    has_converged = (low == high) | (
        F.greatest(high - mean, mean - low) <= max_deviation
    )
    remaining = values
    for rounds in count():
        statistics = stage(
            remaining.groupBy(*keys, "size").agg(
                F.count("*").alias("kept"),
                F.avg(value).alias("mean"),
                sample_stddev(value).alias("std"),
                F.min(value).alias("low"),
                F.max(value).alias("high"),
            )
        )
        removed_count = (F.col("size") - F.col("kept")).alias("removed")
        yield statistics.where(has_converged).select(
            *keys, F.lit(rounds).alias("rounds"), "kept", removed_count, "mean", "std"
        )
        unconverged = statistics.where(~has_converged)
        if unconverged.isEmpty():
            return
        is_inlier = value.between(low, high) & (F.abs(value - mean) <= max_deviation)
        remaining = values.join(unconverged.drop("size"), keys).where(is_inlier)
