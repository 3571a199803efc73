"""Apply NumPy functions to many small groups, and detect groups that are too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattwake.functions.numbers import total
from wattwake.operators.limits import max_group_rows

_BATCH_ROWS = 20_000


@dataclass(frozen=True)
class GroupSizes:
    """The total row count, and the keys and `size` of any groups that exceed the per-task row limit."""

    rows: int
    oversized: DataFrame | None


def compute_group_sizes(df: DataFrame, keys: Sequence[str]) -> GroupSizes:
    """Count the rows per group and find the groups that exceed the session's `max_group_rows`."""
    sizes = df.groupBy(*keys).agg(F.count("*").alias("size"))
    is_oversized = F.col("size") > max_group_rows(df.sparkSession)
    total_rows, has_oversized = sizes.agg(
        total("size"), F.bool_or(is_oversized)
    ).first()
    return GroupSizes(total_rows, sizes.where(is_oversized) if has_oversized else None)


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    row_count: int,
    func: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply `func` to batches of complete groups, each sorted by `order_col`, passing each group's start offset.

    Each Python call costs milliseconds, more than most groups take to process, so groups are hashed into batches.
    `row_count` only determines the number of batches.
    """
    result_schema = to_arrow_schema(schema)

    def process_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([(name, "ascending") for name in (*keys, order_col)])
        key_values = [batch[name].to_numpy() for name in keys]
        key_changed = np.any(
            [values[1:] != values[:-1] for values in key_values], axis=0
        )
        return func(batch, np.flatnonzero(np.concatenate([[True], key_changed]))).cast(
            result_schema
        )

    num_batches = row_count // _BATCH_ROWS + 1
    return df.groupBy(F.pmod(F.xxhash64(*keys), F.lit(num_batches))).applyInArrow(
        process_batch, schema
    )
