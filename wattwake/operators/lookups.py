"""Joins of a large table to a lookup table that tolerate arbitrary skew in the join keys."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.functions.numbers import total
from wattwake.operators.limits import is_broadcastable, short_series_rows, task_count
from wattwake.sources.storage import reliable_checkpoint

# Keys are counted by hash bucket, so this caps the number of rows broadcast to identify hot keys.
_NUM_BUCKETS = 1 << 16
# These join types never return unmatched lookup rows, so replicating lookup rows cannot change the result.
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Join to a stored lookup table, using a broadcast join if its files are small and `salted_join` otherwise."""
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, sized_by)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return the result of `df.join(lookup_df, keys, how)`, salting hot keys to spread them across tasks.

    Rows are counted eagerly by hash bucket. A bucket with n times the target rows per task gets n salts, and
    only its lookup rows are replicated to each. If `df` is expensive to compute, pass a cheap table with the
    same keys as `sized_by` to be counted instead. The join keys must have the same types in all these tables.

    A row's salt is derived from its source partition ID, so a retried task assigns the same salt.
    """
    sizing_df = df if sized_by is None else sized_by
    if how not in _JOIN_TYPES:
        raise ValueError(f"a salted join is one of {', '.join(_JOIN_TYPES)}")
    if (
        not df.select(*keys).dtypes
        == lookup_df.select(*keys).dtypes
        == sizing_df.select(*keys).dtypes
    ):
        raise TypeError(
            f"the keys {list(keys)} differ in type between the tables, so they would hash differently"
        )

    bucket_col, salt_col = (f"{name}_{uuid.uuid4().hex}" for name in ("bucket", "salt"))
    bucket_id = F.pmod(F.xxhash64(*keys), F.lit(_NUM_BUCKETS))
    counts = reliable_checkpoint(sizing_df.groupBy(bucket_id.alias(bucket_col)).count())
    total_rows, max_bucket_rows = counts.agg(total("count"), F.max("count")).first()
    task_rows = max(
        total_rows // task_count(df.sparkSession), short_series_rows(df.sparkSession)
    )
    if not total_rows or max_bucket_rows <= task_rows:
        return df.join(lookup_df, list(keys), how)

    hot_buckets = counts.where(F.col("count") > task_rows).select(
        bucket_col, F.ceil(F.col("count") / task_rows).alias(salt_col)
    )
    num_salts = F.coalesce(salt_col, F.lit(1))

    def add_salt_count(side: DataFrame) -> DataFrame:
        return (
            side.withColumn(bucket_col, bucket_id)
            .join(F.broadcast(hot_buckets), bucket_col, "left")
            .drop(bucket_col)
        )

    salted = add_salt_count(df).withColumn(salt_col, F.spark_partition_id() % num_salts)
    replicated = add_salt_count(lookup_df).withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)
