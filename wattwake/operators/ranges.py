"""Expansion of arbitrarily long ranges into one row per step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.operators.limits import task_count

_STEPS_PER_BLOCK = 10_000


def explode_range(
    df: DataFrame, name: str, first: Column, last: Column, step: Column, keys: list[str]
) -> DataFrame:
    """Explode each row into one row per step, with column `name` running from `first` to `last` inclusive.

    A bad timestamp can make one range span years. Ranges are therefore split into blocks, which are
    repartitioned by `keys` and block index before they are exploded.
    """
    stride = step * _STEPS_PER_BLOCK
    block = F.col("_block")
    blocks = df.withColumn("_block", F.explode(F.sequence(first, last, stride)))
    repartitioned = blocks.repartition(
        task_count(df.sparkSession), *keys, F.floor(block / stride)
    )
    return repartitioned.withColumn(
        name, F.explode(F.sequence(block, F.least(block + stride - 1, last), step))
    ).drop("_block")
