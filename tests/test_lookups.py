"""Tests for lookup joins: equivalence with a plain Spark join and handling of skewed keys."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.operators.limits import BROADCAST_BYTES_SETTING, SERIES_ROWS_SETTING
from wattwake.operators.lookups import lookup_join, salted_join
from wattwake.sources.storage import stage

ROWS, HOT_KEY = 4800, 6


def skewed_rows(spark: SparkSession) -> DataFrame:
    """Build a DataFrame where half of the rows share one join key and a quarter have a null key."""
    key = F.when(F.col("id") % 4 < 2, HOT_KEY).when(F.col("id") % 4 == 2, F.col("id"))
    return spark.range(ROWS, numPartitions=16).select(
        "id", key.alias("key"), F.lit("own").alias("count")
    )


def lookup_rows(spark: SparkSession) -> DataFrame:
    """Build a staged lookup table with two rows for every third key."""
    return stage(
        spark.range(0, ROWS, 3, 1).select(
            F.col("id").alias("key"), F.explode(F.lit([1, 2])).alias("fact")
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_spark, how):
    skewed_df = skewed_rows(either_spark)
    lookup_df = lookup_rows(either_spark)
    actual_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert actual_df.columns == expected_df.columns
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_hot_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    settings = {
        SERIES_ROWS_SETTING: "1",
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    joined_df = lookup_join(skewed_rows(session), lookup_rows(session), ["key"])
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 5


def test_salted_join_handles_empty_input_and_rejects_full_join_and_key_type_mismatch(
    spark,
):
    skewed_df = skewed_rows(spark)
    lookup_df = lookup_rows(spark)
    assert salted_join(skewed_df.limit(0), lookup_df, ["key"]).collect() == []
    with pytest.raises(ValueError):
        salted_join(skewed_df, lookup_df, ["key"], "full")
    with pytest.raises(TypeError):
        salted_join(
            skewed_df.withColumn("key", F.col("key").cast("int")), lookup_df, ["key"]
        )
