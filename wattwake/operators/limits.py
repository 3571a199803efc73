"""Per-task size limits. All limits are Spark session settings, and none affects results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.sources.storage import estimate_source_bytes

SERIES_ROWS_SETTING = "spark.wattwake.shortSeriesRows"
GROUP_ROWS_SETTING = "spark.wattwake.maxGroupRows"
BROADCAST_BYTES_SETTING = "spark.wattwake.maxBroadcastBytes"


def short_series_rows(spark: SparkSession) -> int:
    """Return the row count up to which a series is not worth slicing, as a task needs only a second or two."""
    return int(spark.conf.get(SERIES_ROWS_SETTING, "500000"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum size of a group passed to NumPy whole; larger groups are processed in Spark."""
    return max(int(spark.conf.get(GROUP_ROWS_SETTING, "1000000")), 2)


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for small but compute-heavy inputs, which Spark would otherwise run in one task."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def is_broadcastable(stored_df: DataFrame) -> bool:
    """Return whether the files of a stored table are small enough to broadcast it."""
    return estimate_source_bytes(stored_df) <= int(
        stored_df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, "8000000")
    )


def broadcast_if_small(stored_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its files are small. Larger tables use a shuffle join."""
    return F.broadcast(stored_df) if is_broadcastable(stored_df) else stored_df
