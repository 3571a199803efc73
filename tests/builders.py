"""Helpers for building small test DataFrames."""

from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattwake.sources.tables import SCHEMAS

START = datetime(2025, 1, 1, 10)
HEADER = "timestamp,soc,voltage,current,gps_lat,gps_lon,gps_speed"


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after `START`, or None if `seconds` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. `schema` is either a DDL string or the name of an input table."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_sensor_log(
    spark: SparkSession, readings: list[tuple], vessel: int = 1, file: str = "log.csv"
) -> DataFrame:
    """Build a sensor log from (seconds, voltage, current, latitude, longitude, speed in m/s) tuples."""
    rows = [
        (vessel, file, n, at(seconds), 90.0, *values)
        for n, (seconds, *values) in enumerate(readings, start=2)
    ]
    return frame(spark, rows, "sensor_log")


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by those columns."""
    selected_df = df.select(*(columns or df.columns))
    return [
        tuple(row)
        for row in selected_df.coalesce(1)
        .sortWithinPartitions(*selected_df.columns)
        .collect()
    ]
