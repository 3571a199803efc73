"""Schemas and I/O for the fleet's input tables, each a file or folder at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattwake.sources import storage

FILES_PER_BATCH = 1000
SCHEMAS = {
    "sensor_log": (
        "vessel_id bigint, source_file string, line_no bigint, ts timestamp_ntz, soc double, "
        "voltage double, current_a double, gps_lat double, gps_lon double, gps_speed double"
    ),
    "log_files": (
        "file_id bigint, vessel_id bigint, file_path string, modified_at timestamp_ntz, content string"
    ),
    "value_changes": (
        "event_id bigint, vessel_id bigint, event_time timestamp_ntz, received_at timestamp_ntz, "
        "service string, path string, value double, text string"
    ),
    "bus_messages": (
        "message_id bigint, vessel_id bigint, event_time timestamp_ntz, sender string, "
        "signal_name string, path string, payload string"
    ),
    "service_events": (
        "service_event_id bigint, vessel_id bigint, event_time timestamp_ntz, service string, "
        "old_owner string, new_owner string, scan_items array<struct<path:string,value:double,text:string>>"
    ),
    "logger_runs": (
        "run_id bigint, vessel_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "clean_stop boolean, buffer_size int, min_interval_ms int, max_interval_ms int"
    ),
    "value_requests": (
        "request_id bigint, vessel_id bigint, asked_at timestamp_ntz, service string, path string, "
        "default_value double"
    ),
    "path_watches": "watch_id bigint, vessel_id bigint, started_at timestamp_ntz, service string, path string",
    "monitor_list": "service_class string, path string, code string, when_to_log string",
    "ignored_services": "prefix string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding schema inference from the file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files.

    A backlog is processed in micro-batches of `files_per_batch` files, so a failure replays only one batch.
    """
    path = f"{data_dir}/{name}.parquet"
    if storage.is_file(spark, path):
        # The streaming file source requires a folder or a glob, so match a single file with a glob.
        path = f"{data_dir}/{name}[.]parquet"
    # Process new files regardless of age; by default Spark skips files a week older than the latest one.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxFilesPerTrigger=files_per_batch
    )
    return reader.schema(SCHEMAS[name]).parquet(path)


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write `df` as Parquet to `<output_dir>/<name>`, overwriting any previous result, and read it back."""
    path = storage.result_folder(df.sparkSession, output_dir, name)
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )
