"""Readers for the corpus tables, each stored as a file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from wattwake.sources.storage import is_file, estimate_source_bytes

_REPARTITION_BYTES_RANGE = range(4 << 20, 128 << 20)
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema.

    Processing text costs far more than reading it, so a single small documents file is repartitioned across all cores.
    """
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    needs_repartition = (
        name == "documents"
        and is_file(spark, path)
        and estimate_source_bytes(df) in _REPARTITION_BYTES_RANGE
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism, "doc_id")
        if needs_repartition
        else df
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items (`item_id`, `text`). The schema is inferred because ids may be numbers or strings."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")
