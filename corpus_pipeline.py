"""Corpus pipeline from raw documents to token IDs: quality rules, near-dedup, decontamination, redaction, encoding.

Each stage takes the SparkSession, the previous stage's output and the corpus data directory. All stages except
the last preserve their input columns. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.llm import bpe, decontamination, pii, quality, simhash
from wattwake.llm.tables import read_benchmark, read_corpus_table
from wattwake.sources.storage import stage


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using thresholds calibrated on `labels`.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a single row, with the lowest ID, per near-duplicate group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. All rows are kept, and null texts remain null."""
    return pii.redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. All rows are kept; null texts produce no tokens."""
    return bpe.encode_texts(docs, bpe.read_ranks()).drop("text")


STAGES = [
    ("quality_rules", keep_quality),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_unleaked),
    ("pii_redaction", redact),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to shared storage as Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
