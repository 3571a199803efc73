"""Queries that run the text operators on a directory of corpus tables, with production settings and compact output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwake.llm import (
    bpe,
    decontamination,
    html_extraction,
    language_id,
    pii,
    quality,
    simhash,
    suffix_tree,
    urls,
)
from wattwake.llm.tables import read_benchmark, read_corpus_table

NUM_FOLDS = 5
# Crawl rules as (action, host, path).
URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with fold 0 held out."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    model = language_id.fit_language_model(docs.where(~_in_fold(0)))
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", _in_fold(0).alias("held_out"), "lang_pred", "score", "family"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the validated formats in `SEED_PATTERNS`."""
    detections = pii.find_personal_data(read_corpus_table(spark, sf_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
        )

    return detections.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.SEED_PATTERNS
        ],
        F.sha2(format_spans(filter_spans(*pii.SEED_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained with fold 1 held out."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    tree = suffix_tree.fit_suffix_tree(docs.where(~_in_fold(1)))
    return suffix_tree.score_texts(docs, tree).select(
        "doc_id",
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, and a count and digest of matched items."""
    matches = decontamination.find_contamination(
        read_corpus_table(spark, sf_dir, "documents"), read_benchmark(spark, sf_dir)
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the cutoffs calibrated for its language."""
    docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.evaluate_quality(docs, labels).select(
        "doc_id", *metrics, "base_failed", "kept", "severity", "level"
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = bpe.encode_texts(
        read_corpus_table(spark, sf_dir, "documents"),
        bpe.read_ranks(),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents")
    )
    return groups.withColumn("fingerprint", simhash.hex_digits(F.col("fingerprint")))


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return html_extraction.extract_main_text(read_corpus_table(spark, sf_dir, "pages"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return whether the crawl rules allow or block each web page's URL."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    evaluated = urls.apply_url_rules(pages, urls.create_rule_table(spark, URL_RULES))
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def _in_fold(fold: int) -> Column:
    """Check fold membership using the CRC32 of the document id. Documents with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)
