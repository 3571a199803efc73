"""Extract article text from web pages using per-host wrapper induction.

Pages are parsed map-side, so only their compressed trees are shuffled. Each host's pages are hash-partitioned
into cohorts of bounded size. Every page contributes to its cohort's wrapper, with no sampling, and no task holds
more than one cohort at a time.
"""

import marshal
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.llm import arrays
from wattwake.llm.columns import text_or_empty
from wattwake.llm.page_trees import Node, parse_page
from wattwake.llm.urls import url_host
from wattwake.llm.wrappers import extract_articles
from wattwake.operators.lookups import lookup_join
from wattwake.sources.storage import stage

_SERIALISED_TREE_TYPE = pa.struct([("tree", pa.binary())])
# Cohorts with unusually many or large pages are split once their compressed trees reach this many bytes.
_COHORT_BYTES = 8 << 20


def extract_main_text(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    cohort_pages: int = 64,
) -> DataFrame:
    """Return each page's id, URL, article `text` and `n_chars` (the text length in code points).

    The text consists of the article's blocks in document order, joined by newlines, with character references
    decoded and whitespace collapsed within each block. It excludes scripts, styles, markup, boilerplate shared by
    the host's pages, and elements marked as menu, header, footer, sidebar, notice, advert, form or comment.

    Null or empty HTML yields empty text, and pages are parsed in full regardless of length or depth. A page with no
    host, or the only page on its host, is extracted from its own structure alone. Duplicate rows each get a result,
    and duplicate pages never cause an article to be treated as boilerplate. If candidates within a page have equal
    weight, the first is chosen. Other columns are ignored, and empty input produces empty output.
    """
    pages_with_host = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        url_host(F.col(url_col)).alias("host"),
        text_or_empty(html_col).alias("html"),
    )
    cohort_counts = pages_with_host.groupBy("host").agg(
        F.ceil(F.count("*") / cohort_pages).alias("cohorts")
    )
    cohort_id = F.pmod(F.xxhash64("id", "url"), F.coalesce("cohorts", F.lit(1)))
    tree = arrays.map_text_chunks(
        F.col("html"), _parse_and_serialise_pages, _SERIALISED_TREE_TYPE
    )["tree"]
    parsed_pages = pages_with_host.select("id", "url", "host", tree.alias("tree"))
    trees = (
        lookup_join(
            parsed_pages,
            stage(cohort_counts.where(F.col("cohorts") > 1)),
            ["host"],
            sized_by=pages_with_host,
        )
        .select("id", "url", "host", cohort_id.alias("cohort"), "tree")
        .repartition("host", "cohort")
        .sortWithinPartitions("host", "cohort", "id", "url", F.xxhash64("tree"))
    )
    articles = trees.mapInArrow(
        _extract_article_batches,
        trees.select("id", "url", F.col("host").alias("text")).schema,
    )
    return articles.select(
        F.col("id").alias(id_col),
        F.col("url").alias(url_col),
        "text",
        F.length("text").cast("long").alias("n_chars"),
    )


def _parse_and_serialise_pages(pages: pa.Array) -> dict:
    def to_tuple(node: Node) -> tuple:
        return (*node[:4], [to_tuple(child) for child in node.children], *node[5:])

    compressor = zstandard.ZstdCompressor(level=1)
    return {
        "tree": [
            compressor.compress(marshal.dumps(to_tuple(parse_page(html))))
            for html in pages.to_pylist()
        ]
    }


def _deserialise_tree(
    compressed: bytes, decompressor: zstandard.ZstdDecompressor
) -> Node:
    def to_node(fields: tuple) -> Node:
        return Node(*fields[:4], [to_node(child) for child in fields[4]], *fields[5:])

    return to_node(marshal.loads(decompressor.decompress(compressed)))


def _iter_cohorts(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Group sorted rows into cohorts that share a wrapper. Pages with no host are unrelated, so are yielded singly."""
    for (host, _), group in groupby(rows, lambda row: (row["host"], row["cohort"])):
        cohort, cohort_bytes = [], 0
        for row in group:
            cohort.append(row)
            cohort_bytes += len(row["tree"])
            if cohort_bytes >= _COHORT_BYTES or not host:
                yield cohort
                cohort, cohort_bytes = [], 0
        if cohort:
            yield cohort


def _extract_article_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    schema = pa.schema(
        [
            first_batch.field("id"),
            first_batch.field("url"),
            first_batch.field("host").with_name("text"),
        ]
    )
    rows = (
        row
        for source in ([first_batch], batches)
        for batch in source
        for row in batch.to_pylist()
    )
    decompressor = zstandard.ZstdDecompressor()
    for cohort in _iter_cohorts(rows):
        texts = extract_articles(
            [_deserialise_tree(row["tree"], decompressor) for row in cohort]
        )
        results = [
            row | {"text": text} for row, text in zip(cohort, texts, strict=True)
        ]
        yield pa.RecordBatch.from_pylist(results, schema)
