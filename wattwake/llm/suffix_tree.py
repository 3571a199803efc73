"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby 1996).

The root is a unigram model over the whole vocabulary. Each deeper node represents a context of the last few words.
It is retained only if its next-word distribution diverges significantly from that of its parent, the same context
without its oldest word. Each token is scored by the node for the longest retained suffix of the preceding words.

Training adds one level per pass over the corpus. Each level is a table that grows with the corpus, so counting,
divergence testing and smoothing are distributed. N-grams are stored as sequences of word codes; see `ngrams`.

A node's log probability is its parent's, plus a context term, plus a term for a candidate successor. A text's score
is therefore a sum over its n-grams. The most frequent words are broadcast to the tasks, and the rest are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.llm.columns import text_or_empty
from wattwake.llm.ngrams import (
    CODE_BYTES,
    encode_corpus,
    count_extensions,
    hash_rows,
    to_code_matrix,
    sum_gains,
    encode_blocks,
)
from wattwake.operators.limits import broadcast_if_small
from wattwake.operators.lookups import lookup_join
from wattwake.sources.storage import stage, stage_in_parts

ROOT_PSEUDO_COUNT = 0.5
_MIN_PROBABILITY_MASS = 1e-15
# Maximum number of 64-bit cells in a Bloom filter. A saturated filter shuffles more rows but does not affect results.
_SIEVE_CELLS = 1 << 21


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for fitting the suffix tree.

    Contexts have up to `max_depth` words. A candidate n-gram must occur at least `min_count` times, regardless of
    corpus size. A context with k candidate successors is retained if its count times its divergence from its parent
    exceeds `penalty` * k / 2 * ln(tokens); a penalty of 1 is the Bayesian information criterion. A node's
    distribution is smoothed with `smoothing` pseudo-counts that follow its parent's distribution.
    """

    max_depth: int = 3
    min_count: int = 3
    penalty: float = 1.0
    smoothing: float = 4.0


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model. `entries` holds all training words, the retained contexts and their candidate successors.

    Each entry is a `sequence` of `length` words with its `count` and the `gain` in log10 probability, relative to
    the root, that each occurrence adds to a text. Entries of length 1 also hold the `word` that their code maps to.
    A longer sequence that is both a context and a successor has one entry for each role.
    """

    entries: DataFrame
    train_tokens: int
    root_mass: float


def fit_suffix_tree(
    docs: DataFrame, shape: TreeParams = TreeParams(), *, text_col: str = "text"
) -> SuffixTree:
    """Fit a suffix tree on the full text of every document.

    Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with `END_TOKEN`. A null or empty
    text is a single `END_TOKEN`. Duplicate rows are all counted. Empty input yields an empty vocabulary.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    entries = stage_in_parts(docs.sparkSession, [partial(_grow_tree, texts, shape)])
    return SuffixTree(entries, *_root_totals(entries.where(F.col("length") == 1)))


def score_texts(
    docs: DataFrame,
    tree: SuffixTree,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    broadcast_entries: int = 1_000_000,
) -> DataFrame:
    """Return the id, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity` of each row.

    `score` is the text's log10 probability under the tree. `base_score` uses only the root, which assigns a token
    with count c the probability (c + 0.5) / (tokens + 0.5 * (distinct words + 1)). A token is known if c > 0.
    At most `broadcast_entries` vocabulary words are broadcast. The rest are joined, with the same result.

    A null or empty text is a single `END_TOKEN`, and long texts are never truncated. Rows with a null or duplicate
    id are scored individually. Other columns are ignored, and empty input yields empty output.
    """
    ngram_counts = (
        tree.entries.where(F.col("length") > 1).groupBy("length").count().collect()
    )
    bloom_filters = {
        n: _BloomFilter(tree.entries.where(F.col("length") == n), size, n).passes
        for n, size in sorted(ngram_counts)
    }
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    # Every token starts at the unknown-word score; `worth` is the log10 probability that a word's count adds to it.
    terms = {
        "worth": F.log10(F.col("count") / ROOT_PSEUDO_COUNT + 1),
        "word_gain": F.col("gain"),
    }

    def sum_score_terms() -> DataFrame:
        words = tree.entries.where(F.col("length") == 1).withColumns(terms)
        blocks = encode_blocks(texts, words, broadcast_entries, list(terms))
        return sum_gains(blocks, tree.entries, bloom_filters, list(terms))

    base_score = F.col("n_tokens") * math.log10(
        ROOT_PSEUDO_COUNT / tree.root_mass
    ) + F.col("worth")
    score = base_score + F.col("word_gain") + F.col("gain")
    return stage_in_parts(docs.sparkSession, [sum_score_terms]).select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


class _BloomFilter:
    """A size-bounded Bloom filter over a table's `size` n-grams of `length` words. False positives are possible."""

    def __init__(self, table: DataFrame, size: int, length: int) -> None:
        num_cells = min(size // 4 + 1, _SIEVE_CELLS)
        # Above this load, the false positive rate exceeds 1/7.
        self.is_crowded = size > 16 * num_cells

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    list(
                        _bloom_positions(
                            to_code_matrix(batch["sequence"], length), num_cells
                        )
                    ),
                    names=["cell", "bits"],
                )

        positions = table.select("sequence").mapInArrow(
            hash_batches, "cell long, bits long"
        )
        cell_masks = (
            positions.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        self._cells = np.zeros(num_cells, np.int64)
        self._cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the encoded n-grams that may be in the table."""
        cell, bits = _bloom_positions(keys, len(self._cells))
        return self._cells[cell] & bits == bits


def _bloom_positions(keys: np.ndarray, num_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each row of codes to a Bloom filter cell index and a mask of three bit positions in that cell."""
    hashes = hash_rows(keys)
    bits = reduce(
        np.bitwise_or,
        (np.uint64(1) << (hashes >> shift & 63) for shift in (14, 20, 26)),
    )
    return ((hashes >> 32) * num_cells >> 32).view(np.int64), bits.view(np.int64)


def _first_words(count: int | Column) -> Column:
    return F.substring("sequence", 1, count * CODE_BYTES)


def _last_words(count: int) -> Column:
    """Return the last `count` words of `sequence`, or the whole sequence if it is shorter."""
    num_bytes = count * CODE_BYTES
    return F.substring(
        "sequence",
        F.greatest(F.length("sequence") - num_bytes, F.lit(0)) + 1,
        num_bytes,
    )


def _root_totals(vocabulary: DataFrame) -> tuple[int, float]:
    """Return the number of training tokens, without and with the root's pseudo-counts."""
    tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    return tokens, tokens + ROOT_PSEUDO_COUNT * (vocab_size + 1)


def _grow_tree(texts: DataFrame, shape: TreeParams) -> DataFrame:
    """Build the tree level by level from the root and return its entries."""
    vocabulary, blocks = encode_corpus(texts)
    tokens, root_mass = _root_totals(vocabulary)
    probability = (F.col("count") + ROOT_PSEUDO_COUNT) / root_mass
    level = stage(
        vocabulary.where(F.col("count") >= shape.min_count)
        .drop("word")
        .withColumn("chance", probability)
    )

    def build_next_level(ngrams: DataFrame, size: int, depth: int) -> DataFrame:
        # An n-gram can be a candidate only if both its prefix and its suffix are candidates.
        bloom_filter = _BloomFilter(ngrams, size, depth)
        # A saturated filter prunes little, so count longer n-grams in batches that use no more disk than bigrams.
        extensions = count_extensions(
            blocks,
            bloom_filter.passes,
            depth,
            shape.min_count,
            1 + bloom_filter.is_crowded * (depth // 2),
        )
        level_contexts, level_successors = _test_and_smooth(
            ngrams, extensions, depth, tokens, shape
        )
        return level_contexts.unionByName(level_successors, allowMissingColumns=True)

    contexts, successors = [], []
    while len(contexts) < shape.max_depth and (size := level.count()):
        depth = len(contexts) + 1
        level_entries = stage_in_parts(
            texts.sparkSession, [partial(build_next_level, level, size, depth)]
        )
        level = level_entries.where(F.col("length") > depth)
        contexts.append(level_entries.where(F.col("length") == depth))
        successors.append(level)

    words = vocabulary.withColumn("length", F.lit(1))
    if not contexts:
        return words.withColumn("gain", F.lit(0.0))
    word_gains, ngram_terms = _retained_terms(contexts, successors)
    words = words.join(broadcast_if_small(word_gains), "sequence", "left").fillna(
        {"gain": 0.0}
    )
    return words.unionByName(ngram_terms, allowMissingColumns=True)


def _test_and_smooth(
    ngrams: DataFrame, extensions: DataFrame, depth: int, tokens: int, shape: TreeParams
) -> tuple[DataFrame, DataFrame]:
    """Test the contexts at one depth for divergence and smooth their successors' probabilities.

    Returns the contexts and the successors, both with the context's `diverges` flag. Successors also carry their
    smoothed probability in `chance`.

    Each candidate successor is a separate outcome. All other words are pooled into one more outcome, within which
    they keep the parent's proportions, so each distribution sums to 1. A context's `gain` is the log10 backoff
    weight for those other words, and a successor's `gain` is its additional log10 probability on top of that.
    """
    count = F.col("count")
    parent_prob = F.col("inherited")
    context_count = F.col("context_count")
    parents = ngrams.select(
        F.col("sequence").alias("suffix"), F.col("chance").alias("inherited")
    )
    with_suffix = extensions.withColumn("suffix", _last_words(depth))
    candidates = stage(
        lookup_join(with_suffix, parents, ["suffix"], "inner").drop("suffix")
    )
    candidates = candidates.withColumn("context", _first_words(depth))
    context_stats = candidates.groupBy("context").agg(
        F.count("*").alias("successors"),
        F.sum(count).alias("listed_count"),
        F.sum(parent_prob).alias("listed_inherited"),
        F.sum(count * F.log(count / parent_prob)).alias("evidence"),
    )

    other_count = context_count - F.col("listed_count")
    other_parent_prob = F.greatest(
        1 - F.col("listed_inherited"), F.lit(_MIN_PROBABILITY_MASS)
    )
    divergence = F.col("evidence") - F.col("listed_count") * F.log(context_count)
    divergence += other_count * F.log(
        F.greatest(other_count, F.lit(1)) / context_count / other_parent_prob
    )
    smoothed_total = context_count + shape.smoothing
    backoff = (
        F.greatest(
            other_count / other_parent_prob + shape.smoothing,
            F.lit(_MIN_PROBABILITY_MASS),
        )
        / smoothed_total
    )
    nodes = stage(
        context_stats.join(
            ngrams.select(
                F.col("sequence").alias("context"), count.alias("context_count")
            ),
            "context",
        ).select(
            "context",
            "context_count",
            backoff.alias("backoff"),
            (
                divergence > shape.penalty * F.col("successors") / 2 * math.log(tokens)
            ).alias("diverges"),
        )
    )

    probability = (count + shape.smoothing * parent_prob) / smoothed_total
    successors = lookup_join(candidates, nodes, ["context"], "inner").select(
        "sequence",
        F.lit(depth + 1).alias("length"),
        "count",
        F.log10(probability / parent_prob / F.col("backoff")).alias("gain"),
        probability.alias("chance"),
        "diverges",
    )
    contexts = nodes.select(
        F.col("context").alias("sequence"),
        F.lit(depth).alias("length"),
        context_count.alias("count"),
        F.log10("backoff").alias("gain"),
        "diverges",
    )
    return contexts, successors


def _retained_terms(
    contexts: list[DataFrame], successors: list[DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Prune the tree to the divergent contexts, their ancestors and the successors of both.

    Returns the single-word gains and the entries for longer n-grams.
    """
    length, max_depth = F.col("length"), len(contexts)
    all_contexts = reduce(DataFrame.unionByName, contexts)
    all_successors = reduce(DataFrame.unionByName, successors)
    suffixes = F.slice(
        F.array(*[_last_words(count) for count in range(1, max_depth + 1)]),
        1,
        length - 1,
    )
    ancestors = stage(
        all_contexts.where("diverges")
        .select(F.explode(suffixes).alias("context"))
        .distinct()
    )

    def prune(terms: DataFrame) -> DataFrame:
        possible_ancestors = terms.where(
            ~F.col("diverges") & (F.length("context") < max_depth * CODE_BYTES)
        )
        retained = terms.where("diverges").unionByName(
            lookup_join(possible_ancestors, ancestors, ["context"], "left_semi")
        )
        return retained.select("sequence", "length", "count", "gain")

    context_terms = all_contexts.withColumn("context", F.col("sequence"))
    successor_terms = all_successors.withColumn("context", _first_words(length - 1))
    word_gains = stage(
        prune(context_terms.where(length == 1)).select("sequence", "gain")
    )
    return word_gains, prune(
        context_terms.where(length > 1).unionByName(successor_terms)
    )
