"""Test the suffix tree against a recursive Python reference, and check that its probabilities sum to one."""

import math
import random
import zlib
from collections import Counter

import pytest

from tests.executions import executed, metric_totals
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    table,
    with_conflicting_columns,
)
from wattwake.llm import ngrams, queries, suffix_tree
from wattwake.llm.suffix_tree import TreeParams, fit_suffix_tree, score_texts

SHAPE = TreeParams()


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return (*(text or "").encode().lower().split(), b"")


class ReferenceSuffixTree:
    """Pure-Python reference implementation of the model, with n-grams stored as tuples of words."""

    def __init__(self, texts: list[str | None], depth: int):
        self.depth, self.counts = depth, Counter()
        for text in texts:
            tokens = (b"", *tokenize(text))
            self.counts.update(
                tokens[start:end]
                for end in range(2, len(tokens) + 1)
                for start in range(max(end - depth - 1, 0), end)
            )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.tokens = sum(unigram_counts)
        self.mass = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        self.successors: dict[tuple, dict] = {}
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= SHAPE.min_count:
                self.successors.setdefault(ngram[:-1], {})[ngram[-1]] = count
        diverging = filter(self.diverges, self.successors)
        self.retained = {
            context[start:] for context in diverging for start in range(len(context))
        } | {()}

    def chance(self, context: tuple, word: bytes) -> float:
        if not context:
            return (self.counts[word,] + 0.5) / self.mass
        backoff_prob = self.chance(context[1:], word)
        successor_counts = self.successors[context]
        residual_count, residual_prob = self.others(context)
        count = successor_counts.get(
            word, residual_count * backoff_prob / residual_prob
        )
        return (count + SHAPE.smoothing * backoff_prob) / (
            self.counts[context] + SHAPE.smoothing
        )

    def others(self, context: tuple) -> tuple[int, float]:
        successor_counts = self.successors[context]
        return self.counts[context] - sum(successor_counts.values()), 1 - sum(
            self.chance(context[1:], word) for word in successor_counts
        )

    def diverges(self, context: tuple) -> bool:
        bins = [
            (count, self.chance(context[1:], word))
            for word, count in self.successors[context].items()
        ]
        log_likelihood_ratio = sum(
            n * math.log(n / self.counts[context] / p)
            for n, p in [*bins, self.others(context)]
            if n
        )
        return log_likelihood_ratio > len(bins) / 2 * math.log(self.tokens)

    def scores(self, text: str | None) -> tuple[int, int, float, float]:
        tokens, score = (b"", *tokenize(text)), 0.0
        for end in range(1, len(tokens)):
            suffixes = (
                tokens[start:end] for start in range(max(end - self.depth, 0), end + 1)
            )
            score += math.log10(
                self.chance(
                    next(suffix for suffix in suffixes if suffix in self.retained),
                    tokens[end],
                )
            )
        base_score = sum(math.log10(self.chance((), word)) for word in tokens[1:])
        return (
            len(tokens) - 1,
            sum(self.counts[word,] > 0 for word in tokens[1:]),
            base_score,
            score,
        )


def random_phrases(rng: random.Random, count: int) -> str:
    """Generate text in which some words depend on the previous one to three words and others are independent."""
    phrases = ["red wine", "a b c", "x b d", "p q r s", "o q r t", "e", "f", "G"]
    return " ".join(
        rng.choice([*phrases, f"rare{rng.randrange(400)}"]) for _ in range(count)
    )


@pytest.fixture(scope="module")
def training() -> list[str | None]:
    rng = random.Random(12)
    return [
        random_phrases(rng, rng.randint(1, 40)) for _ in range(200)
    ] + EDGE_CASE_TEXTS * 3


@pytest.fixture(scope="module")
def tree(spark, training):
    return fit_suffix_tree(documents(spark, training))


def test_scores_match_reference(spark, training, tree):
    rng = random.Random(13)
    reference = ReferenceSuffixTree(training, SHAPE.max_depth)
    assert {(b"p", b"q", b"r"), (b"a", b"b"), (b"red",)} <= reference.retained and (
        b"e",
        b"red",
    ) not in reference.retained
    texts = (
        [random_phrases(rng, 20) for _ in range(30)]
        + EDGE_CASE_TEXTS
        + ["red red b a unseen c"]
    )
    docs_df = with_conflicting_columns(
        documents(spark, texts), "score", "word", "count", "own", "_metadata"
    )
    rows = score_texts(docs_df.union(docs_df), tree).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row[1:5] == pytest.approx(reference.scores(texts[row.doc_id]))


def test_learns_phrase_seen_three_times_among_millions_of_tokens(spark):
    phrase = "seldom seen but telling"
    train_texts = ["a " * 31_000] * 100 + [phrase] * 3
    row = score_texts(
        documents(spark, [phrase]), fit_suffix_tree(documents(spark, train_texts))
    ).first()
    assert row[1:5] == pytest.approx(
        ReferenceSuffixTree(train_texts, SHAPE.max_depth).scores(phrase)
    )
    assert row.score > row.base_score + 10


def test_join_fallback_and_prefilter_collisions_do_not_change_scores(
    strained_spark, training, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_SIEVE_CELLS", 1)
    rng = random.Random(15)
    reference = ReferenceSuffixTree(training, SHAPE.max_depth)
    texts = (
        [random_phrases(rng, 20) for _ in range(30)]
        + EDGE_CASE_TEXTS
        + ["p q r s unseen " * 500]
    )
    tree = fit_suffix_tree(documents(strained_spark, training))
    for broadcast_limit in (0, 40):
        rows = collect_by_id(
            score_texts(
                documents(strained_spark, texts),
                tree,
                broadcast_entries=broadcast_limit,
            )
        )
        assert [rows[n][1:5] for n in range(len(texts))] == [
            pytest.approx(reference.scores(text)) for text in texts
        ]


def test_rare_bigrams_across_many_blocks_shuffle_far_fewer_rows_than_tokens(
    spark, training, monkeypatch
):
    monkeypatch.setattr(ngrams, "_BLOCK_BYTES", 20_000)
    rng = random.Random(16)
    vocabulary = [f"w{i}" for i in range(2_000)]
    texts = [" ".join(rng.choices(vocabulary, k=1_000)) for _ in range(200)] + training
    docs_df = documents(spark, texts)
    reference = ReferenceSuffixTree(texts, SHAPE.max_depth)
    with executed(spark) as plan_nodes:
        rows = collect_by_id(score_texts(docs_df, fit_suffix_tree(docs_df)))
    assert (
        0
        < max(metric_totals(plan_nodes, "Exchange", "shuffle records written"))
        < reference.tokens / 10
    )
    for doc_id in range(0, len(texts), 7):
        assert rows[doc_id][1:5] == pytest.approx(reference.scores(texts[doc_id]))


def test_probabilities_sum_to_one_for_each_context(training):
    reference = ReferenceSuffixTree(training, SHAPE.max_depth)
    vocabulary = [ngram[0] for ngram in reference.counts if len(ngram) == 1] + [
        b"unseen"
    ]
    for context in reference.retained:
        assert sum(
            reference.chance(context, word) for word in vocabulary
        ) == pytest.approx(1)


def test_word_order_affects_score_of_long_text_with_null_id(spark, tree):
    rng = random.Random(14)
    words = random_phrases(rng, 300_000).split()
    orderings = words, rng.sample(words, len(words))
    docs_df = table(
        spark,
        [(None, " ".join(ordering)) for ordering in orderings],
        "doc_id long, text string",
    )
    shuffled, original = score_texts(docs_df, tree).orderBy("score").collect()
    assert original.n_tokens == len(words) + 1 and original.base_score == pytest.approx(
        shuffled.base_score
    )
    assert shuffled.score < original.base_score < 1.5 * original.score


def test_scoring_handles_skew_from_words_rare_in_training(strained_spark):
    train_texts = ["a a a once"]
    texts = ["once unseen " * 500, "a once"]
    tree = fit_suffix_tree(
        documents(strained_spark, train_texts), TreeParams(max_depth=0)
    )
    rows = collect_by_id(score_texts(documents(strained_spark, texts), tree))
    assert [rows[n][1:5] for n in (0, 1)] == [
        pytest.approx(ReferenceSuffixTree(train_texts, 0).scores(text))
        for text in texts
    ]


def test_empty_tables(spark, tree):
    assert score_texts(documents(spark, []), tree).collect() == []
    row = score_texts(
        documents(spark, ["a b"]), fit_suffix_tree(documents(spark, []))
    ).first()
    assert row[1:5] == (3, 0, 0.0, 0.0)


def test_corpus_is_scored_with_model_fit_on_training_folds(spark, corpus_dir, corpus):
    held_out = {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1
        for doc in corpus["documents"]
    }
    unigram_model = ReferenceSuffixTree(
        [doc["text"] for doc in corpus["documents"] if not held_out[doc["doc_id"]]], 0
    )
    rows = collect_by_id(queries.document_likelihoods(spark, corpus_dir))
    for doc in corpus["documents"]:
        row = rows[doc["doc_id"]]
        assert (row.held_out, row.train_tokens) == (
            held_out[row.doc_id],
            unigram_model.tokens,
        )
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            unigram_model.scores(doc["text"])[:3]
        )
    assert sum(row.score - row.base_score for row in rows.values() if row.held_out) > 0
