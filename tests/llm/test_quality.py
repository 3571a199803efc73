"""Test quality counts against a Python reference, and cutoffs against their false rejection rate bound."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from wattwake.llm import quality, queries

DOCS = "doc_id long, lang string, text string"
LABELS = "doc_id long, quality int"


def reference_counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for pos in range(start, start + 8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def make_text_with_symbols(rng: random.Random, symbol_rate: float) -> str:
    """Generate 60 words, appending a symbol to each with probability `symbol_rate`."""
    return " ".join(
        word + "#" * (rng.random() < symbol_rate) for word in prose(rng, 60).split()
    )


def test_counts_match_reference_for_edge_case_texts(spark):
    rng = random.Random(15)
    texts = [
        "".join(
            rng.choices(["a ", "b\n", "a ", "\n", "#\t", "é|\r"], k=rng.randint(0, 300))
        )
        for _ in range(60)
    ]
    phrase = "1 2 3 4 5 6 7 8 9"
    texts += [
        *EDGE_CASE_TEXTS,
        "w " * 8,
        "w " * 9,
        *[f"{phrase} {prose(rng, n_words)} {phrase}" for n_words in (41, 42)],
    ]
    texts.append(f"{phrase} {prose(rng, 150_000)} {phrase}")
    docs_df = with_conflicting_columns(
        documents(spark, texts), "lang", "id", "n_words", "kept", "level", "group"
    )
    result_df = quality.evaluate_quality(
        docs_df.union(docs_df), table(spark, [], LABELS)
    )
    rows = result_df.collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert (*row[1:6], row.base_failed) == reference_counts(texts[row.doc_id])
        assert row.level is None and row.kept != row.base_failed
    assert_no_python_udfs(docs_df.select(quality.text_counts(F.col("text"))))
    assert (
        quality.evaluate_quality(
            docs_df.limit(0), table(spark, [(1, 1)], LABELS)
        ).collect()
        == []
    )


@pytest.mark.parametrize("k, n", [(0, 59), (3, 200), (10, 10), (900, 20_000)])
def test_binomial_cdf_matches_exact_value(spark, k, n):
    expected = sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)) / 20**n
    actual = (
        spark.range(1).select(quality.binomial_cdf(F.lit(k), F.lit(n), 0.05)).first()[0]
    )
    assert actual == pytest.approx(expected, rel=1e-8)


def test_per_stratum_cutoffs_retain_good_documents(either_spark):
    """Good code has as many symbols as low-quality prose. Two strata have too few labels and are pooled."""
    rng, docs, labels, is_good = random.Random(16), [], [], {}
    strata = [
        ("prose", 0.05, 0.5, 400),
        ("code", 0.5, 0.0, 400),
        (None, 0.05, 0.9, 150),
        ("rare", 0.05, 0.9, 150),
    ]
    for stratum, good_symbol_rate, bad_symbol_rate, size in strata:
        for index in range(size):
            doc_id = len(docs)
            is_good[doc_id] = index % 5 > 0 or not bad_symbol_rate
            docs.append(
                (
                    doc_id,
                    stratum,
                    make_text_with_symbols(
                        rng, good_symbol_rate if is_good[doc_id] else bad_symbol_rate
                    ),
                )
            )
            labels += [(doc_id, int(is_good[doc_id])), (doc_id, None)] * (index % 2)
    docs += [
        (-1, "unlabelled", make_text_with_symbols(rng, 0.9)),
        (-2, "unlabelled", make_text_with_symbols(rng, 0)),
    ]
    is_good |= {-1: False, -2: True}
    docs_df = with_conflicting_columns(table(either_spark, docs, DOCS), "kept")
    labels_df = table(either_spark, labels, LABELS)

    filtered_df = quality.drop_low_quality(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    kept_ids = set(collect_by_id(filtered_df))
    assert sum(
        (doc_id in kept_ids) != good for doc_id, good in is_good.items()
    ) <= 5 and kept_ids & {-1, -2} == {-2}
    cutoffs = collect_by_id(quality.quality_cutoffs(docs_df, labels_df))
    assert {name: row.pooled for name, row in cutoffs.items()} == {
        "prose": False,
        "code": False,
        None: True,
    }
    assert cutoffs["prose"].max_symbols < cutoffs["code"].max_symbols
    assert all(row.p_value <= 0.05 / 3 for row in cutoffs.values())


def test_drops_each_type_of_low_quality_text(spark):
    rng = random.Random(25)
    words = prose(rng, 60).split()
    bad_texts = [
        " | ".join(words),
        " ".join(words).upper(),
        " ".join(f"{rng.random():.4f}" for _ in words),
        " ".join(word for word in words for _ in range(4)),
        "\n".join(rng.choices(words[:12], k=200)),
        " ".join(prose(rng, 8).replace(" ", "") for _ in words),
    ]
    docs = [
        (doc_id, "en", text)
        for doc_id, text in enumerate(bad_texts + [prose(rng, 60) for _ in range(100)])
    ]
    labels = [(doc_id, int(doc_id >= len(bad_texts))) for doc_id in range(len(docs))]
    filtered_df = quality.drop_low_quality(
        table(spark, docs, DOCS), table(spark, labels, LABELS)
    )
    assert sorted(collect_by_id(filtered_df)) == list(range(len(bad_texts), len(docs)))


def test_false_rejection_bound_takes_priority_over_dropping_bad_documents(spark):
    """Bad documents outnumber and overlap the good ones, so minimizing total error would drop half the good ones."""
    rng = random.Random(17)
    rate_ranges = [(0.2, 0.8)] * 1000 + [(0.5, 1)] * 1000
    docs = [
        (i, "en", make_text_with_symbols(rng, rng.uniform(*bounds)))
        for i, bounds in enumerate(rate_ranges)
    ]
    labels = [(doc_id, int(doc_id < 1000)) for doc_id in range(500, 2000)]
    rows = collect_by_id(
        quality.evaluate_quality(table(spark, docs, DOCS), table(spark, labels, LABELS))
    )
    assert sum(not rows[doc_id].kept for doc_id in range(500)) <= 0.05 * 500
    assert sum(not rows[doc_id].kept for doc_id in range(1000, 2000)) > 100


def test_corpus_query_retains_good_documents_and_rejects_bad_ones(
    spark, corpus_dir, corpus
):
    rows = collect_by_id(queries.document_quality(spark, corpus_dir))
    assert all(
        rows[doc["doc_id"]][1:7] == reference_counts(doc["text"])
        for doc in corpus["documents"]
    )
    labelled_rows = [
        (label["quality"], rows[label["doc_id"]]) for label in corpus["labels"]
    ]
    good_kept = [
        row.kept for label, row in labelled_rows if label and not row.base_failed
    ]
    bad_kept = [row.kept for label, row in labelled_rows if not label]
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.05 * len(
        bad_kept
    )
