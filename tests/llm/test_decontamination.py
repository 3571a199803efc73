"""Test benchmark contamination detection against a brute-force n-gram search."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from wattwake.llm import queries
from wattwake.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id string, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def build_window_index(items: list[tuple], window_size: int = 10) -> dict[tuple, set]:
    window_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            window_index.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    return window_index


def reference_scan(
    text: str | None, window_index: dict[tuple, set]
) -> tuple[int, int, list[str]]:
    words, matched_positions, leaked_ids = tokenize(text), set(), set()
    for window_size in set(map(len, window_index)):
        for start in range(len(words) - window_size + 1):
            if item_ids := window_index.get(tuple(words[start : start + window_size])):
                matched_positions.update(range(start, start + window_size))
                leaked_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in leaked_ids - {None}),
    )


@pytest.mark.parametrize("automaton_bytes", [1_000_000, 150])
def test_dense_overlaps_match_reference_scan(spark, automaton_bytes):
    rng = random.Random(4)

    def make_random_text(n_words: int) -> str:
        separators = rng.choices([" ", ", ", "\n", "_"], k=n_words)
        return "".join(
            rng.choice(["a", "B", "ab", "é", "É", "1"]) + sep for sep in separators
        )

    items = [(str(n), make_random_text(rng.randint(2, 7))) for n in range(12)]
    items += [("9", "one"), (None, "x"), ("8", None), ("7", "?")]
    texts = (
        [make_random_text(rng.randint(0, 60)) for _ in range(80)]
        + EDGE_CASE_TEXTS
        + ["x"]
    )
    benchmark = table(spark, items + items, BENCHMARK_SCHEMA)
    rows = find_contamination(
        documents(spark, texts),
        benchmark,
        window_words=3,
        automaton_bytes=automaton_bytes,
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.n_hit, row.leaked_items) == reference_scan(
            row.text, build_window_index(items, 3)
        )
        assert (
            sum(len(tokenize(row.text[start:end])) for start, end in row.leaked_spans)
            == row.n_hit
        )
        assert row.contaminated == (row.n_hit > 0)


def test_spans_use_original_offsets_in_very_long_text(spark):
    passage = "WHAT, is   the größte 😀 of\nthem—all"
    items = table(
        spark,
        [(1, "what is the größte 😀 of them—all?", "Forty two")],
        "n int, q string, a string",
    )
    text = f"Äh… {prose(random.Random(5), 300_000)} ({passage}?!) forty-two"
    row = find_contamination(
        documents(spark, ["é", text]), items, item_id_col="n", item_text_cols=["q", "a"]
    ).collect()[1]
    assert [text[start:end] for start, end in row.leaked_spans] == [
        passage,
        "forty-two",
    ]


def test_matches_respect_document_and_word_boundaries(spark):
    docs = documents(
        spark, ["red", "green", "", "green", "bored greenish", "red green"]
    ).coalesce(1)
    clean_df = drop_contaminated(
        with_conflicting_columns(docs, "contaminated", "n_hit"),
        table(spark, [("1", "red green")], BENCHMARK_SCHEMA),
    )
    assert clean_df.columns == ["doc_id", "text", "contaminated", "n_hit", "odd.name"]
    assert {(row.doc_id, row.contaminated) for row in clean_df.collect()} == {
        (n, "clash") for n in range(5)
    }


def test_indexes_all_windows_of_very_long_benchmark_item(spark):
    words = ["echo"] * 200_000 + prose(random.Random(6), 12).split()
    result_df = find_contamination(
        documents(spark, [" ".join(words[-11:])]),
        table(spark, [("1", " ".join(words))], BENCHMARK_SCHEMA),
    )
    assert result_df.first().n_hit == 11


def test_empty_tables(spark):
    assert [
        row.n_hit
        for row in find_contamination(
            documents(spark, ["a b"]), table(spark, [], BENCHMARK_SCHEMA)
        ).collect()
    ] == [0]
    assert (
        find_contamination(
            documents(spark, []), table(spark, [("1", "a")], BENCHMARK_SCHEMA)
        ).collect()
        == []
    )


def test_corpus_contamination_matches_reference_scan(spark, corpus_dir, corpus):
    rows = collect_by_id(queries.benchmark_leaks(spark, corpus_dir))
    window_index = build_window_index(
        [(item["item_id"], item["text"]) for item in corpus["benchmark"]]
    )
    for doc in corpus["documents"]:
        n_words, n_hit, leaked_ids = reference_scan(doc["text"], window_index)
        digest = hashlib.sha256(",".join(leaked_ids).encode()).hexdigest()
        assert rows[doc["doc_id"]][1:] == (
            n_words,
            n_hit,
            len(leaked_ids),
            digest,
            n_hit > 0,
        )
    assert any(row.contaminated for row in rows.values())
