"""Test dictionary-encoded n-gram counts against a pure Python reference."""

import random
from collections import Counter

import numpy as np

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from wattwake.llm import ngrams


def test_ngrams_with_hash_collisions_are_counted_separately(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "_HASH_FACTOR", np.uint64(0))
    monkeypatch.setattr(ngrams, "_BLOCK_BYTES", 200)
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdef", k=20)) for _ in range(30)] + [
        text or "" for text in EDGE_CASE_TEXTS
    ] * 2
    padded_docs = [(b"", *text.encode().lower().split(), b"") for text in texts]
    expected_counts = Counter(
        doc[start : start + 3] for doc in padded_docs for start in range(len(doc) - 2)
    )

    vocabulary, blocks = ngrams.encode_corpus(documents(spark, texts))
    codes = {row.word.encode(): bytes(row.sequence) for row in vocabulary.collect()}
    counts_df = ngrams.count_extensions(
        blocks, lambda keys: np.ones(len(keys), bool), 2, min_count=2, n_parts=2
    )
    assert len(set(codes.values())) == len(
        {word for doc in padded_docs for word in doc}
    )
    assert sorted(
        (bytes(sequence), count) for sequence, count in counts_df.collect()
    ) == sorted(
        (b"".join(codes[word] for word in words), count)
        for words, count in expected_counts.items()
        if count >= 2
    )
