"""Test pre-tokenization against the split regex, BPE encoding against tiktoken, and encode/decode round trips."""

import hashlib
import random
from itertools import accumulate, pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from wattwake.llm import bpe, queries
from wattwake.llm.pretokenizer import Pretokenizer

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def codec(ranks) -> bpe.Codec:
    return bpe.Codec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encode_to_lists(codec: bpe.Codec, texts: list[str]) -> list[list[int]]:
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'srel1! \n", repeat=size)
    ]
    pieces, offsets = Pretokenizer.build().split(pa.array(texts))
    pieces = [piece.decode() for piece in pieces.to_pylist()]
    assert [pieces[start:end] for start, end in pairwise(offsets)] == [
        regex.findall(PATTERN, text) for text in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("'stmdrevl  \n\xa0\x1c\x85½é")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_on_arbitrary_texts(codec, expected_ids, texts):
    assert encode_to_lists(codec, texts) == [expected_ids(text) for text in texts]


def test_encoding_matches_tiktoken_on_long_pieces_and_tied_pairs(codec, expected_ids):
    rng = random.Random(2)
    texts = [
        unit * size
        for unit in ("a", " ", "=", "ab", "é", "語", "0")
        for size in (2, 3, 5, 63, 64, 65, 2001)
    ]
    texts += [prose(rng, n_words).replace(" ", "") for n_words in (10, 11, 12, 3000)]
    assert encode_to_lists(codec, texts) == [expected_ids(text) for text in texts]


def test_piece_in_vocabulary_is_encoded_without_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"xyz": 256, b"q" * 70: 257}
    assert encode_to_lists(bpe.Codec(ranks), ["xyz", "xyzx", "q" * 70]) == [
        [256],
        list(b"xyzx"),
        [257],
    ]


def test_full_cache_does_not_affect_encoding(codec, expected_ids, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 5)
    for seed in range(3):
        text = prose(random.Random(seed), 200)
        assert encode_to_lists(codec, [text]) == [expected_ids(text)]


def test_edge_case_rows_round_trip(spark, ranks, expected_ids):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", prose(random.Random(3), 250_000)]
    docs = with_conflicting_columns(
        documents(spark, texts), "token_ids", "N_TOKENS", "decoded"
    )
    rows = bpe.decode_ids(
        bpe.encode_texts(docs.union(docs), ranks, with_offsets=True), ranks
    ).collect()
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    assert len(rows) == 2 * len(texts)
    for row in rows:
        assert row.token_ids == expected_ids(row.text or "") and row.n_tokens == len(
            row.token_ids
        )
        assert row.token_ends == list(
            accumulate(token_lengths[token_id] for token_id in row.token_ids)
        )
        assert row.decoded == (row.text or "").encode() and row["odd.name"] == "clash"
    assert bpe.encode_texts(docs.limit(0), ranks).collect() == []


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [None, [len(ranks) + 5], [0, None], [ranks[b"a"]]]
    df = table(spark, list(enumerate(id_lists)), "id int, token_ids array<int>")
    assert [
        row.decoded for row in bpe.decode_ids(df, ranks).orderBy("id").collect()
    ] == [b"", None, None, b"a"]


def test_encoding_matches_tiktoken_on_corpus(spark, corpus_dir, corpus, expected_ids):
    rows = collect_by_id(queries.token_round_trips(spark, corpus_dir))
    for doc in corpus["documents"]:
        ids = expected_ids(doc["text"])
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"])
        ]
        assert list(rows[doc["doc_id"]][1:]) == [len(ids), *digests]
