"""Byte-level BPE: encode texts to token ids using a merge ranks file, and decode ids back to bytes.

Each task splits its texts into pieces (`pretokenizer`), merges each distinct piece once, and serves repeats
from a cache. No shuffle is required. The ids match those of `tiktoken` without special tokens.
"""

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.llm import arrays
from wattwake.llm.columns import text_or_empty, with_struct_fields
from wattwake.llm.pretokenizer import Pretokenizer

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
CACHED_PIECES = 400_000
# Pieces up to this length are merged in a vectorized batch, one merge per piece per round. Longer ones use a heap.
_SHORT_PIECE_BYTES = 64
_NO_MERGE = np.iinfo(np.int32).max
_ID_BYTES = np.dtype(np.int32).itemsize


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load token ranks from a `.tiktoken` file, defaulting to the multilingual file in `TOKENIZER_DIR`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
    entries = (line.split() for line in file.read_bytes().splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_texts(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    text_col: str = "text",
    with_offsets: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each text and add `token_ids` and `n_tokens`, replacing existing columns with those names.

    `with_offsets` adds `token_ends`, the end offset of each token in the text's UTF-8 bytes.
    `with_decoded` adds `decoded`, the ids decoded back to bytes, to verify the round trip in the same pass.

    Null or empty texts produce no tokens. Texts and pieces are never truncated. Strings such as
    `<|endoftext|>` are treated as ordinary text. When ranks tie, the leftmost pair merges first.
    Duplicate rows are preserved, and empty input returns an empty DataFrame.
    """
    codec = Codec(ranks)
    fields = [("token_ids", pa.list_(pa.int32())), ("n_tokens", pa.int64())]
    fields += [("token_ends", pa.list_(pa.int32()))] * with_offsets + [
        ("decoded", pa.binary())
    ] * with_decoded

    def encode(texts: pa.Array) -> dict:
        ids, offsets = codec.encode(texts)
        return {
            "token_ids": arrays.to_list_array(ids, offsets),
            "n_tokens": np.diff(offsets),
            "token_ends": (
                arrays.to_list_array(codec.token_ends(ids, offsets), offsets)
                if with_offsets
                else None
            ),
            "decoded": codec.decode(ids, offsets) if with_decoded else None,
        }

    return with_struct_fields(
        docs,
        arrays.map_text_chunks(text_or_empty(text_col), encode, pa.struct(fields)),
        dict(fields),
    )


def decode_ids(
    df: DataFrame, ranks: Mapping[bytes, int], *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a binary `decoded` column, which may end with a partial character.

    A null or empty list decodes to empty bytes. A list containing a null or out-of-vocabulary id decodes to null.
    """
    codec = Codec(ranks)

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        is_unknown = ~codec.knows(ids)
        has_unknown_id = (
            np.bincount(
                arrays.parent_indices(offsets)[is_unknown], minlength=len(id_lists)
            )
            > 0
        )
        decoded = codec.decode(np.where(is_unknown, codec.byte_ids[0], ids), offsets)
        return decoded.take(
            pa.array(np.arange(len(id_lists)), mask=has_unknown_id)
        ).cast(pa.binary())

    return df.withColumn("decoded", decode(ids_col))


class Codec:
    """An array-backed BPE encoder and decoder. Each task gets its own copy, including the cache."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "byte-level ranks must hold each of the 256 bytes as a token"
            )
        rank_to_token = {rank: token for token, rank in ranks.items()}
        self.ranks = dict(ranks)
        self.tokens = pa.array(
            [rank_to_token.get(rank, b"") for rank in range(max(rank_to_token) + 1)],
            pa.large_binary(),
        )
        self.token_bytes = np.diff(arrays.utf8_bytes(self.tokens)[1])
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(list(merges), dtype=np.int64)
        # Looking up an unknown pair returns index -1, which selects the trailing `_NO_MERGE` entry.
        self.pair_ranks = np.array([*merges.values(), _NO_MERGE], np.int64)
        self.pretokenizer = Pretokenizer.build()
        # Pieces that are already tokens skip merging, so they seed the cache.
        self.whole_tokens = {
            token: np.int32(rank).tobytes() for token, rank in ranks.items()
        }
        self.cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the n + 1 offsets that delimit each text's ids."""
        pieces, piece_offsets = self.pretokenizer.split(texts)
        dict_encoded = pieces.dictionary_encode()
        packed = pa.array(
            self._packed_ids(dict_encoded.dictionary.to_numpy(False).tolist()),
            pa.large_binary(),
        )
        data, offsets = arrays.utf8_bytes(packed.take(dict_encoded.indices))
        return data.view(np.int32), offsets[piece_offsets] // _ID_BYTES

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of ids delimited by `offsets` to bytes."""
        data, token_offsets = arrays.utf8_bytes(self.tokens.take(ids))
        return arrays.to_binary_array(data, token_offsets[offsets])

    def token_ends(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each token, relative to the start of its text."""
        token_offsets = arrays.lengths_to_offsets(self.token_bytes[ids])
        return token_offsets[1:] - np.repeat(
            token_offsets[offsets[:-1]], np.diff(offsets)
        )

    def knows(self, ids: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the ids that are in the vocabulary."""
        return (
            (ids >= 0)
            & (ids < len(self.tokens))
            & (self.token_bytes.take(ids, mode="clip") > 0)
        )

    def _packed_ids(self, pieces: list[bytes]) -> list[bytes]:
        """Return the token ids of each distinct piece as packed int32 bytes. Only short pieces are cached."""
        if not 0 < len(self.cache) <= CACHED_PIECES:
            self.cache = dict(self.whole_tokens)
        cache = self.cache
        uncached = [
            piece
            for piece in pieces
            if piece not in cache and len(piece) <= _SHORT_PIECE_BYTES
        ]
        if uncached:
            cache.update(zip(uncached, self._merge_short(uncached), strict=True))
        return [cache.get(piece) or self._merge_long(piece) for piece in pieces]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[self.pairs.get_indexer(left << 32 | right)]

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Merge the lowest-ranked pair of every piece in each round, until no mergeable pairs remain."""
        data, offsets = arrays.utf8_bytes(pa.array(pieces, pa.large_binary()))
        # Terminate each piece with a -1 sentinel to prevent merges across pieces.
        symbols = np.insert(self.byte_ids[data], offsets[1:], -1)
        piece_starts = offsets[:-1] + np.arange(len(pieces))
        ranks = self._rank_of(symbols, np.roll(symbols, -1))
        while True:
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), piece_starts
            )
            can_merge = best_pairs >> 32 != _NO_MERGE
            merge_indices = best_pairs[can_merge] & 0xFFFFFFFF
            if not len(merge_indices):
                break
            symbols[merge_indices] = ranks[merge_indices]
            symbols = np.delete(symbols, merge_indices + 1)
            ranks = np.delete(ranks, merge_indices + 1)
            merge_indices -= np.arange(len(merge_indices))
            piece_starts[1:] -= np.cumsum(can_merge[:-1])
            ranks[merge_indices] = self._rank_of(
                symbols[merge_indices], symbols[merge_indices + 1]
            )
            ranks[merge_indices - 1] = self._rank_of(
                symbols[merge_indices - 1], symbols[merge_indices]
            )
        ids = symbols[symbols >= 0].astype(np.int32)
        id_offsets = np.append(piece_starts - np.arange(len(pieces)), len(ids))
        return (
            arrays.to_binary_array(ids, id_offsets * _ID_BYTES).to_numpy(False).tolist()
        )

    def _merge_long(self, piece: bytes) -> bytes:
        """Merge one piece in O(n log n) using a min-heap and a linked list of token boundaries."""
        size, ranks = len(piece), self.ranks
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_pair(start: int) -> None:
            if (
                start >= 0
                and (middle := ends[start]) < size
                and piece[start : ends[middle]] in ranks
            ):
                heapq.heappush(
                    heap,
                    (ranks[piece[start : ends[middle]]], start, middle, ends[middle]),
                )

        for start in range(size):
            push_pair(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] == middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_pair(prev_starts[start])
                push_pair(start)
        return np.array(
            [ranks[piece[start:end]] for start, end in enumerate(ends) if end], np.int32
        ).tobytes()
