"""Texts as NumPy arrays inside a task, a few megabytes at a time."""

from collections.abc import Callable, Iterable
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 10_000
SPACE = ord(" ")
ASCII_SPACES = b" \t\n\x0b\x0c\r"


def map_text_chunks(
    texts: Column,
    compute: Callable[[pa.Array], dict],
    result: pa.StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """A struct for each text. `compute` takes a chunk of whole texts and returns an array per field."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks(batches, chunk_bytes):
            values = compute(chunk)
            arrays = [pa.array(values[field.name]).cast(field.type) for field in result]
            yield pa.StructArray.from_arrays(arrays, fields=list(result))

    # The mark only keeps the optimizer from repeating the call for a filter on its result.
    return F.arrow_udf(run, from_arrow_type(result)).asNondeterministic()(texts)


def chunks(
    batches: Iterable[pa.Array], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Consecutive slices of at most `chunk_bytes` and `CHUNK_ROWS`; a longer text is a slice of its own."""
    for texts in batches:
        _, offsets = utf8_bytes(texts)
        start = 0
        while start < len(texts):
            fitting = (
                int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1
            )
            stop = min(max(fitting, start + 1), start + CHUNK_ROWS)
            yield texts.slice(start, stop - start)
            start = stop


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the n + 1 offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in one array, and the n + 1 offsets that delimit them."""
    joined = utf8_bytes(texts)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The byte strings that n + 1 offsets delimit, without copying the bytes."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The lists of values that n + 1 offsets delimit."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The n + 1 offsets of consecutive items of these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each position, the number of the item that holds it."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def all_characters() -> pa.Array:
    """Every code point as a string, for building tables by code point. Surrogates stand in as U+FFFD."""
    points = np.arange(0x110000, dtype="<u4")
    points[0xD800:0xE000] = 0xFFFD
    data = np.frombuffer(points.tobytes().decode("utf-32-le").encode(), np.uint8)
    return to_binary_array(data, character_offsets(data)).cast(pa.large_string())


def character_offsets(data: np.ndarray) -> np.ndarray:
    """The n + 1 offsets that delimit the characters of UTF-8 bytes."""
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


class TokenizedTexts(NamedTuple):
    """The words of several texts, numbered through."""

    joined: bytes  # every word with A to Z in lower case, and one space after it
    offsets: np.ndarray  # n + 1 offsets of the words in `joined`
    text_offsets: (
        np.ndarray
    )  # per text the number of its first word, and the count of words at the end
    origins: np.ndarray  # per word, where it begins in the bytes of the texts


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Find the runs of bytes between ASCII separators, among which must be the space."""
    data, offsets = utf8_bytes(texts)
    folding = bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    folded = np.frombuffer(
        np.insert(data, offsets[1:], SPACE).tobytes().translate(folding), np.uint8
    )
    in_word = folded != SPACE
    after_word = np.concatenate([[False], in_word[:-1]])
    begins = np.flatnonzero(in_word & ~after_word)
    text_offsets = np.searchsorted(begins, offsets + np.arange(len(offsets)))
    joined = folded[in_word | after_word]
    word_offsets = np.concatenate([[0], np.flatnonzero(joined == SPACE) + 1])
    return TokenizedTexts(
        joined.tobytes(),
        word_offsets,
        text_offsets,
        begins - parent_indices(text_offsets),
    )
