"""Detect benchmark contamination: passages of questions and answers that have leaked into a corpus.

Spark splits benchmark items into sliding windows of words (n-grams), which are compiled into a word-level
Aho-Corasick automaton. Each task runs it once over its normalised texts, regardless of the number of windows.
The corpus is never shuffled.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.llm import arrays
from wattwake.llm.automaton import UNKNOWN_SYMBOL, Automaton, build_automaton
from wattwake.llm.columns import (
    ascii_lower,
    let,
    merge_overlapping_spans,
    temp_column_name,
    text_or_empty,
    total,
    with_struct_fields,
)
from wattwake.sources.storage import stage

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OCCURRENCE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("start", "end", "first_word", "end_word")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("found", pa.list_(_OCCURRENCE_TYPE)),
        ("items", pa.list_(pa.string())),
    ]
)
_RESULT_COLUMNS = ("n_words", "n_hit", "leaked_items", "leaked_spans", "contaminated")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    window_words: int = 10,
    automaton_bytes: int = 32_000_000,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A window is
    `window_words` consecutive words from one of an item's texts, such as its question or answer; a shorter text
    forms a single window. Adds the following columns, replacing any with the same names:

    - `n_words` and `n_hit`: the word count and the number of words covered by a matching window;
    - `leaked_items`: the ids of the items with a matching window, as sorted strings;
    - `leaked_spans`: the matched passages, as (`start`, `end`) code point offsets into the original text;
    - `contaminated`: whether any window matched.

    Null or empty texts have no words, in both documents and items. Texts are scanned in full, and duplicate
    documents each get a result. Duplicate items count once; items with a null id still match but are omitted
    from `leaked_items`. An empty benchmark matches nothing.

    An automaton uses 16 bytes per window word, about three times the size of the window text. If that text exceeds
    `automaton_bytes`, the windows are sharded across several automata that run sequentially, with the same result.
    """
    windows = stage(_windows(benchmark, item_id_col, item_text_cols, window_words))
    window_bytes = (
        windows.agg(F.sum(F.octet_length(F.concat_ws(" ", "window", "item")))).first()[
            0
        ]
        or 0
    )
    n_shards = window_bytes // automaton_bytes + 1
    scan_cols = [temp_column_name() for _ in range(n_shards)]
    for shard, scan_col in enumerate(scan_cols):
        shard_windows = windows.where(
            F.pmod(F.xxhash64("window", "item"), F.lit(n_shards)) == shard
        )
        docs = (stage(docs) if shard else docs).withColumn(
            scan_col, _scan_text(text_or_empty(text_col), shard_windows)
        )
    return with_struct_fields(
        docs, let(F.array(*scan_cols), _summarise_scans), _RESULT_COLUMNS
    ).drop(*scan_cols)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, text_col: str = "text", **options
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving the input columns."""
    row_col = temp_column_name()
    annotated_docs = find_contamination(
        docs.select(F.struct("*").alias(row_col), F.col(text_col).alias("text")),
        benchmark,
        **options,
    )
    return annotated_docs.where(~F.col("contaminated")).select(f"{row_col}.*")


def _windows(
    benchmark: DataFrame, id_col: str, text_cols: Sequence[str], window_words: int
) -> DataFrame:
    """Return distinct (`item`, `window`) pairs, where each window is a space-separated word n-gram."""
    texts = benchmark.select(
        F.col(id_col).cast("string").alias("item"),
        F.explode(F.array(*text_cols)).alias("text"),
    )
    words = texts.select(
        "item",
        F.regexp_extract_all(
            ascii_lower(text_or_empty("text")), F.lit(WORD_PATTERN), 0
        ).alias("all"),
    )
    window_starts = words.withColumn(
        "first",
        F.explode(
            F.sequence(F.lit(1), F.greatest(F.size("all") - window_words + 1, F.lit(1)))
        ),
    )
    windows = window_starts.select(
        "item",
        F.array_join(F.slice("all", F.col("first"), window_words), " ").alias("window"),
    )
    return windows.where(F.col("window") != "").distinct()


def _scan_text(text: Column, windows: DataFrame) -> Column:
    """Build and broadcast an automaton for `windows`, and return a column of its scan results for `text`."""
    window_table = windows.toArrow()
    words = arrays.split_words(window_table["window"].combine_chunks(), _SEPARATORS)
    symbols = _normalised_word_array(words).dictionary_encode()
    items = window_table["item"].combine_chunks().dictionary_encode()
    automaton, final_states = build_automaton(
        symbols.indices.to_numpy(), words.text_offsets
    )
    item_indices = items.indices.fill_null(-1).to_numpy()
    state_item_keys = np.sort((final_states << 32 | item_indices)[item_indices >= 0])
    # Broadcast only plain tuples and arrays, so executors can deserialise them without this package.
    tables = tuple(automaton), symbols.dictionary, state_item_keys, items.dictionary
    broadcast = windows.sparkSession.sparkContext.broadcast(tables)
    return arrays.map_text_chunks(
        text,
        lambda texts: _scan(
            texts, Automaton(*broadcast.value[0]), *broadcast.value[1:]
        ),
        _SCAN_RESULT_TYPE,
    )


def _normalised_word_array(words: arrays.TokenizedTexts) -> pa.Array:
    return arrays.to_binary_array(np.frombuffer(words.joined, np.uint8), words.offsets)


def _scan(
    texts: pa.Array,
    automaton: Automaton,
    vocabulary: pa.Array,
    state_item_keys: np.ndarray,
    item_ids: pa.Array,
) -> dict:
    words = arrays.split_words(texts, _SEPARATORS)
    end_word, states = automaton.scan(
        pc.index_in(_normalised_word_array(words), vocabulary)
        .fill_null(UNKNOWN_SYMBOL)
        .to_numpy()
    )
    first_word = end_word - automaton.lengths(states)
    row_indices = np.searchsorted(words.text_offsets, end_word) - 1
    within_text = first_word >= words.text_offsets[row_indices]
    row_indices, states, first_word, end_word = (
        values[within_text] for values in (row_indices, states, first_word, end_word)
    )

    match_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    return {
        "n_words": np.diff(words.text_offsets),
        "found": arrays.to_list_array(
            _to_original_offsets(texts, words, row_indices, first_word, end_word),
            match_offsets,
        ),
        "items": [
            _matched_items(states[start:end], state_item_keys, item_ids)
            for start, end in pairwise(match_offsets)
        ],
    }


def _matched_items(
    states: np.ndarray, state_item_keys: np.ndarray, item_ids: pa.Array
) -> list[str]:
    """Return the distinct ids of items with a window that ends in one of `states`.

    `state_item_keys` is a sorted array of `state << 32 | item_index` values.
    """
    if not len(states):
        return []
    lower_bounds = np.unique(states) << 32
    matched_keys = [
        state_item_keys[start:end]
        for start, end in np.searchsorted(
            state_item_keys, [lower_bounds, lower_bounds + (1 << 32)]
        ).T
    ]
    return item_ids.take(
        np.unique(np.concatenate(matched_keys) % (1 << 32))
    ).to_pylist()


def _to_original_offsets(
    texts: pa.Array,
    words: arrays.TokenizedTexts,
    row_indices: np.ndarray,
    first_word: np.ndarray,
    end_word: np.ndarray,
) -> pa.Array:
    """Map ranges of normalised words to code point and word offsets in the original texts."""
    data, offsets = arrays.utf8_bytes(texts)
    continuation_offsets = np.flatnonzero((data & 0xC0) == 0x80)
    last_word_bytes = words.offsets[end_word] - words.offsets[end_word - 1] - 1
    start, end, text_start = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            words.origins[first_word],
            words.origins[end_word - 1] + last_word_bytes,
            offsets[row_indices],
        )
    )
    text_start_word = words.text_offsets[row_indices]
    fields = [
        start - text_start,
        end - text_start,
        first_word - text_start_word,
        end_word - text_start_word,
    ]
    return pa.StructArray.from_arrays(fields, fields=list(_OCCURRENCE_TYPE))


def _summarise_scans(scans: Column) -> Column:
    def build_summary(intervals: Column) -> Column:
        def to_span(interval: Column) -> Column:
            return F.struct(
                interval["first"]["start"].alias("start"),
                interval["last"]["end"].alias("end"),
            )

        word_counts = F.transform(
            intervals,
            lambda interval: interval["last"]["end_word"]
            - interval["first"]["first_word"],
        )
        return F.struct(
            scans[0]["n_words"].alias("n_words"),
            total(word_counts).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(scans["items"]))).alias(
                "leaked_items"
            ),
            F.transform(intervals, to_span).alias("leaked_spans"),
            (F.size(intervals) > 0).alias("contaminated"),
        )

    return let(merge_overlapping_spans(F.flatten(scans["found"])), build_summary)
