"""Exact n-gram counting and lookup over a corpus, without one Spark row per occurrence.

Each word is dictionary-encoded as a four-byte code, and an n-gram is the sequence of its word codes. Encoded texts
are stored in blocks of a few megabytes. Each block deduplicates its n-grams and packs them into one row per hash
bucket, and Spark groups these rows by bucket. The bucket count scales with the corpus, so group size stays stable
regardless of corpus size or skew. Hashes are only used to partition and sort; equality is checked on the codes.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from wattwake.llm import arrays
from wattwake.operators.limits import is_broadcastable, task_count
from wattwake.sources.storage import create_scratch_folder, stage, stage_in_parts

# End-of-text token, also used as the context before the first word. Words are never empty, so it cannot collide.
END_TOKEN = ""
CODE_BYTES = 4
# Code shared by all out-of-vocabulary words.
_UNKNOWN_CODE = 0
_BLOCK_BYTES = 4 << 20
# Spark reads thousands of rows per batch, so limit the blocks per file. Dictionary encoding would not shrink them.
_BLOCK_WRITE_OPTIONS = {"maxRecordsPerFile": "8", "parquet.enable.dictionary": "false"}
_SEQUENCES_PER_BUCKET = 1 << 20
# Lookups for a large table run in this many sequential parts, so only one part's shuffle data is on disk at a time.
_LOOKUP_PARTS = 4
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BLOCK_FIELDS = "block long, sizes array<int>, codes binary"
_WORD_FIELDS = "word string, count long, sequence binary"

# Maps a code matrix (one n-gram per row) to a boolean mask of candidate n-grams.
SequenceFilter = Callable[[np.ndarray], np.ndarray]


def encode_corpus(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build a vocabulary from the `text` column and return it with the encoded text blocks.

    The vocabulary contains each `word`, its `count`, and its code as a unigram `sequence`.
    """
    spark = texts.sparkSession
    vocabulary_folder = create_scratch_folder(spark)

    def build_blocks() -> DataFrame:
        local_blocks = stage(
            texts.mapInArrow(
                _encode_with_local_vocabulary,
                f"{_BLOCK_FIELDS}, words string, counts binary",
            ),
            **_BLOCK_WRITE_OPTIONS,
        )
        n_buckets = _bucket_count(local_blocks, _token_count(local_blocks))
        requests = local_blocks.select("block", "words", "counts").mapInArrow(
            partial(_partition_words, n_buckets),
            "bucket long, words string, records binary, asker long",
        )
        # Materialize words and responses together so their codes stay consistent even if an executor is lost.
        schema = f"{_WORD_FIELDS}, asker long, records binary"
        assignments = stage(
            requests.groupBy("bucket").applyInArrow(
                lambda rows: _assign_word_codes(rows, n_buckets), schema
            )
        )
        words = assignments.where(F.col("asker").isNull()).select(
            "word", "count", "sequence"
        )
        words.write.mode("append").parquet(vocabulary_folder)
        responses = assignments.where(F.col("asker").isNotNull()).select(
            "asker", "records"
        )
        cogrouped = (
            local_blocks.drop("words", "counts")
            .groupBy("block")
            .cogroup(responses.groupBy("asker"))
        )
        return cogrouped.applyInArrow(_remap_to_global_codes, _BLOCK_FIELDS)

    blocks = stage_in_parts(spark, [build_blocks], **_BLOCK_WRITE_OPTIONS)
    return spark.read.schema(_WORD_FIELDS).parquet(vocabulary_folder), blocks


def encode_blocks(
    texts: DataFrame,
    vocabulary: DataFrame,
    max_broadcast_words: int,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Store (`id`, `text`) rows as encoded blocks, with per-text sums of the vocabulary columns in `sum_cols`.

    Up to `max_broadcast_words` frequent words are looked up map-side. The rest are deduplicated per block and joined.
    """
    is_frequent = F.col("count") > _frequency_cutoff(vocabulary, max_broadcast_words)
    frequent_words = (
        vocabulary.where(is_frequent).select("word", "sequence", *sum_cols).toArrow()
    )
    frequent_words = frequent_words.append_column(
        "hash",
        pa.chunked_array(map(_word_hashes, frequent_words["word"].chunks), pa.uint32()),
    )
    frequent_words = frequent_words.sort_by("hash").combine_chunks()
    fields = ", ".join([_BLOCK_FIELDS, *[f"{name} array<double>" for name in sum_cols]])
    ids_field = StructField("ids", ArrayType(texts.schema["id"].dataType))

    def build_blocks() -> DataFrame:
        schema = _build_schema(ids_field, f"{fields}, rare array<string>, gaps binary")
        partial_blocks = stage(
            texts.mapInArrow(
                partial(_encode_frequent_words, frequent_words, sum_cols), schema
            ),
            **_BLOCK_WRITE_OPTIONS,
        )
        rare_words = partial_blocks.select(
            F.col("block").alias("asker"), F.posexplode("rare").alias("place", "word")
        )
        # If frequent words share a hash, the map-side lookup finds only one of them. The join resolves the rest.
        matched_words = rare_words.join(vocabulary.hint("shuffle_hash"), "word").select(
            "asker", "place", "sequence", *sum_cols
        )
        cogrouped = (
            partial_blocks.drop("rare")
            .groupBy("block")
            .cogroup(matched_words.groupBy("asker"))
        )
        return cogrouped.applyInArrow(
            lambda block, words: _encode_rare_words(block, words, sum_cols),
            _build_schema(ids_field, fields),
        )

    return stage_in_parts(texts.sparkSession, [build_blocks], **_BLOCK_WRITE_OPTIONS)


def count_extensions(
    blocks: DataFrame,
    candidate_filter: SequenceFilter,
    length: int,
    min_count: int,
    n_parts: int,
) -> DataFrame:
    """Count the n-grams of `length` + 1 words whose prefix and suffix both pass `candidate_filter`.

    Returns each `sequence` with a `count` of at least `min_count`. Buckets are processed in `n_parts` sequential
    parts, so only one part's shuffle data is on disk at a time.
    """
    n_buckets = _bucket_count(blocks, _token_count(blocks))

    def emit_partial_counts(
        part: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in map(_TokenBlock, _iter_rows(batches)):
            is_candidate = candidate_filter(block.windows(length))
            keys = _take_rows(
                block.windows(length + 1),
                is_candidate & np.roll(is_candidate, 1) & block.inside(length + 1),
            )
            if n_parts > 1:
                keys = keys.compress(
                    _assign_buckets(keys, n_buckets) % n_parts == part, axis=0
                )
            unique_keys, inverse = _unique_rows(keys)
            yield _pack_by_bucket(
                unique_keys, n_buckets, np.bincount(inverse).astype(np.uint32)
            )

    def merge_counts(rows: pa.Table) -> pa.Table:
        records = to_code_matrix(rows["records"], length + 2)
        unique_keys, inverse = _unique_rows(records[:, :-1])
        counts = np.bincount(inverse, records[:, -1]).astype(np.int64)
        frequent_indices = np.flatnonzero(counts >= min_count)
        return pa.table(
            {
                "sequence": _rows_to_binary(
                    unique_keys[frequent_indices], np.arange(len(frequent_indices) + 1)
                ),
                "count": counts[frequent_indices],
            }
        )

    def count_part(part: int) -> DataFrame:
        partial_counts = blocks.mapInArrow(
            partial(emit_partial_counts, part), "bucket long, records binary"
        )
        return partial_counts.groupBy("bucket").applyInArrow(
            merge_counts, "sequence binary, count long"
        )

    return stage_in_parts(
        blocks.sparkSession, [partial(count_part, part) for part in range(n_parts)]
    )


def sum_gains(
    blocks: DataFrame,
    entries: DataFrame,
    prefilters: Mapping[int, SequenceFilter],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Return each text's `id`, `n_tokens`, `n_known`, `sum_cols` values, and total `gain` of matching entries.

    Each entry is a `sequence` with its `length` and `gain`. Only entries whose length is in `prefilters` are used,
    and each prefilter must accept every entry of its length.
    """
    n_parts = 1 if is_broadcastable(blocks) else _LOOKUP_PARTS
    entries = entries.where(F.col("length").isin(list(prefilters))).select(
        "sequence", "length", "gain"
    )
    n_buckets = _bucket_count(blocks, _token_count(blocks) // n_parts + entries.count())
    group_keys = ("length", "bucket")
    fields = ", ".join(
        [
            "n_tokens long, n_known long, gain double",
            *[f"{name} double" for name in sum_cols],
        ]
    )
    schema = _build_schema(
        StructField("id", blocks.schema["ids"].dataType.elementType), fields
    )
    lengths = list(prefilters)

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in lengths:
                length_entries = batch.filter(pc.equal(batch["length"], length))
                packed = _pack_by_bucket(
                    to_code_matrix(length_entries["sequence"], length),
                    n_buckets,
                    length_entries["gain"].to_numpy(),
                )
                yield _with_labels(packed, length=length)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(_TokenBlock, _iter_rows(batches)):
            for length, prefilter in prefilters.items():
                windows = block.windows(length)
                unique_keys, _ = _unique_rows(
                    _take_rows(windows, prefilter(windows) & block.inside(length))
                )
                yield _with_labels(
                    _pack_by_bucket(unique_keys, n_buckets),
                    length=length,
                    asker=block.number,
                )

    def aggregate_by_text(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _TokenBlock(row)
        gains = np.zeros(len(block.codes))
        for length in lengths:
            records = to_code_matrix(
                responses["records"].filter(pc.equal(responses["length"], length)),
                length + 2,
            )
            gains += _sum_gains_by_key(block.windows(length), records) * block.inside(
                length
            )
        columns = {
            "id": row["ids"][0].values,
            "n_tokens": np.diff(block.offsets),
            "n_known": np.add.reduceat(
                block.codes != _UNKNOWN_CODE, block.offsets[:-1], dtype=np.int64
            ),
            "gain": np.add.reduceat(gains, block.offsets[:-1]),
        }
        return pa.table(columns | {name: row[name][0].values for name in sum_cols})

    packed_entries = entries.mapInArrow(
        pack_entries, "bucket long, records binary, length long"
    )
    lookup_table = stage(
        packed_entries.groupBy(*group_keys).agg(F.listagg("records").alias("records"))
    )

    def lookup_part(part: int) -> DataFrame:
        part_blocks = blocks.where(F.pmod(F.xxhash64("block"), F.lit(n_parts)) == part)
        requests = part_blocks.select("block", "sizes", "codes").mapInArrow(
            emit_requests, "bucket long, records binary, length long, asker long"
        )
        cogrouped = requests.groupBy(*group_keys).cogroup(
            lookup_table.groupBy(*group_keys)
        )
        responses = cogrouped.applyInArrow(
            _lookup_bucket_gains, "asker long, length long, records binary"
        )
        return (
            part_blocks.groupBy("block")
            .cogroup(responses.groupBy("asker"))
            .applyInArrow(aggregate_by_text, schema)
        )

    return stage_in_parts(
        blocks.sparkSession, [partial(lookup_part, part) for part in range(n_parts)]
    )


def to_code_matrix(binaries: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Reinterpret a binary column as a matrix with `width` codes per row."""
    if not len(binaries):
        return np.empty((0, width), np.uint32)
    combined = (
        binaries.combine_chunks() if isinstance(binaries, pa.ChunkedArray) else binaries
    )
    return arrays.utf8_bytes(combined)[0].view(np.uint32).reshape(-1, width)


def hash_rows(keys: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of a code matrix."""
    hashes = np.zeros(len(keys), np.uint64)
    for codes in keys.T:
        hashes ^= codes
        hashes *= _HASH_FACTOR
    hashes ^= hashes >> 32
    hashes *= _HASH_FACTOR
    return hashes


class _TokenBlock:
    """A stored block as a flat array of token codes with per-text offsets."""

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        self.number = row["block"][0].as_py()
        self.codes = to_code_matrix(row["codes"], 1).ravel()
        self.offsets = arrays.lengths_to_offsets(row["sizes"][0].values.to_numpy())

    def windows(self, length: int) -> np.ndarray:
        """Return the n-gram of the given length ending at each token. Every text is preceded by `END_TOKEN`."""
        padded = np.concatenate([self.codes[-1:].repeat(length - 1), self.codes])
        return np.lib.stride_tricks.sliding_window_view(padded, length)

    def inside(self, length: int) -> np.ndarray:
        """Return a mask of the windows that start no earlier than the `END_TOKEN` preceding their text."""
        mask = np.ones(len(self.codes) + length, bool)
        mask[self.offsets[:-1, None] + np.arange(length - 2)] = False
        return mask[: len(self.codes)]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _build_schema(first_field: StructField, remaining_ddl: str) -> StructType:
    return StructType([first_field, *StructType.fromDDL(remaining_ddl)])


def _token_count(blocks: DataFrame) -> int:
    return (
        blocks.select(F.explode("sizes").alias("size")).agg(F.sum("size")).first()[0]
        or 0
    )


def _bucket_count(blocks: DataFrame, n_sequences: int) -> int:
    return max(
        task_count(blocks.sparkSession), n_sequences // _SEQUENCES_PER_BUCKET + 1
    )


def _frequency_cutoff(words: DataFrame, top_n: int) -> int:
    """Return the count of the word ranked `top_n` + 1, or 0 if there is none. At most `top_n` words exceed it."""
    # Safe to collect: n tokens produce only about sqrt(n) distinct counts.
    for count, ties in sorted(
        words.groupBy("count").agg(F.count("*").alias("ties")).collect(), reverse=True
    ):
        top_n -= ties
        if top_n < 0:
            return count
    return 0


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches into block-sized chunks of `text`, each with a block ID that is unique across tasks."""
    block_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        start = 0
        for texts in arrays.chunks([batch["text"]], _BLOCK_BYTES):
            yield block_id, batch.slice(start, len(texts))
            block_id, start = block_id + 1, start + len(texts)
    # The worker's next task may use NumPy, which cannot reuse memory held by Arrow's pool.
    pa.default_memory_pool().release_unused()


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the token count per text, the dictionary of distinct tokens, and each token's dictionary index."""
    # A trailing space makes the split emit `END_TOKEN`.
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = tokens.flatten().dictionary_encode()
    return (
        tokens.value_lengths().to_numpy(),
        encoded.dictionary,
        encoded.indices.to_numpy(),
    )


def _word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(
            xxhash.xxh32_intdigest,
            words.cast(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        np.uint32,
    )


def _lookup_words(words: pa.Array, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Look up words in a table sorted by `hash` and return the word indices and row indices of the matches.

    On a hash collision, only the first row with that hash can match.
    """
    hashes = _word_hashes(words)
    word_indices = np.argsort(hashes)
    row_indices = np.searchsorted(table["hash"].to_numpy(), hashes[word_indices])
    word_indices = word_indices[row_indices < len(table)]
    row_indices = row_indices[row_indices < len(table)]
    is_match = np.asarray(
        pc.equal(words.take(word_indices), table["word"].take(row_indices)), bool
    )
    return word_indices[is_match], row_indices[is_match]


def _encode_with_local_vocabulary(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks whose codes index into a block-local dictionary, `words`."""
    for block_id, chunk in _iter_chunks(batches):
        sizes, words, tokens = _tokenize(chunk["text"])
        row = {
            "block": [block_id],
            "sizes": _singleton_list_array(sizes),
            "codes": _singleton_binary_array(tokens),
        }
        counts = np.bincount(tokens).astype(np.uint32)
        yield pa.record_batch(
            row
            | {
                "words": pc.binary_join(_singleton_list_array(words), " "),
                "counts": _singleton_binary_array(counts),
            }
        )


def _partition_words(
    n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per block and hash bucket, with its `words` and their (local index, count) `records`."""
    for row in _iter_rows(batches):
        words = pc.split_pattern(row["words"], " ").flatten()
        order, nonempty_buckets, offsets = _sort_by_bucket(
            _word_hashes(words) % n_buckets
        )
        records = np.column_stack(
            [order.astype(np.uint32), to_code_matrix(row["counts"], 1).ravel()[order]]
        )
        joined_words = pc.binary_join(
            arrays.to_list_array(words.take(order), offsets), " "
        )
        requests = pa.record_batch(
            {
                "bucket": nonempty_buckets,
                "words": joined_words,
                "records": _rows_to_binary(records, offsets),
            }
        )
        yield _with_labels(requests, asker=row["block"][0].as_py())


def _assign_word_codes(rows: pa.Table, n_buckets: int) -> pa.Table:
    """Return a bucket's vocabulary rows, followed by (local index, global code) `records` per requesting block."""
    encoded = (
        pc.split_pattern(rows["words"].combine_chunks(), " ")
        .flatten()
        .dictionary_encode()
    )
    word_indices, (local_indices, counts) = (
        encoded.indices.to_numpy(),
        to_code_matrix(rows["records"], 2).T,
    )
    word_ids = (
        np.arange(len(encoded.dictionary)) * n_buckets
        + rows["bucket"][0].as_py()
        + _UNKNOWN_CODE
        + 1
    )
    if word_ids[-1] >= 256**CODE_BYTES:
        raise ValueError(
            f"the texts have more distinct words than {CODE_BYTES} bytes can tell apart"
        )
    codes = word_ids.astype(np.uint32)
    sequences = _rows_to_binary(codes[:, None], np.arange(len(codes) + 1))
    words = {
        "word": encoded.dictionary,
        "count": np.bincount(word_indices, counts).astype(np.int64),
        "sequence": sequences,
    }
    records = _rows_to_binary(
        np.column_stack([local_indices, codes[word_indices]]),
        _record_offsets(rows["records"], 2),
    )
    responses = pa.table({"asker": rows["asker"], "records": records})
    return pa.concat_tables([pa.table(words), responses], promote_options="default")


def _remap_to_global_codes(row: pa.Table, responses: pa.Table) -> pa.Table:
    """Replace a block's local codes with global vocabulary codes."""
    local_indices, codes = to_code_matrix(responses["records"], 2).T
    remapped = _scatter(codes, local_indices, len(local_indices))[
        _TokenBlock(row).codes
    ]
    return row.select(["block", "sizes"]).append_column(
        "codes", _singleton_binary_array(remapped)
    )


def _encode_frequent_words(
    frequent_words: pa.Table, sum_cols: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield blocks with only the frequent words encoded. `gaps` holds each remaining token's index into `rare`."""
    frequent_codes = to_code_matrix(frequent_words["sequence"], 1).ravel()
    for block_id, chunk in _iter_chunks(batches):
        sizes, words, tokens = _tokenize(chunk["text"])
        word_indices, row_indices = _lookup_words(words, frequent_words)
        word_codes = _scatter(frequent_codes[row_indices], word_indices, len(words))
        codes = word_codes[tokens]
        is_rare = word_codes == _UNKNOWN_CODE
        rare_indices = (np.cumsum(is_rare) - 1)[tokens[codes == _UNKNOWN_CODE]].astype(
            np.uint32
        )
        row = {
            "ids": _singleton_list_array(chunk["id"]),
            "block": [block_id],
            "sizes": _singleton_list_array(sizes),
            "codes": _singleton_binary_array(codes),
        }
        for name in sum_cols:
            values = _scatter(
                frequent_words[name].to_numpy()[row_indices], word_indices, len(words)
            )[tokens]
            row[name] = _singleton_list_array(
                np.add.reduceat(values, arrays.lengths_to_offsets(sizes)[:-1])
            )
        yield pa.record_batch(
            row
            | {
                "rare": _singleton_list_array(words.filter(is_rare)),
                "gaps": _singleton_binary_array(rare_indices),
            }
        )


def _encode_rare_words(
    row: pa.Table, words: pa.Table, sum_cols: Sequence[str]
) -> pa.Table:
    """Fill in the codes of a block's in-vocabulary rare words and update the per-text sums."""
    block = _TokenBlock(row)
    rare_indices = to_code_matrix(row["gaps"], 1).ravel()
    word_indices = words["place"].to_numpy()
    codes = block.codes.copy()
    missing_positions = np.flatnonzero(block.codes == _UNKNOWN_CODE)
    codes[missing_positions] = _scatter(
        to_code_matrix(words["sequence"], 1).ravel(), word_indices, len(rare_indices)
    )[rare_indices]
    text_indices = np.searchsorted(block.offsets, missing_positions, "right") - 1
    columns = {name: row[name] for name in ("ids", "block", "sizes")} | {
        "codes": _singleton_binary_array(codes)
    }
    for name in sum_cols:
        sums = row[name][0].values.to_numpy()
        values = _scatter(words[name].to_numpy(), word_indices, len(rare_indices))[
            rare_indices
        ]
        columns[name] = _singleton_list_array(
            sums + np.bincount(text_indices, values, len(sums))
        )
    return pa.table(columns)


def _lookup_bucket_gains(asked: pa.Table, held: pa.Table) -> pa.Table:
    """Look up requested n-grams (`asked`) in a bucket's entries (`held`), returning nonzero-gain records per block."""
    if not len(asked) or not len(held):
        return asked.select(["asker", "length", "records"]).slice(0, 0)
    length = asked["length"][0].as_py()
    keys = to_code_matrix(asked["records"], length)
    gains = _sum_gains_by_key(keys, to_code_matrix(held["records"], length + 2))
    match_indices = np.flatnonzero(gains)
    offsets = _record_offsets(asked["records"], length)
    records = _rows_to_binary(
        _pack_records(keys[match_indices], gains[match_indices]),
        np.searchsorted(match_indices, offsets),
    )
    return asked.select(["asker", "length"]).append_column("records", records)


def _sum_gains_by_key(keys: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Sum the gains of the matching records for each row of `keys`."""
    # Prefilter by hash prefix: only keys that share one with a record need a full comparison.
    prefix_bits = (8 * len(records) + 1).bit_length()
    has_prefix = np.zeros(1 << prefix_bits, bool)
    has_prefix[(hash_rows(records[:, :-2]) >> 64 - prefix_bits).view(np.int64)] = True
    is_candidate = has_prefix[(hash_rows(keys) >> 64 - prefix_bits).view(np.int64)]
    unique_keys, inverse = _unique_rows(
        np.concatenate([records[:, :-2], _take_rows(keys, is_candidate)])
    )
    sums = np.bincount(
        inverse[: len(records)],
        records[:, -2:].ravel().view(np.float64),
        len(unique_keys),
    )
    gains = np.zeros(len(keys))
    gains[is_candidate] = sums[inverse[len(records) :]]
    return gains


def _take_rows(keys: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return `keys[mask]`, gathering column by column for speed."""
    indices = np.flatnonzero(mask)
    return np.column_stack([codes[indices] for codes in keys.T])


def _unique_rows(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows and the inverse indices that map each input row to one of them.

    Sorting hashes with the row index in their low bits is many times faster than row-wise `np.unique`.
    """

    def mark_run_starts(rows: np.ndarray) -> np.ndarray:
        is_run_start = np.arange(len(rows)) == 0
        for codes in rows.T:
            is_run_start[1:] |= codes[1:] != codes[:-1]
        return is_run_start

    index_bits = len(keys).bit_length()
    sort_keys = hash_rows(keys) >> index_bits << index_bits | np.arange(
        len(keys), dtype=np.uint64
    )
    sort_keys.sort()
    order = (sort_keys & (1 << index_bits) - 1).view(np.int64)
    hashes = sort_keys >> index_bits
    sorted_rows = keys.take(order, axis=0)
    is_first = mark_run_starts(sorted_rows)
    # Resolve hash collisions by sorting the colliding rows by their codes.
    for colliding_hash in np.unique(
        hashes[1:][is_first[1:] & (hashes[1:] == hashes[:-1])]
    ):
        run = slice(
            hashes.searchsorted(colliding_hash),
            hashes.searchsorted(colliding_hash, "right"),
        )
        run_order = np.lexsort(sorted_rows[run].T)
        order[run], sorted_rows[run] = (
            order[run][run_order],
            sorted_rows[run][run_order],
        )
        is_first[run] = mark_run_starts(sorted_rows[run])
    return sorted_rows.compress(is_first, axis=0), _scatter(
        np.cumsum(is_first, dtype=np.int32) - 1, order, len(keys)
    )


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hash_rows(keys) >> 32) * n_buckets >> 32).view(np.int64)


def _pack_by_bucket(
    keys: np.ndarray, n_buckets: int, values: np.ndarray | None = None
) -> pa.RecordBatch:
    """Pack n-grams and their optional values into one row of `records` per non-empty `bucket`."""
    order, nonempty_buckets, offsets = _sort_by_bucket(_assign_buckets(keys, n_buckets))
    records = (keys if values is None else _pack_records(keys, values)).take(
        order, axis=0
    )
    return pa.record_batch(
        {"bucket": nonempty_buckets, "records": _rows_to_binary(records, offsets)}
    )


def _sort_by_bucket(
    bucket_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort items by bucket, the n non-empty buckets, and their n + 1 offsets."""
    sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(sizes)
    return (
        np.argsort(bucket_ids, kind="stable"),
        nonempty_buckets,
        arrays.lengths_to_offsets(sizes[nonempty_buckets]),
    )


def _record_offsets(binaries: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return the n + 1 row offsets that delimit a column's n values in its `to_code_matrix` output."""
    return arrays.lengths_to_offsets(pc.binary_length(binaries).to_numpy()) // (
        width * CODE_BYTES
    )


def _pack_records(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Append the raw bytes of each value to its row of codes."""
    return np.hstack(
        [keys, values.view(np.uint32).reshape(-1, values.itemsize // CODE_BYTES)]
    )


def _with_labels(batch: pa.RecordBatch, **labels: int) -> pa.RecordBatch:
    for name, label in labels.items():
        batch = batch.append_column(name, pa.repeat(label, len(batch)))
    return batch


def _scatter(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    """Return an array with `values` at `indices` and zeros elsewhere."""
    result = np.zeros(size, values.dtype)
    result[indices] = values
    return result


def _rows_to_binary(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the row ranges delimited by n + 1 offsets into n binary values."""
    return arrays.to_binary_array(
        rows.ravel(), offsets * rows.shape[1] * CODE_BYTES
    ).cast(pa.binary())


def _singleton_binary_array(codes: np.ndarray) -> pa.Array:
    return _rows_to_binary(codes[:, None], np.array([0, len(codes)]))


def _singleton_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return arrays.to_list_array(values, np.array([0, len(values)]))
