"""Group near-duplicate documents by exact, tiled comparison of 64-bit SimHash fingerprints.

A tile holds a bounded number of distinct fingerprints with the same popcount. Hamming distances between two
tiles are computed with XOR and bit counts in NumPy. Fingerprints within the Hamming radius differ in popcount
by at most that radius, so tile pairs with a larger difference are pruned.

The remaining tile pairs would still grow quadratically with the corpus. Fingerprints are therefore first
assigned to buckets of several thousand, such that any two within the radius share a bucket, and tiles are paired
only within a bucket. Neither step misses a match. Tasks return spanning forests instead of all pairs in a group.
"""

import math
from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwake.llm import arrays
from wattwake.llm.columns import row_key, temp_column_name, text_or_empty
from wattwake.operators.components import (
    connected_components,
    local_connected_components,
)
from wattwake.operators.lookups import lookup_join
from wattwake.sources.storage import stage

HASH_SEED = 42
_BITS = 64
# Each fingerprint is replicated once per layout (bucket mask), so shuffle size grows with the number of layouts.
_MAX_LAYOUTS = 130
# Rows of one tile compared against the other tile per batch, sized to fit in the CPU cache.
_COMPARE_BATCH_ROWS = 64
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_CELL_KEY = ["layout", "sheet", "ones"]


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash of a text as a signed long.

    Words are split on ASCII whitespace, and A-Z are lowercased. A shingle is `shingle_words` consecutive words
    joined by spaces, or all words if there are fewer. A bit is 1 if it is set in the XXH64 of more than half the
    shingles, including duplicates. Ties therefore give 0, and a text without words has fingerprint 0.
    """
    schema = pa.struct([("bits", pa.int64())])
    return arrays.map_text_chunks(
        text,
        lambda texts: {"bits": _compute_fingerprints(texts, shingle_words)},
        schema,
    )["bits"]


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    **options,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the minimum id in its connected component.

    `options` are passed to `link_fingerprints`. Null and empty texts have fingerprint 0 and are matched normally.
    Texts are never truncated. Duplicate rows each get a result, and rows with a null id get their group's
    `component_id`, if it has one. Other columns are ignored, and empty input produces empty output.
    """
    rows = _assign_groups(docs, id_col, text_col, shingle_words, options)
    groups = (
        rows.groupBy("root")
        .agg(F.min("id").alias("least"), F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    return lookup_join(rows, stage(groups), ["root"]).select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.coalesce("least", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    **options,
) -> DataFrame:
    """Deduplicate to one row per `near_duplicate_groups` group, preserving the original columns.

    The row with the minimum id is kept, with null ids ordered last. If that row has duplicates, one copy is kept.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    rows = _assign_groups(docs, id_col, text_col, shingle_words, options)
    canonical_key = F.min(F.struct(F.col("id").isNull(), "id", "key"))["key"]
    canonical_keys = (
        rows.groupBy("root").agg(canonical_key.alias(key_col)).select(key_col)
    )
    matched = docs.withColumn(key_col, row_key(id_col, text_col)).join(
        canonical_keys, key_col, "left_semi"
    )
    window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    return (
        matched.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(key_col, rank_col)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    *,
    radius: int = 4,
    tile_size: int = 2048,
    sheet_size: int = 8192,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within Hamming distance `radius`.

    The input has one column, `fingerprint`. `tile_size` and `sheet_size` (the target bucket size) tune
    performance and do not affect connectivity.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"the radius must be from 0 to {_BITS - 1} bits")
    distinct = stage(fingerprints.distinct())
    tiles = stage(
        _build_tiles(
            distinct,
            choose_bucket_masks(distinct.count(), radius, sheet_size),
            tile_size,
        )
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                batch["left"].to_pylist(), batch["right"].to_pylist(), strict=True
            )
            edges = [
                _compare_tiles(_unpack_tile(left), _unpack_tile(right), radius)
                for left, right in pairs
            ]
            a, b = _spanning_forest(np.concatenate(edges, axis=1)).view(np.int64)
            yield pa.record_batch({"a": a, "b": b})

    return _candidate_tile_pairs(tiles, radius).mapInArrow(
        compare_batches, "a long, b long"
    )


def choose_bucket_masks(n_fingerprints: int, radius: int, sheet_size: int) -> list[int]:
    """Return bit masks, as signed longs, such that any two fingerprints within the radius match under at least one.

    Each mask defines a layout, in which a fingerprint's masked bits are its bucket key. `radius` differing bits
    leave at least `k` of `radius + k` disjoint blocks unchanged, so every combination of `k` blocks forms a mask.
    The width and number of blocks are the smallest that give buckets of about `sheet_size` fingerprints.
    """
    target_bits = max(math.ceil(math.log2(max(n_fingerprints, 1) / sheet_size)), 0)
    blocks_per_mask = next(
        k
        for k in count(1)
        if k * (_BITS // (radius + k)) >= target_bits
        or math.comb(radius + k + 1, radius) > _MAX_LAYOUTS
        or radius + k == _BITS
    )
    width = min(
        math.ceil(target_bits / blocks_per_mask), _BITS // (radius + blocks_per_mask)
    )
    blocks = [
        ((1 << width) - 1) << (index * width)
        for index in range(radius + blocks_per_mask)
    ]
    masks = sorted({sum(subset) for subset in combinations(blocks, blocks_per_mask)})
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = arrays.split_words(texts, arrays.ASCII_SPACES)
    n_words = np.diff(words.text_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    shingle_offsets = arrays.lengths_to_offsets(n_shingles)
    rows = arrays.parent_indices(shingle_offsets)
    first_words = np.arange(len(rows)) + (words.text_offsets - shingle_offsets)[rows]
    starts = words.offsets[first_words]
    ends = words.offsets[first_words + np.minimum(n_words, shingle_words)[rows]] - 1

    joined = words.joined
    shingles = [
        joined[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingles)
    )
    # A per-text histogram of byte values gives eight bit counts at a time.
    bit_counts = [
        np.bincount(rows * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _assign_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, options: dict
) -> DataFrame:
    """Return each row's `id`, `key`, `fingerprint` and `root`, the representative fingerprint of its component."""
    fingerprint_expr = fingerprint(text_or_empty(text_col), shingle_words).alias(
        "fingerprint"
    )
    rows = stage(
        docs.select(
            F.col(id_col).alias("id"),
            row_key(id_col, text_col).alias("key"),
            fingerprint_expr,
        )
    )
    roots = connected_components(
        link_fingerprints(rows.select("fingerprint"), **options)
    )
    root_lookup = stage(roots.withColumnRenamed("node", "fingerprint"))
    return lookup_join(rows, root_lookup, ["fingerprint"]).withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _build_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Hash-partition the fingerprints of each (layout, bucket, popcount) cell into `parts` packed tiles."""
    buckets = F.array(
        *[F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")) for mask in masks]
    )
    bucketed = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.posexplode(buckets).alias("layout", "sheet"),
    )
    oversized = (
        bucketed.groupBy(*_CELL_KEY)
        .agg(F.ceil(F.count("*") / tile_size).alias("parts"))
        .where(F.col("parts") > 1)
    )
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    return (
        lookup_join(bucketed, stage(oversized), _CELL_KEY)
        .groupBy(*_CELL_KEY, part.alias("part"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .withColumn(
            "members", F.unhex(F.array_join(F.transform("members", hex_digits), ""))
        )
    )


def hex_digits(bits: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def _unpack_tile(tile: bytes) -> np.ndarray:
    return np.frombuffer(tile, ">u8").astype(np.uint64)


def _candidate_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Pair each tile with itself, and once with every tile in its bucket whose popcount is within the radius.

    Pairs are generated from the tile keys alone. Members are then joined on each side's full key, which spreads
    the work for a skewed cell over as many tasks as it has tiles.
    """
    tile_keys = tiles.drop("members")
    probe_keys = tile_keys.withColumn(
        "other_ones", F.explode(F.sequence("ones", F.col("ones") + radius))
    )
    renames = {"ones": "other_ones", "part": "other_part", "members": "right"}
    pairs = probe_keys.join(
        tile_keys.withColumnsRenamed(renames), ["layout", "sheet", "other_ones"]
    ).where(
        (F.col("other_ones") > F.col("ones")) | (F.col("other_part") >= F.col("part"))
    )
    return (
        pairs.join(tiles.withColumnRenamed("members", "left"), [*_CELL_KEY, "part"])
        .join(
            tiles.withColumnsRenamed(renames).hint("shuffle_hash"),
            ["layout", "sheet", "other_ones", "other_part"],
        )
        .select("left", "right")
    )


def _compare_tiles(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Return a (2, n) edge array with the same connected components as the pairs within the radius."""
    within_radius = np.empty((len(left), len(right)), bool)
    for start in range(0, len(left), _COMPARE_BATCH_ROWS):
        batch = slice(start, start + _COMPARE_BATCH_ROWS)
        np.less_equal(
            np.bitwise_count(left[batch, None] ^ right),
            radius,
            out=within_radius[batch],
        )
    rows, columns = np.divmod(np.flatnonzero(within_radius), len(right))
    nodes = np.concatenate([left, right])
    roots = nodes[local_connected_components(len(nodes), rows, columns + len(left))]
    return np.stack([nodes, roots])[:, nodes != roots]


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce the edges to one from each non-root fingerprint to the minimum fingerprint in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[local_connected_components(len(nodes), *endpoints.reshape(2, -1))]
    return np.ascontiguousarray(np.stack([nodes, roots])[:, nodes != roots])
