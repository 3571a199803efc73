"""Test SimHash fingerprints against a Python reference, and clusters against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from wattwake.llm import queries, simhash


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0"
        + "".join(
            "01"[2 * bits.count("1") > len(hashes)]
            for bits in zip(*hashes, strict=True)
        ),
        2,
    )


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a].update(components[b])
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def reference_clusters(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    cluster_ids = reference_connected_components(list(fingerprints), edges)
    return {
        doc_id: (fingerprints[doc_id], cluster_ids[doc_id]) for doc_id in fingerprints
    }


def flip_random_bits(rng: random.Random, bits: int, n_flips: int) -> int:
    return bits ^ sum(1 << position for position in rng.sample(range(64), n_flips))


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("tile_size, sheet_size", [(2048, 8192), (7, 8192), (5, 40)])
def test_tiled_comparison_matches_brute_force_components(
    strained_spark, tile_size, sheet_size
):
    rng = random.Random(6)
    centre, fingerprints = rng.getrandbits(64), {0, 15, 31 << 8, 2**64 - 1, 2**64 - 16}
    fingerprints |= {
        flip_random_bits(rng, centre, rng.randint(1, 3)) for _ in range(300)
    }
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(bits := flip_random_bits(rng, bits, rng.choice([4, 4, 5])))
    all_edges = [
        (to_signed_int64(a), to_signed_int64(b))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= 4
    ]
    nodes = [to_signed_int64(bits) for bits in fingerprints]
    fingerprints_df = table(
        strained_spark, [(bits,) for bits in nodes], "fingerprint long"
    )
    edges = simhash.link_fingerprints(
        fingerprints_df, tile_size=tile_size, sheet_size=sheet_size
    ).collect()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, all_edges)
    assert len(edges) < len(all_edges) / 4


@pytest.mark.parametrize("fingerprints", [0, 10**4, 10**7, 10**9, 10**11, 10**15])
def test_similar_fingerprints_share_a_bucket_at_any_scale(fingerprints):
    rng = random.Random(7)
    masks = simhash.choose_bucket_masks(fingerprints, 4, 8192)
    for _ in range(3000):
        differing_bits = flip_random_bits(rng, 0, 4)
        assert any(not differing_bits & mask for mask in masks)
    assert len(masks) <= 130


def test_edge_case_texts_match_reference(spark):
    long_text = prose(random.Random(8), 160_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A  B\nC",
        "a b c d",
        "a b c d e",
        long_text,
        f"{long_text} end",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "fingerprint", "root", "id", "key"
    )
    rows = simhash.near_duplicate_groups(docs_df.union(docs_df)).collect()
    expected = reference_clusters(dict(enumerate(texts)))
    assert sorted(
        (doc_id, bits % 2**64, cluster_id) for doc_id, bits, cluster_id in rows
    ) == sorted(2 * [(doc_id, *result) for doc_id, result in expected.items()])
    assert expected[len(texts) - 1][1] == len(texts) - 2


def test_handles_skew_from_one_large_duplicate_cluster(strained_spark):
    rng = random.Random(25)
    repeated_text = prose(rng, 400)
    texts = (
        [prose(rng, 30) for _ in range(40)]
        + [repeated_text] * 100
        + [f"{repeated_text} {n}" for n in range(40)]
    )
    rows = simhash.near_duplicate_groups(documents(strained_spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {
        doc_id: (bits % 2**64, cluster_id) for doc_id, bits, cluster_id in rows
    } == reference_clusters(dict(enumerate(texts)))


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (5, "same text"),
        (3, "SAME text"),
        (3, "SAME text"),
        (None, "same text"),
        (None, "alone"),
        (5, "other"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "key", "root"
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted(row[1::-1] for row in deduped_df.collect()) == [
        ("SAME text", 3),
        ("alone", None),
        ("other", 5),
    ]
    assert simhash.drop_near_duplicates(docs_df.limit(0)).collect() == []


def test_corpus_clusters_match_brute_force(spark, corpus_dir, corpus):
    expected = reference_clusters(
        {doc["doc_id"]: doc["text"] for doc in corpus["documents"]}
    )
    rows = collect_by_id(queries.near_duplicate_components(spark, corpus_dir))
    assert {doc_id: row[1:] for doc_id, row in rows.items()} == {
        doc_id: (f"{bits:016x}", cluster_id)
        for doc_id, (bits, cluster_id) in expected.items()
    }
