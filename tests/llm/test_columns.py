"""Test the shared array expressions against pure Python equivalents."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from tests.llm.corpus import table
from wattwake.llm.columns import (
    extract_substrings,
    merge_overlapping_spans,
    running_totals,
)

SPANS_SCHEMA = "spans array<struct<start:long,end:long>>"


def test_running_totals_carry_across_blocks(spark):
    rng = random.Random(1)
    arrays = [
        [rng.randrange(100) for _ in range(size)]
        for size in (0, 1, 255, 256, 257, 512, 3000)
    ]
    df = table(spark, [(values,) for values in arrays], "numbers array<int>")
    assert [
        row[0] for row in df.select(running_totals(F.col("numbers"))).collect()
    ] == [list(accumulate(values)) for values in arrays]


def test_extract_substrings_uses_code_point_offsets_and_preserves_byte_order_marks(
    spark,
):
    text = "\N{BYTE ORDER MARK}a😀é\N{BYTE ORDER MARK}z"
    spans = [
        (start, end)
        for start in range(len(text) + 1)
        for end in range(start, len(text) + 1)
    ]
    df = table(spark, [(text, spans)], f"text string, {SPANS_SCHEMA}")
    assert df.select(extract_substrings(F.col("text"), F.col("spans"))).first()[0] == [
        text[a:b] for a, b in spans
    ]


def test_merges_overlapping_but_not_adjacent_spans(spark):
    df = table(
        spark,
        [([(20, 22), (0, 10), (2, 3), (5, 6), (9, 12), (12, 14), (20, 22)],), ([],)],
        SPANS_SCHEMA,
    )
    merged, empty_result = (
        row[0] for row in df.select(merge_overlapping_spans(F.col("spans"))).collect()
    )
    assert [(group["first"].start, group["last"].end) for group in merged] == [
        (0, 12),
        (12, 14),
        (20, 22),
    ]
    assert empty_result == []
