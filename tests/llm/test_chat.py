"""Test lossless chat formatting round trips and flattening of typed content parts. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    table,
    with_conflicting_columns,
)
from wattwake.llm import chat

TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"


def text(value: str | None) -> dict:
    return {"kind": "text", "text": value}


def parse_conversations(formatted_df):
    turns = chat.parse_turns(F.col("formatted"))
    loss = chat.extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    return {
        row.conv_id: row
        for row in formatted_df.withColumns({"turns": turns, "loss": loss}).collect()
    }


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(21)
    fragments = [
        *"<|\\>\n😀 ",
        "<|im_end|>\n",
        "<|im_start|>",
        "|im_end|>",
        "<|newline|>",
        "<|image_1|>",
    ]

    def fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 5)))

    def fuzz_turn() -> tuple[str, list[str]]:
        return rng.choice(["user", "assistant", fuzz_text()]), [
            fuzz_text() for _ in range(rng.randint(0, 3))
        ]

    conversations = [
        [fuzz_turn() for _ in range(n_turns)]
        for n_turns in [*rng.choices(range(1, 6), k=200), 700]
    ]
    conversations.append([("assistant", [*EDGE_CASE_TEXTS, "long é " * 200_000])])
    rows = [
        (conv_id, turn, role, [text(part) for part in parts])
        for conv_id, turns in enumerate(conversations)
        for turn, (role, parts) in enumerate(turns)
    ]
    formatted_df = chat.format_conversations(
        table(spark, rng.sample(rows, len(rows)), TURNS_SCHEMA)
    )
    assert_no_python_udfs(formatted_df)
    parsed = parse_conversations(formatted_df)
    for conv_id, turns in enumerate(conversations):
        expected = [
            (role, "".join(part or "" for part in parts)) for role, parts in turns
        ]
        assert list(map(tuple, parsed[conv_id].turns)) == expected
        assert parsed[conv_id].loss == "".join(
            content for role, content in expected if role == "assistant"
        )
        assert (
            parsed[conv_id].formatted.count("<|im_start|>") == len(turns)
            and "<|image" not in parsed[conv_id].formatted
        )


def test_attachments_become_numbered_placeholders(spark):
    question = [
        text("Compare "),
        {"kind": "image", "uri": "a.png", "width": 56, "height": 29},
        {"kind": "audio", "uri": "b.wav", "seconds": 1.5},
        {"kind": "document", "uri": "c.pdf", "pages": 2},
    ]
    answer = [
        text("See "),
        {"kind": "image"},
        None,
        {"kind": "audio", "seconds": float("nan")},
    ]
    answer += [{"kind": "smell"}, text(".")]
    turns = table(
        spark, [(1, 1, "assistant", answer), (1, 0, "user", question)], TURNS_SCHEMA
    )
    row = chat.format_conversations(turns).first()
    assert row.formatted == (
        "<|im_start|>user\nCompare <|image_1|><|audio_2|><|document_3|><|im_end|>\n"
        "<|im_start|>assistant\nSee <|image_4|><|audio_5|><|attachment_6|>.<|im_end|>\n"
    )
    assert [(att.uri, att.tokens) for att in row.attachments] == [
        ("a.png", 4),
        ("b.wav", 38),
        ("c.pdf", 512),
        (None, 256),
        (None, 750),
        (None, 1),
    ]
    assert all(
        row.formatted[att.start : att.end] == f"<|{att.kind}_{att.number}|>"
        for att in row.attachments
    )
    assert row.attachment_tokens == 1561
    assert [row.formatted[start:end] for start, end in row.loss_spans] == ["See ", "."]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 1, None, None), (None, 0, "system", "first")]
    turns = table(spark, rows, "conv_id long, turn long, role string, text string")
    turns = with_conflicting_columns(
        turns.withColumn("parts", chat.text_parts(F.col("text"))), "formatted", "turns"
    )
    assert list(
        map(tuple, parse_conversations(chat.format_conversations(turns))[None].turns)
    ) == [
        ("system", "first"),
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert chat.format_conversations(turns.limit(0)).collect() == []


@pytest.mark.parametrize(
    "numbering",
    [lambda n: n, lambda n: n // 50, lambda n: None],
    ids=["own", "tied", "null"],
)
def test_skewed_conversation_splits_losslessly_into_bounded_segments(
    spark, strained_spark, numbering
):
    def make_parts(n: int) -> list[dict] | None:
        return (
            [text(f"é<|{n}"), *[{"kind": "image", "uri": f"{n}.png"}] * (n % 3)]
            if n % 10
            else None
        )

    rows = [
        (1, numbering(n), "assistant" if n % 2 else "user", make_parts(n))
        for n in range(600)
    ]
    rows += [(conv_id, 0, "user", make_parts(conv_id)) for conv_id in range(2, 200)]
    expected = parse_conversations(
        chat.format_conversations(table(spark, rows, TURNS_SCHEMA))
    )[1]
    result = chat.format_conversations(
        table(strained_spark, rows[::-1], TURNS_SCHEMA), segment_bytes=2000
    ).collect()
    segments = sorted(row for row in result if row.conv_id == 1)
    assert [row.segment for row in result if row.conv_id != 1] == [0] * 198
    assert len(segments) > 20 and max(len(row.formatted) for row in segments) < 2000
    assert "".join(row.formatted for row in segments) == expected.formatted

    def get_loss_texts(row) -> list[str]:
        return [row.formatted[start:end] for start, end in row.loss_spans]

    def get_attachments(row) -> list[tuple]:
        return [
            (att.number, att.uri, row.formatted[att.start : att.end])
            for att in row.attachments
        ]

    assert [
        loss_text for row in segments for loss_text in get_loss_texts(row)
    ] == get_loss_texts(expected)
    assert [att for row in segments for att in get_attachments(row)] == get_attachments(
        expected
    )
