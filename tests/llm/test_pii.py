"""Test PII seed spans against a Python reference, and pattern bootstrapping. All identifiers are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from wattwake.llm import pii, queries

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(char) for char in value if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_seed_spans_match_reference(spark):
    rng = random.Random(18)
    fragments = [
        *"x@.- _😀",
        "a@b.c",
        "+1",
        "(2)",
        "10.0.0.1",
        "256",
        "007",
        "4111 1111 1111 1111",
        "5550199",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "0" * 30 + "1.2.3.4",
        "9" * 400 + ".1.1.1",
    ]
    spans_df = documents(spark, texts).withColumn(
        "spans", pii.find_seed_spans(F.coalesce("text", F.lit("")))
    )
    assert all(
        list(map(tuple, row.spans)) == reference_spans(row.text)
        for row in spans_df.collect()
    )
    assert {kind for text in texts for kind, _, _ in reference_spans(text)} == set(
        PII_PATTERNS
    )


def test_redaction_scales_to_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 150_000,
        "x@" + "y." * 100_000 + "z",
        "é a@b.example " * 20_000,
    ]
    rows = collect_by_id(pii.redact_personal_data(documents(spark, texts)))
    assert [rows[n].text for n in range(5)] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_bootstrapping_discovers_new_formats_iteratively(either_spark):
    """Learn `reach me` from the seeds, then `badge` from the member IDs it finds. `the` and `order` are not learned."""
    rng = random.Random(19)
    lines = [f"Reach me: user{n}@mail.example" for n in range(30)] + [
        f"the 10.0.0.{n}" for n in range(30)
    ]
    lines += [f"reach me MB-{n}000" for n in range(6)] + [
        f"Badge #mb-{n}000" for n in range(6)
    ]
    lines += (
        [f"order {n}00-17" for n in range(10, 40)]
        + ["order 10.9.9.9", "the 555-0100"]
        + ["copied 10.1.1.1"] * 20
    )
    lines += ["copied 555-0111", "badge ZX-4455-9", "far from any cue ZX-4455-9"]
    texts = [
        f"{prose(rng, 5)} {line} {prose(rng, 5)}{' the end' * 3}" for line in lines
    ]
    docs = with_conflicting_columns(
        documents(either_spark, texts), "pii_spans", "key", "value"
    )

    spans_df = pii.find_personal_data(docs)
    assert_no_python_udfs(spans_df)
    discovered = []
    for row in spans_df.collect():
        assert [
            tuple(span) for span in row.pii_spans if span.kind != pii.DISCOVERED_KIND
        ] == reference_spans(row.text)
        discovered += [
            row.text[start:end]
            for kind, start, end in row.pii_spans
            if kind == pii.DISCOVERED_KIND
        ]
    member_ids = [f"{prefix}-{n}000" for n in range(6) for prefix in ("MB", "mb")]
    assert sorted(discovered) == sorted(member_ids + ["ZX-4455-9"] * 2)


def test_learn_patterns_returns_readable_patterns(spark):
    docs = documents(
        spark,
        [f"write to u{n}@mail.example" for n in range(9)] + ["to be or not to be"] * 30,
    )
    patterns = pii.learn_patterns(docs, pii.BootstrapConfig(seed_cues=()))
    assert [tuple(row) for row in patterns.collect()] == [
        ("before", "write to", 9, 0.9)
    ]


def test_seed_cue_bootstraps_additional_patterns(spark):
    texts = [f"{cue}=xk{n}-made-up" for cue in ("Password", "pwd") for n in range(6)]
    rows = collect_by_id(
        pii.redact_personal_data(
            documents(spark, [*texts, "pwd: other-9", "a token of thanks"])
        )
    )
    assert [rows[n].text for n in (0, 12, 13)] == [
        "Password=[IDENTIFIER]",
        "pwd: [IDENTIFIER]",
        "a token of thanks",
    ]


def test_single_cue_match_does_not_flag_common_number_as_pii(spark):
    docs = documents(
        spark,
        [
            "as a token 1000000 thanks",
            *[f"chapter {n} sold 1000000 copies" for n in range(9)],
        ],
    )
    assert not any(row.pii_spans for row in pii.find_personal_data(docs).collect())


def test_single_cue_match_flags_repeated_secret_and_number_in_duplicate_documents(
    spark,
):
    # Both secrets are synthetic test values.
    secret, account_number = "xk7-made-up", "48392017"
    texts = [f"password {secret}", *[f"note {n} says {secret} again" for n in range(5)]]
    texts += [
        f"account number {account_number}",
        *[f"pay into {account_number} soon"] * 20,
    ]
    rows = collect_by_id(pii.find_personal_data(documents(spark, texts)))
    detected = [
        [text[span.start : span.end] for span in rows[n].pii_spans]
        for n, text in enumerate(texts)
    ]
    assert detected == [[secret]] * 6 + [[account_number]] * 21


def test_redaction_keeps_every_row_and_merges_overlaps(spark):
    rows = [
        (1, None),
        (1, ""),
        (None, "é 10.0.0.1@host.example, +1 (555) 010-0199."),
    ] + [(2, "version 3.1")] * 2
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "pii_spans"
    )
    redacted_df = pii.redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    assert sorted((row.text for row in redacted_df.collect()), key=str) == [
        "",
        None,
        "version 3.1",
        "version 3.1",
        "é [EMAIL], [PHONE].",
    ]
    assert pii.redact_personal_data(docs.limit(0)).collect() == []


def test_corpus_spans_match_reference(spark, corpus_dir, corpus):
    rows = collect_by_id(queries.personal_data_spans(spark, corpus_dir))
    for doc in corpus["documents"]:
        spans, row = reference_spans(doc["text"]), rows[doc["doc_id"]]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
