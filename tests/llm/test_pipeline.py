"""Test the pipeline stages on a corpus with one injected case per stage. The email address is fictitious."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, with_conflicting_columns
from wattwake.llm import bpe
from wattwake.llm.tables import SCHEMAS, read_corpus_table
from wattwake.sources.storage import stage

CLEAN_DOC_COUNT = 100


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, dict[int, str]]:
    """Write the input tables and return their directory and the expected output texts by document ID."""
    rng = random.Random(24)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    question = prose(rng, 14)
    long_text = prose(rng, 30_000)
    email_body = prose(rng, 40)
    texts = [prose(rng, 60) for _ in range(CLEAN_DOC_COUNT)] + [
        long_text,
        f"{email_body} jo@mail.example",
    ]
    expected = dict(enumerate(texts)) | {CLEAN_DOC_COUNT + 1: f"{email_body} [EMAIL]"}
    bad_texts = [prose(rng, 60).replace(" ", " | ") for _ in range(6)]
    contaminated_text = f"{prose(rng, 30)} {question.upper()}! {prose(rng, 300)}"
    texts += [
        *bad_texts,
        texts[0],
        f"{long_text} again",
        contaminated_text,
        *EDGE_CASE_TEXTS,
    ]
    docs = [
        (doc_id, text, None if doc_id % 7 == 0 else "en", None, None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [(i, 1, 0) for i in range(CLEAN_DOC_COUNT - 10)] + [
        (texts.index(text), 0, None) for text in bad_texts[:3]
    ]
    table(spark, docs + docs[:3], SCHEMAS["documents"]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, SCHEMAS["labels"]).write.parquet(f"{data_dir}/labels.parquet")
    table(spark, [(1, question)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir, expected


def test_pipeline_removes_injected_cases_and_preserves_clean_documents(spark, planted):
    data_dir, expected = planted
    rows = bpe.decode_ids(
        corpus_pipeline.run(spark, data_dir), bpe.read_ranks()
    ).collect()
    assert sorted((row.doc_id, row.decoded.decode()) for row in rows) == sorted(
        expected.items()
    )
    assert all(row.n_chars == len(expected[row.doc_id]) for row in rows)


@pytest.mark.parametrize("name, apply", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, planted, name, apply
):
    data_dir, _ = planted
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"),
        "kept",
        "key",
        "contaminated",
        "pii_spans",
    )
    result_df = stage(apply(spark, docs_df, data_dir))
    assert result_df.columns == docs_df.columns or name == "bpe_encoding"
    assert (
        result_df.where("kept = 'clash' and pii_spans = 'clash'").count()
        > CLEAN_DOC_COUNT
    )
    assert apply(spark, stage(docs_df.limit(0)), data_dir).collect() == []
