"""Test language identification on held-out data and edge-case inputs."""

import random

import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from wattwake.llm import queries
from wattwake.llm.language_id import fit_language_model, identify_languages

LABELLED_SCHEMA = "lang string, text string"
# Synthetic languages with real language codes. Languages in the same family differ by a single syllable.
SYLLABLES = {
    "da": "ska ste fjo ler nde øy".split(),
    "sv": "ska ste fjo ler nde äck".split(),
    "nb-NO": "ska ste fjo ler nde kje".split(),
    "ru": "сто при ова ень ый".split(),
    "uk": "сто при ова ень ії".split(),
    "tlh": "qa tlh gho 語".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    rows = [
        (lang, prose(rng, 30, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(60)
    ]
    rows += [rows[0]] * 200 + [(None, "unlabelled"), ("xx", None), ("xx", "123")]
    return fit_language_model(
        table(spark, rows, LABELLED_SCHEMA), texts_per_language=40
    )


def test_distinguishes_similar_languages_within_family(spark, model):
    rng = random.Random(10)
    held_out = [
        (lang, prose(rng, 15, syllables).upper())
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    rows = identify_languages(table(spark, held_out, LABELLED_SCHEMA), model).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows)
    assert all(0 < row.score <= 1 for row in rows)
    assert {row.family for row in rows if row.lang in ("da", "sv", "nb-NO")} == {
        "germanic"
    }
    assert [
        len(classifier.machines) for classifier in (model.families, *model.languages)
    ] == [3, 3, 1, 0]


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(11)
    mostly_russian = (
        f"{prose(rng, 3000, SYLLABLES['da'])} {prose(rng, 150_000, SYLLABLES['ru'])}"
    )
    docs = with_conflicting_columns(
        documents(spark, [None, "", " 12 ½ 😀 !", mostly_russian, "q", "q"]),
        "score",
        "family",
    )
    rows = collect_by_id(identify_languages(docs, model))
    assert [(rows[n].lang_pred, rows[n].score, rows[n].family) for n in range(3)] == [
        ("und", 0.0, None)
    ] * 3
    assert rows[3].lang_pred == "ru"
    assert rows[4][1:] == rows[5][1:] and rows[4].lang_pred in SYLLABLES
    assert identify_languages(docs.limit(0), model).collect() == []
    assert (
        identify_languages(documents(spark, [None]), model).first().lang_pred == "und"
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("en", "only one")], ("en", 1.0))]
)
def test_model_trained_on_zero_or_one_language(spark, rows, expected):
    row = identify_languages(
        documents(spark, ["text"]),
        fit_language_model(table(spark, rows, LABELLED_SCHEMA)),
    ).first()
    assert (row.lang_pred, row.score) == expected


def test_accuracy_on_held_out_corpus_documents(spark, corpus_dir, corpus):
    rows = collect_by_id(queries.document_languages(spark, corpus_dir))
    held_out = [doc for doc in corpus["documents"] if rows[doc["doc_id"]].held_out]
    is_correct = [rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
    assert len(is_correct) > 150 and sum(is_correct) >= 0.98 * len(is_correct)
