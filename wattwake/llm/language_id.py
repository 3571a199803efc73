"""Identify the language of texts in two steps: first the family, then the language within it.

Each step uses one-vs-one linear support vector machines (SVMs) over hashed character n-grams. A classifier
trained on just two similar languages learns the features that distinguish them, and the second step only
evaluates the classifiers of the predicted family.

Each classifier is fitted in its own task on a bounded sample. Prediction makes a single pass over each full
text and requires no shuffle.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattwake.llm import arrays
from wattwake.llm.columns import text_or_empty, with_struct_fields
from wattwake.operators.limits import broadcast_if_small
from wattwake.sources.storage import stage

UNDETERMINED = "und"
# ISO 639-1 codes by language family. Unlisted labels are grouped into an "other" family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indic": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}
FEATURE_BITS = 15
NGRAM_LENGTHS = 4
# Each classifier has 2 ** FEATURE_BITS float32 weights, so this limit keeps a model under 270 MB.
MAX_CLASSIFIERS = 2000
# Each training text is augmented with excerpts of these word counts, so the classifiers also handle short texts.
_EXCERPT_WORDS = (1, 3, 10)
_EPOCHS = 10
_TEXT_BATCH_SIZE = 200
_HASH_FACTOR = np.uint32(0x9E3779B1)
# A margin of 1 gives a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("family", pa.string())]
)


class Features(NamedTuple):
    """L2-normalised sparse vectors in CSR layout. Values are square roots of relative hashed n-gram frequencies."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def of_rows(self, row_mask: np.ndarray) -> "Features":
        """Return the vectors selected by a boolean mask."""
        row_lengths = np.diff(self.offsets)
        entry_mask = np.repeat(row_mask, row_lengths)
        return Features(
            arrays.lengths_to_offsets(row_lengths[row_mask]),
            self.indices[entry_mask],
            self.values[entry_mask],
        )


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier with one linear SVM per pair of classes.

    `entrants` holds the class labels and `machines` the weights for each pair, in `combinations` order.
    A positive margin favours the first class of the pair.
    """

    entrants: list[str]
    machines: list[np.ndarray]

    def play(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's predicted class index and a confidence based on that class's minimum margin.

        The class with the most votes is chosen. Ties are broken by the larger minimum margin, then by class order.
        """
        row_indices = arrays.parent_indices(features.offsets)
        n_rows = len(features.offsets) - 1
        votes = np.zeros((len(self.entrants), n_rows))
        min_margins = np.full_like(votes, np.inf)
        for pair, weights in zip(
            combinations(range(len(self.entrants)), 2), self.machines, strict=True
        ):
            margin = np.bincount(
                row_indices, weights[features.indices] * features.values, n_rows
            )
            for class_index, class_margin in zip(pair, (margin, -margin), strict=True):
                votes[class_index] += class_margin > 0
                min_margins[class_index] = np.minimum(
                    min_margins[class_index], class_margin
                )
        confidence = 0.5 + 0.5 * np.tanh(_CONFIDENCE_SLOPE / 2 * min_margins)
        best_class = np.argmax(votes + confidence / 2, axis=0)
        return best_class, confidence[best_class, np.arange(n_rows)]


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: list[OneVsOneClassifier]

    def predict(self, features: Features) -> dict[str, np.ndarray]:
        """Return the predicted language, score and family for each vector."""
        n_rows = len(features.offsets) - 1
        language = np.full(n_rows, UNDETERMINED, object)
        family = np.full(n_rows, None)
        score = np.zeros(n_rows)
        if self.languages:
            best_family, family_confidence = self.families.play(features)
            for index, classifier in enumerate(self.languages):
                in_family = (best_family == index) & (np.diff(features.offsets) > 0)
                best_language, confidence = classifier.play(features.of_rows(in_family))
                language[in_family] = np.array(classifier.entrants, object)[
                    best_language
                ]
                family[in_family], score[in_family] = (
                    self.families.entrants[index],
                    family_confidence[in_family] * confidence,
                )
        return {"lang_pred": language, "score": score, "family": family}


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 1000,
    families: Mapping[str, str] = FAMILIES,
    cost: float = 4.0,
) -> LanguageModel:
    """Fit a model on up to `texts_per_language` distinct texts per language, sampled by hash.

    Rows with a null label or no letters in their text are ignored, and duplicate texts count once. If no rows
    remain, the model has no languages. `cost` is the SVM penalty for margin violations (the C parameter).
    """
    sample = stage(
        _sample_per_language(labelled_docs, text_col, lang_col, texts_per_language)
    )
    languages_by_family: dict[str, list[str]] = {}
    for (language,) in (
        sample.select("lang").distinct().orderBy("lang").take(MAX_CLASSIFIERS + 2)
    ):
        languages_by_family.setdefault(
            _get_language_family(language, families), []
        ).append(language)
    # Positive and negative languages for each classifier: family pairs first, then pairs within each family.
    class_pairs = list(combinations(languages_by_family.values(), 2))
    class_pairs += [
        ([pos], [neg])
        for languages in languages_by_family.values()
        for pos, neg in combinations(languages, 2)
    ]
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"the labels need over {MAX_CLASSIFIERS} machines; group them into more `families`"
        )
    weights_iter = iter(_fit_classifiers(sample, class_pairs, texts_per_language, cost))

    def build_classifier(labels: list[str]) -> OneVsOneClassifier:
        return OneVsOneClassifier(
            labels, [next(weights_iter) for _ in combinations(labels, 2)]
        )

    return LanguageModel(
        build_classifier(list(languages_by_family)),
        [build_classifier(languages) for languages in languages_by_family.values()],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its `family` and a `score` from 0 to 1, replacing columns with the same names.

    Predictions depend only on the text, which is never truncated, so duplicate texts get the same result. Texts that
    are null, empty or contain no letters get `und`, a score of 0 and a null family, as do all texts if the model has
    no languages. Exact ties are broken alphabetically by label. Empty input produces empty output.
    """
    folding_table = _build_case_folding_table()
    prediction = arrays.map_text_chunks(
        text_or_empty(text_col),
        lambda texts: model.predict(_extract_features(texts, folding_table)),
        _PREDICTION_TYPE,
    )
    return with_struct_fields(docs, prediction, _PREDICTION_TYPE.names)


def _get_language_family(language: str, families: Mapping[str, str]) -> str:
    codes = {language, re.split("[-_]", language.lower())[0]}
    return next(
        (
            family
            for family, members in families.items()
            if codes & set(members.split())
        ),
        "other",
    )


def _sample_per_language(
    labelled_docs: DataFrame, text_col: str, lang_col: str, sample_size: int
) -> DataFrame:
    """Select the `sample_size` texts with the lowest hashes per language. Only about twice that many are shuffled."""
    valid_docs = (
        labelled_docs.select(
            F.col(lang_col).cast("string").alias("lang"),
            text_or_empty(text_col).alias("text"),
        )
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    )
    fractions = valid_docs.groupBy("lang").agg(
        ((2 * sample_size + 20) / F.approx_count_distinct("draw")).alias("share")
    )
    candidates = (
        valid_docs.join(broadcast_if_small(stage(fractions)), "lang")
        .where(F.col("draw") <= F.col("share"))
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        candidates.withColumn("place", rank)
        .where(F.col("place") <= sample_size)
        .drop("share")
    )


def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table that maps letters to lowercase and everything else to a space."""
    characters = arrays.all_characters()
    folded = pc.if_else(pc.utf8_is_alpha(characters), pc.utf8_lower(characters), " ")
    return arrays.code_points(folded)[0]


def _extract_features(texts: pa.Array, folding_table: np.ndarray) -> Features:
    """Hash the character n-grams of each word, padded with a space on both sides."""
    code_points, offsets = arrays.code_points(texts)
    chars = np.insert(folding_table[code_points], offsets, arrays.SPACE)
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, np.diff(offsets) + 1
    )
    is_letter = chars != arrays.SPACE

    hashes = chars * _HASH_FACTOR
    keys = [(row_bits | hashes[:-1] >> (32 - FEATURE_BITS))[is_letter[:-1]]]
    within_word = is_letter[:-1] | is_letter[1:]
    for length in range(2, NGRAM_LENGTHS + 1):
        hashes = (hashes[:-1] + chars[length - 1 :]) * _HASH_FACTOR
        keys.append(
            (row_bits[: len(hashes)] | hashes >> (32 - FEATURE_BITS))[within_word]
        )
        within_word = within_word[:-1] & is_letter[length - 1 : -1]

    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_indices = unique_keys >> FEATURE_BITS
    values = np.sqrt(counts / np.bincount(row_indices, counts)[row_indices]).astype(
        np.float32
    )
    indices = (unique_keys & (1 << FEATURE_BITS) - 1).astype(np.int32)
    return Features(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)), indices, values
    )


def _fit_classifiers(
    sample: DataFrame,
    class_pairs: list[tuple[list[str], list[str]]],
    texts_per_class: int,
    cost: float,
) -> list[np.ndarray]:
    """Fit one binary classifier per class pair and return their weights.

    `texts_per_class` is split evenly among a class's languages, so all classifiers have the same sample budget.
    """
    folding_table = _build_case_folding_table()

    def get_class_indicator(
        examples: pa.RecordBatch, languages: list[str]
    ) -> np.ndarray:
        within_quota = examples["place"].to_numpy() <= math.ceil(
            texts_per_class / len(languages)
        )
        return (
            np.asarray(pc.is_in(examples["lang"], pa.array(languages))) & within_quota
        ).astype(np.int64)

    def generate_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        while chunk := list(islice(rows, _TEXT_BATCH_SIZE)):
            examples = pa.RecordBatch.from_pylist(
                [example for row in chunk for example in _with_excerpts(row)]
            )
            features = _extract_features(examples["text"], folding_table)
            for classifier_id, (positive, negative) in enumerate(class_pairs):
                signs = get_class_indicator(examples, positive) - get_class_indicator(
                    examples, negative
                )
                if signs.any():
                    yield _build_training_batch(
                        examples, features, classifier_id, signs
                    )

    def fit(examples: pa.Table) -> pa.Table:
        weights = _fit_linear_svm(
            examples.sort_by(
                [(name, "ascending") for name in ("draw", "sign", "part")]
            ),
            cost,
        )
        return pa.table(
            {
                "machine": examples["machine"][:1],
                "weights": [weights.astype(np.float32).tobytes()],
            }
        )

    schema = "machine long, sign long, draw double, part long, indices array<int>, values array<float>"
    classifiers = (
        sample.mapInArrow(generate_examples, schema)
        .groupBy("machine")
        .applyInArrow(fit, "machine long, weights binary")
    )
    return [
        np.frombuffer(weights, np.float32)
        for _, weights in sorted(classifiers.collect())
    ]


def _with_excerpts(row: dict) -> list[dict]:
    """Return the training row as `part` 0, followed by one row per excerpt."""
    words = row["text"].split()
    starts = np.random.default_rng(int(row["draw"] * 2**53)).integers(
        len(words), size=len(_EXCERPT_WORDS)
    )
    excerpts = [
        " ".join(words[start : start + size])
        for start, size in zip(starts, _EXCERPT_WORDS, strict=True)
    ]
    return [
        row | {"part": part, "text": text}
        for part, text in enumerate([row["text"], *excerpts])
    ]


def _build_training_batch(
    examples: pa.RecordBatch, features: Features, classifier_id: int, signs: np.ndarray
) -> pa.RecordBatch:
    """Build a batch of the positive and negative examples for one classifier."""
    in_class_pair = signs != 0
    pair_examples = examples.filter(in_class_pair)
    features = features.of_rows(in_class_pair)
    return pa.record_batch(
        {
            "machine": np.full(len(pair_examples), classifier_id),
            "sign": signs[in_class_pair],
            "draw": pair_examples["draw"],
            "part": pair_examples["part"],
            "indices": arrays.to_list_array(features.indices, features.offsets),
            "values": arrays.to_list_array(features.values, features.offsets),
        }
    )


def _fit_linear_svm(examples: pa.Table, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al. 2008)."""
    signs, indices, values = (
        examples[name].to_numpy() for name in ("sign", "indices", "values")
    )
    weights = np.zeros(1 << FEATURE_BITS)
    duals = np.zeros(len(signs))
    ridge = 0.5 / cost
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(signs)):
            gradient = (
                signs[i] * (weights.take(indices[i]) @ values[i]) - 1 + ridge * duals[i]
            )
            if step := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += step
                weights[indices[i]] += step * signs[i] * values[i]
    return weights
