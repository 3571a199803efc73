"""Find personal data: checked formats first, then whatever stands in the same wording.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. The phrases beside any
identifier-like mention are patterns, such as `call me` before it. Patterns and distinct mentions form a
graph, which is scored in rounds as in Snowball (Agichtein and Gravano 2000): a pattern is as good as the
mentions that it finds, and a mention as good as the patterns that find it. Mentions accepted in one round
vouch for new patterns in the next, which discovers formats that no seed has.

Everything is built-in functions. Only mentions and counts of phrases are shuffled to learn the graph.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.llm.columns import (
    extract_substrings,
    let,
    merge_overlapping_spans,
    row_key,
    running_totals,
    temp_column_name,
    text_or_empty,
    total,
)
from wattwake.operators.lookups import lookup_join
from wattwake.sources.storage import stage

# Lookbehinds and possessive quantifiers change no match. They keep the search linear and its stack flat.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
# A token with a digit or an at sign, and any groups of digits that continue it.
_MENTION = (
    r"(?<![A-Za-z0-9._%+@-])(?:\((?=[0-9]++\)))?(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9._%+@-]*[A-Za-z0-9]"
    r"(?:(?<=[0-9])[\x20()]{1,2}[0-9](?:[0-9.-]*[0-9])?+(?![A-Za-z@]))*+"
)
_PLAIN_NUMBER = r"^[+-]?[0-9]++(?:\.[0-9]++)?$"
_MIN_MENTION_CHARS = 6
_CONTEXT_CHARS = 60
# The 64-bit words of the bitmap of phrases, and so the most rows that are ever broadcast for it.
_PREFILTER_WORDS = 1 << 20
_PATTERN_KEY = ["side", "phrase"]
_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """When a pattern is believed.

    It must border `min_support` distinct mentions. At least `min_specificity` of its phrase's occurrences in
    the corpus must border one, which rules out words like `the`. And the mean confidence of its mentions, with
    one more of confidence 0 against small numbers, must reach `min_confidence`. A believed pattern vouches for
    every mention that it borders. Only of a plain number must it border `min_specificity` of the occurrences in
    distinct texts, which rules out common numbers.

    `seed_cues` are believed from the start, before a mention. They supply seeds of kinds that have no format.
    """

    rounds: int = 3
    min_support: int = 3
    min_specificity: float = 0.2
    min_confidence: float = 0.6
    seed_cues: tuple[str, ...] = (
        "account number",
        "api key",
        "iban",
        "passport",
        "password",
        "ssn",
        "token",
    )

    def is_seed_cue(self) -> Column:
        """Whether the row's `side` and `phrase` are one of the seed cues."""
        return (F.col("side") == "before") & F.col("phrase").isin(*self.seed_cues)


def find_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `pii_spans`, an array of (`kind`, `start`, `end`) in code points, replacing a column of that name.

    First come the seeds, by kind in the order of `SEED_PATTERNS` and then by start. Of each kind they are the
    leftmost matches that do not overlap, without those that fail its check; kinds may overlap each other.
    Then come the discovered mentions, of kind `identifier`, wherever in the corpus they occur.

    A null or empty text has no spans, and texts of any length are searched whole. Rows with a null or repeated id
    each get their result. Copies of a text add no support to a pattern. An empty table stays empty.
    """
    key = temp_column_name()
    seeds = temp_column_name()
    discovered = temp_column_name()
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), text_or_empty(text_col).alias("text")
    )
    mentions = stage(_extract_mentions(texts))
    accepted, _ = _run_bootstrap(texts, mentions, bootstrap)
    span = F.struct(F.lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    by_row = (
        lookup_join(mentions, accepted, ["value"], "left_semi")
        .groupBy(F.col("key").alias(key))
        .agg(F.sort_array(F.collect_set(span)).alias(discovered))
    )
    seeded = docs.withColumns(
        {
            key: row_key(id_col, text_col),
            seeds: find_seed_spans(text_or_empty(text_col)),
        }
    )
    return (
        lookup_join(seeded, stage(by_row), [key])
        .withColumn(
            "pii_spans", F.concat(seeds, F.coalesce(discovered, _empty_spans()))
        )
        .drop(key, seeds, discovered)
    )


def learn_patterns(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    *,
    text_col: str = "text",
) -> DataFrame:
    """The patterns believed in the last round: the `side` of the mention, the `phrase`, `support` and `confidence`."""
    texts = docs.select(F.lit("").alias("key"), text_or_empty(text_col).alias("text"))
    return _run_bootstrap(texts, stage(_extract_mentions(texts)), bootstrap)[1]


def redact_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace what `find_personal_data` finds by its kind, such as `[EMAIL]`. All rows and other columns stay.

    Spans that overlap become one, of the kind of the first. A text without spans is unchanged, a null one too.
    """
    row = temp_column_name()
    packed = docs.select(
        F.struct("*").alias(row),
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
    )
    found = find_personal_data(packed, bootstrap)
    redacted = F.col(row).withField(text_col, let(F.col("pii_spans"), _redact_spans))
    return found.select(redacted.alias(row)).select(f"{row}.*")


def find_seed_spans(text: Column) -> Column:
    """The checked matches of `SEED_PATTERNS` in a text, by kind and then by start."""

    def of_kind(whole: Column, kind: str) -> Column:
        def span(match: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            )

        checked = F.filter(
            _find_matches(whole, SEED_PATTERNS[kind]),
            lambda match: _VALIDATORS[kind](match["value"]),
        )
        return F.when(
            _contains_seed(whole, kind), F.transform(checked, span)
        ).otherwise(_empty_spans())

    def of_all_kinds(whole: Column) -> Column:
        spans = F.concat(*[of_kind(whole, kind) for kind in SEED_PATTERNS])
        return F.when(_may_contain_mention(whole), spans).otherwise(_empty_spans())

    return let(text, of_all_kinds)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (place % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_sum = total(
        F.transform(
            F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_term
        )
    )
    return F.length(_extract_digits(value)).between(13, 19) & (luhn_sum % 10 == 0)


_VALIDATORS: dict[str, Callable[[Column], Column]] = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(
        F.split(value, r"\."), lambda part: part.cast("double") <= 255
    ),
    "card": _is_valid_card_number,
    "phone": lambda value: F.length(_extract_digits(value)).between(9, 15),
}


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)


def _may_contain_mention(text: Column) -> Column:
    return text.rlike("[0-9@]")


def _contains_seed(text: Column, kind: str) -> Column:
    """Whether a text has a seed of this kind."""
    return F.exists(
        F.regexp_extract_all(text, F.lit(SEED_PATTERNS[kind]), 0), _VALIDATORS[kind]
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Each match's `value`, `start` and `end`, and the text `before` and `after` it up to the next match."""

    def located(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def match(ends: Column, value: Column, i: Column) -> Column:
            start = (ends[i] - F.length(value)).alias("start")
            end = ends[i].alias("end")
            return F.struct(
                value.alias("value"),
                start,
                end,
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        steps = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            running_totals(steps),
            lambda ends: F.transform(values, lambda value, i: match(ends, value, i)),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern)
    return let(F.struct(values.alias("values"), gaps.alias("gaps")), located)


def _tokenize_context(text: Column) -> Column:
    """The runs of letters in lower case. Punctuation between a phrase and a mention makes no difference."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Each identifier-like mention with its text's `digest`, its place, whether it `is_seed`, and its `patterns`."""
    found = (
        texts.where(_may_contain_mention(F.col("text")))
        .withColumn("digest", F.xxhash64("text"))
        .select("key", "digest", F.inline(_find_matches(F.col("text"), _MENTION)))
        .where(F.length("value") >= _MIN_MENTION_CHARS)
        .withColumn(
            "before",
            F.reverse(_tokenize_context(F.right("before", F.lit(_CONTEXT_CHARS)))),
        )
        .withColumn("after", _tokenize_context(F.left("after", F.lit(_CONTEXT_CHARS))))
    )
    phrases = [
        ("before", F.get("before", 0)),
        ("before", F.concat(F.get("before", 1), F.lit(" "), F.get("before", 0))),
        ("after", F.concat(F.get("after", 0), F.lit(" "), F.get("after", 1))),
    ]
    patterns = F.array(
        *[
            F.struct(F.lit(side).alias("side"), phrase.alias("phrase"))
            for side, phrase in phrases
        ]
    )
    return found.select(
        "key",
        "digest",
        "start",
        "end",
        F.lower("value").alias("value"),
        F.greatest(
            *[_contains_seed(F.col("value"), kind) for kind in SEED_PATTERNS]
        ).alias("is_seed"),
        F.filter(patterns, lambda pattern: pattern["phrase"].isNotNull()).alias(
            "patterns"
        ),
    )


def _build_mention_pattern_edges(
    texts: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """The edges between distinct mentions and the patterns that are seed cues, or supported and specific."""
    sightings = mentions.select(
        "value", "is_seed", "digest", "start", F.inline("patterns")
    )
    places = F.count_distinct("digest", "start")
    edges = stage(
        sightings.groupBy("value", "is_seed", "side", "phrase").agg(
            F.count("*").alias("count"), places.alias("places")
        )
    )
    supported = stage(
        edges.groupBy("side", "phrase")
        .agg(F.count("*").alias("support"), F.sum("count").alias("beside_mention"))
        .where(F.col("support") >= bootstrap.min_support)
    )
    specific = supported.join(_count_phrases(texts, supported), "phrase").where(
        F.col("beside_mention") >= bootstrap.min_specificity * F.col("in_corpus")
    )
    induced = lookup_join(edges, stage(specific), _PATTERN_KEY, "left_semi")
    usable = induced.where(~bootstrap.is_seed_cue()).unionByName(
        edges.where(bootstrap.is_seed_cue())
    )

    numbers = mentions.where(F.col("value").rlike(_PLAIN_NUMBER))
    needed = numbers.groupBy("value").agg(
        (bootstrap.min_specificity * places).alias("needed")
    )
    frequent = stage(needed.where(F.col("needed") > 1))
    can_vouch = F.col("places") >= F.coalesce("needed", F.lit(1))
    return (
        lookup_join(usable, frequent, ["value"])
        .withColumn("can_vouch", can_vouch)
        .drop("count", "places", "needed")
    )


def _count_phrases(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """How often the wanted phrases of one or two words, and a few others, occur in the whole corpus.

    However many are wanted, the tasks get only a bitmap of fixed size, which sieves phrases before the shuffle.
    """
    slot = F.pmod(F.hash("phrase"), F.lit(_PREFILTER_WORDS * 64))
    place = {"word": F.shiftright(slot, 6), "bit": slot % 64}
    sieve = (
        wanted.withColumns(place)
        .groupBy("word")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    )
    words = texts.select(_tokenize_context(F.col("text")).alias("words")).select(
        "words", F.posexplode_outer("words")
    )
    pair = F.concat(F.col("col"), F.lit(" "), F.get("words", F.col("pos") + 1))
    return (
        words.select(F.stack(F.lit(2), "col", pair).alias("phrase"))
        .withColumns(place)
        .join(F.broadcast(sieve), "word")
        .where(F.bit_get("bits", "bit") == 1)
        .groupBy("phrase")
        .agg(F.count("*").alias("in_corpus"))
    )


def _run_bootstrap(
    texts: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """The accepted mentions that are no seeds (`value`, `belief`), and the believed patterns."""
    if bootstrap.rounds < 1:
        raise ValueError("bootstrapping takes at least one round")
    edges = stage(_build_mention_pattern_edges(texts, mentions, bootstrap))
    accepted = edges.select("value", F.lit(0.0).alias("belief")).limit(0)
    total_belief = None
    belief = F.when(F.col("is_seed"), 1.0).otherwise(F.coalesce("belief", F.lit(0.0)))
    confidence = F.when(bootstrap.is_seed_cue(), 1.0).otherwise(
        F.sum(belief) / (F.count("*") + 1)
    )
    for _ in range(bootstrap.rounds):
        patterns = stage(
            lookup_join(edges, accepted, ["value"])
            .groupBy("side", "phrase")
            .agg(F.count("*").alias("support"), confidence.alias("confidence"))
            .where(F.col("confidence") >= bootstrap.min_confidence)
        )
        # Patterns on one side of a mention share their words, so they are no independent witnesses: the best counts.
        accepted = stage(
            lookup_join(
                edges.where(~F.col("is_seed") & F.col("can_vouch")),
                patterns,
                _PATTERN_KEY,
                "inner",
            )
            .groupBy("value")
            .agg(F.max("confidence").alias("belief"))
        )
        # Beliefs only grow, so an unchanged total means that nothing has changed.
        total_before = total_belief
        total_belief = accepted.agg(F.sum("belief")).first()[0]
        if total_belief == total_before:
            break
    return accepted, patterns


def _redact_spans(spans: Column) -> Column:
    text = text_or_empty("text")

    def around(stretches: Column) -> Column:
        starts = F.concat(F.array(F.lit(0).cast("long")), stretches["last"]["end"])
        ends = F.concat(
            stretches["first"]["start"], F.array(F.length(text).cast("long"))
        )
        kept = extract_substrings(
            text, F.arrays_zip(starts.alias("start"), ends.alias("end"))
        )
        labels = F.transform(
            stretches["first"]["kind"],
            lambda kind: F.concat(F.lit("["), F.upper(kind), F.lit("]")),
        )
        return F.concat_ws(
            "",
            F.zip_with(kept, labels, lambda part, label: F.concat_ws("", part, label)),
        )

    return F.when(F.size(spans) == 0, F.col("text")).otherwise(
        let(merge_overlapping_spans(spans), around)
    )
