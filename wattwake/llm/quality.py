"""Reject junk by rules whose cutoffs carry a guarantee: few good documents of any stratum are lost.

Every rule has a nominal cutoff, and a `level` scales them all together. For each stratum and each level on a
fixed ladder, an exact binomial test on the labelled good documents asks whether the level could reject more
than `risk` of such documents. Levels are tested from lenient to strict up to the first failure, and the error
budget is divided among the strata (Bonferroni). With probability `confidence`, every level so certified keeps
the risk in its stratum, so the labels may then pick any of them (Angelopoulos et al. 2021, "Learn then test").

Everything is built-in functions. Texts are measured where they are read, and only numbers are shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattwake.llm.columns import let, temp_column_name, text_or_empty, total
from wattwake.operators.limits import broadcast_if_small
from wattwake.sources.storage import stage

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
# Each rule limits a ratio of two counts: (numerator, denominator, cutoff at level 1).
RULES = {
    "symbols": ("n_symbols", "word_chars", 0.1),
    "capitals": ("n_capitals", "word_chars", 0.6),
    "non_letters": ("n_non_letters", "word_chars", 0.6),
    "repeated_words": ("n_repeat_words", "n_words", 0.7),
    "stutter": ("n_stutters", "n_words", 0.5),
    "repeated_lines": ("dup_line_chars", "line_chars", 1.0),
    "word_length": ("word_chars", "n_words", 30.0),
}
COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
    "n_capitals",
    "n_non_letters",
    "line_chars",
    "dup_line_chars",
)
# From 16 down to 1/8, in six steps to each halving.
THRESHOLD_LEVELS = tuple(2 ** (step / 6) for step in range(24, -19, -1))


@dataclass(frozen=True)
class RiskControl:
    """At most `risk` of each stratum's good documents are rejected, with probability `confidence` for all at once."""

    risk: float = 0.05
    confidence: float = 0.95
    stratum_col: str = "lang"

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0 < self.confidence < 1):
            raise ValueError("risk and confidence must lie between 0 and 1")


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    control: RiskControl = RiskControl(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For each row: its id, the `COUNTS`, `base_failed`, `kept`, its `severity` and its stratum's `level`.

    `labels` has the id column and `quality`, 1 for good and 0 for junk. A document fails the base rules if it
    has under `MIN_WORDS` words, or over `MAX_REPEAT_PERCENT` of them lie in repeated windows; the guarantee
    concerns the others. These are kept unless their severity, the highest ratio over its cutoff, exceeds the level.

    A null or empty text counts zero of everything and fails. Texts of any length count whole. A severity equal
    to the level is kept. A null stratum is a stratum. Repeated rows each get their result, but count once in the
    calibration; null labels are ignored, and of conflicting ones the good one holds. Without enough labels the
    level is null and only the base rules apply. Other columns are ignored, and an empty table stays empty.
    """
    judged = _apply_thresholds(
        _compute_text_metrics(docs, control, id_col, text_col), labels, control, id_col
    )
    return judged.select(
        F.col("id").alias(id_col), *COUNTS, "base_failed", "kept", "severity", "level"
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    control: RiskControl = RiskControl(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents that `judge_quality` keeps, with their columns as they were."""
    row = temp_column_name()
    measured = _compute_text_metrics(
        docs, control, id_col, text_col, F.struct("*").alias(row)
    )
    return (
        _apply_thresholds(measured, labels, control, id_col)
        .where("kept")
        .select(f"{row}.*")
    )


def quality_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    control: RiskControl = RiskControl(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The evidence behind `judge_quality`: per certified stratum, its level, each rule's cutoff and the test.

    Strata with too few good labels to certify any level are merged, and the guarantee holds for them together.
    Their row has `pooled` true, and also serves strata without labels.
    """
    tallies = stage(
        _count_labels(
            _compute_text_metrics(docs, control, id_col, text_col), labels, id_col
        )
    )
    levels = _select_levels(tallies, _certifiable_strata(tallies, control), control)
    cutoffs = {
        f"max_{rule}": F.col("level") * cutoff for rule, (_, _, cutoff) in RULES.items()
    }
    named = levels.withColumns(
        {
            "pooled": F.col("group").isNull(),
            "stratum": F.col("group")["name"],
            **cutoffs,
        }
    )
    return named.select(
        "stratum",
        "pooled",
        "level",
        *cutoffs,
        "n_good",
        "good_rejected",
        "junk_kept",
        "p_value",
    )


def text_counts(text: Column) -> Column:
    """A struct of the `COUNTS` of a text, whose words lie between ASCII white space."""

    def counted(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        distinct_lines = F.array_distinct(parts["lines"])
        word_chars = _total_chars(words)
        line_chars = _total_chars(lines)
        # What is left without lower-case letters is short in prose, so the other classes are counted there.
        marked = parts["marked"]
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": F.length(F.regexp_replace(marked, "[^#*$%&|<>]+", "")),
            "n_dup_lines": F.size(lines) - F.size(distinct_lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_capitals": F.length(F.regexp_replace(marked, r"\P{Lu}+", "")),
            "n_non_letters": F.length(F.regexp_replace(marked, r"[\p{L}\p{M}]+", "")),
            "line_chars": line_chars,
            "dup_line_chars": line_chars - _total_chars(distinct_lines),
        }
        return F.struct(*[counts[name].cast("long").alias(name) for name in COUNTS])

    def taken_apart(whole: Column) -> Column:
        blanked = F.regexp_replace(whole, r"[\x09-\x0D]", " ")
        return F.struct(
            F.array_remove(F.split(blanked, " "), "").alias("words"),
            F.filter(
                F.split(whole, "\n"),
                lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "",
            ).alias("lines"),
            F.regexp_replace(whole, r"[a-z\x20\x09-\x0D]+", "").alias("marked"),
        )

    return let(let(text, taken_apart), counted)


def binomial_cdf(successes: Column, trials: Column, chance: float) -> Column:
    """The exact probability of at most so many successes. Terms are summed as logarithms, which cannot underflow."""

    def add_term(state: Column, k: Column) -> Column:
        term = F.when(k == 0, trials * math.log1p(-chance)).otherwise(
            state["term"]
            + F.log((trials - k + 1) / k)
            + math.log(chance / (1 - chance))
        )
        high = F.greatest(state["sum"], term)
        low = F.least(state["sum"], term)
        return F.struct(
            term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum")
        )

    nothing = F.struct(F.lit(0.0).alias("term"), F.lit(-math.inf).alias("sum"))
    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), successes),
        nothing,
        add_term,
        lambda end: F.exp(end["sum"]),
    )


def _total_chars(strings: Column) -> Column:
    return F.length(F.concat_ws("", strings))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that occurs twice or more.

    Hashes rule out most texts and most windows. Only windows that share a hash are compared word for word.
    """
    size = REPEAT_WINDOW_WORDS

    def spelled_out(start: Column) -> Column:
        return _window_struct(
            F.concat_ws(" ", *[words[start + offset] for offset in range(size)]), start
        )

    def covered(starts: Column) -> Column:
        return total(
            F.transform(
                starts,
                lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(size)),
            )
        )

    def in_repeats(hashes: Column) -> Column:
        suspects = _duplicate_window_starts(F.transform(hashes, _window_struct))
        repeated = _duplicate_window_starts(F.transform(suspects, spelled_out))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(repeated, covered)
        )

    return let(_window_hashes(words, size), in_repeats)


def _window_hashes(words: Column, size: int) -> Column:
    """A hash of every window of `size` words, from those of the two half windows that cover it."""
    if size == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    distance = size // 2

    def combined(halves: Column) -> Column:
        windows = F.greatest(F.size(halves) - distance, F.lit(0))
        first = F.slice(halves, 1, windows)
        second = F.slice(halves, distance + 1, windows)
        return F.zip_with(
            first, second, lambda a, b: a.bitwiseXOR(F.shiftleft(b, distance))
        )

    return let(_window_hashes(words, size - distance), combined)


def _window_struct(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _duplicate_window_starts(windows: Column) -> Column:
    """In order, the starts of the windows whose key another one has too."""

    def twins(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda own, i: own["key"].isin(
                *[F.get(ordered, i + by)["key"] for by in (-1, 1)]
            ),
        )

    return F.sort_array(let(F.sort_array(windows), twins)["start"])


def _compute_text_metrics(
    docs: DataFrame, control: RiskControl, id_col: str, text_col: str, *carried: Column
) -> DataFrame:
    """Measure every text once. The stratum is wrapped in a struct, so that a null one joins like any other."""
    counted = docs.select(
        F.col(id_col).alias("id"),
        F.struct(F.col(control.stratum_col).cast("string").alias("name")).alias(
            "stratum"
        ),
        F.inline(F.array(text_counts(text_or_empty(text_col)))),
        *carried,
    )
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    ratios = [
        F.try_divide(part, whole) / cutoff for part, whole, cutoff in RULES.values()
    ]
    verdicts = {
        "base_failed": (F.col("n_words") < MIN_WORDS) | repetitive,
        "severity": F.greatest(*ratios, F.lit(0.0)),
    }
    return stage(counted.withColumns(verdicts))


def _apply_thresholds(
    measured: DataFrame, labels: DataFrame, control: RiskControl, id_col: str
) -> DataFrame:
    tallies = stage(_count_labels(measured, labels, id_col))
    large = _certifiable_strata(tallies, control)
    chosen = stage(_select_levels(tallies, large, control).select("group", "level"))
    pooled_level = chosen.where(F.col("group").isNull()).agg(F.max("level")).first()[0]
    own_levels = broadcast_if_small(stage(large.join(chosen, "group", "left")))
    level = F.when(
        F.col("group").isNull(), F.lit(pooled_level).cast("double")
    ).otherwise(F.col("level"))
    passes = F.col("level").isNull() | (F.col("severity") <= F.col("level"))
    return (
        measured.join(own_levels, F.col("stratum") == F.col("group"), "left")
        .withColumn("level", level)
        .withColumn("kept", ~F.col("base_failed") & passes)
    )


def _count_labels(measured: DataFrame, labels: DataFrame, id_col: str) -> DataFrame:
    """Per stratum, the labelled `good` and `junk` documents by the number of levels that they `survive`."""
    verdicts = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality").cast("boolean")).alias("is_good")
    )
    survive = F.size(
        F.filter(
            F.lit(list(THRESHOLD_LEVELS)), lambda level: F.col("severity") <= level
        )
    )
    return (
        measured.where(~F.col("base_failed"))
        .select("id", "stratum", survive.alias("survive"))
        .distinct()
        .join(verdicts, "id")
        .groupBy("stratum", "survive")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("junk"),
        )
    )


def _certifiable_strata(tallies: DataFrame, control: RiskControl) -> DataFrame:
    """As `group`, the strata with enough good labels to certify a level that rejects none of them."""
    sizes = tallies.groupBy(F.col("stratum").alias("group")).agg(
        F.sum("good").alias("n_good")
    )
    least_budget = (1 - control.confidence) / (sizes.count() + 1)
    return sizes.where(
        F.col("n_good") >= math.log(least_budget) / math.log1p(-control.risk)
    ).select("group")


def _select_levels(
    tallies: DataFrame, large: DataFrame, control: RiskControl
) -> DataFrame:
    """Per group, the certified level with the fewest labelled errors; of several, the middle one.

    The null group pools the small strata. A window here holds one row per level.
    """
    budget = (1 - control.confidence) / (large.count() + 1)
    rejected = F.col("step") >= F.col("survive")
    outcomes = (
        tallies.join(large, F.col("stratum") == F.col("group"), "left")
        .select("*", F.posexplode(F.lit(list(THRESHOLD_LEVELS))).alias("step", "level"))
        .groupBy("group", "step", "level")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(F.when(rejected, F.col("good")).otherwise(0)).alias("good_rejected"),
            F.sum(F.when(rejected, 0).otherwise(F.col("junk"))).alias("junk_kept"),
        )
    )
    # From the mean upwards the probability is a half or more, which certifies nothing.
    below_mean = F.col("good_rejected") < control.risk * F.col("n_good")
    p_value = F.when(
        below_mean, binomial_cdf(F.col("good_rejected"), F.col("n_good"), control.risk)
    ).otherwise(1.0)
    group = Window.partitionBy("group")
    errors = F.col("good_rejected") + F.col("junk_kept")
    return (
        outcomes.withColumn("p_value", p_value)
        .withColumn("certified", F.max("p_value").over(group.orderBy("step")) <= budget)
        .where("certified")
        .withColumn("best", errors == F.min(errors).over(group))
        .where("best")
        .withColumn(
            "middle",
            F.row_number().over(group.orderBy("step"))
            == F.ceil(F.count("*").over(group) / 2),
        )
        .where("middle")
    )
