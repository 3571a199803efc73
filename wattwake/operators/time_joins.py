"""As-of and interval joins that avoid a per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions.clock import epoch_micros, seconds_to_micros, micros_between
from wattwake.functions.numbers import floor_div
from wattwake.operators.ranges import explode_range
from wattwake.operators.series import Series
from wattwake.sources.storage import stage

_CELLS_PER_INTERVAL = 32
TEN_MINUTE_CELLS = (600,)
# Cell widths from half a second to six days.
GRADED_CELLS = tuple(0.5 * _CELLS_PER_INTERVAL**level for level in range(5))
# Cell widths from four hours up, for inputs with many points and few short intervals.
COARSE_CELLS = GRADED_CELLS[3:]
# The fallback cell width for open-ended or very long intervals, and the number of salts each is replicated to.
_ALL_TIME = 2**62
_ALL_TIME_SALTS = 64


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_on: Sequence[str],
    right_on: Sequence[str],
    output_col: str,
    sized_by: DataFrame | None = None,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys at or before its time.

    `left_on` and `right_on` name each side's time column and, where times can be equal, an integer tiebreaker.
    With `forward`, the nearest right row at or after the time is matched. The struct `output_col` holds the
    right row's non-key columns, and is null without a match. Both sides are merged into one series, so the
    cost is a sort of their union. See `Series.of` for `sized_by`.
    """

    def build_sort_cols(
        is_left: bool, time_col: str, tiebreaker: str | None = None
    ) -> list[Column]:
        return [
            (-epoch_micros(time_col) if forward else F.col(time_col)).alias("_time"),
            F.lit(is_left).alias("_is_question"),
            (F.col(tiebreaker) if tiebreaker else F.lit(0)).cast("long").alias("_tie"),
        ]

    payload = F.struct(*[name for name in right.columns if name not in keys])
    merged = left.select("*", *build_sort_cols(True, *left_on)).unionByName(
        right.select(*keys, *build_sort_cols(False, *right_on), payload.alias("_fact")),
        allowMissingColumns=True,
    )
    series = Series.of(merged, keys, ["_time", "_is_question", "_tie"], sized_by)
    filled = series.previous(**{output_col: F.col("_fact")}).rows()
    return filled.where("_is_question").select(*left.columns, output_col)


def interval_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bound_cols: tuple[str, str],
    cell_seconds: Sequence[float] = GRADED_CELLS,
) -> DataFrame:
    """Join each point to every interval with the same keys and start <= time < end; a null end is open-ended.

    Time is bucketed into cells, which become part of the join key. An interval uses the narrowest width in
    `cell_seconds` that covers it with a few cells, and a point is looked up once per width. An interval too
    long for every width is replicated to salted cells, across which the points with its keys are distributed.
    With a single width, no point is replicated, and all intervals must have an end.
    """
    start, end = bound_cols
    widths = [seconds_to_micros(width) for width in cell_seconds]
    if len(widths) > 1:
        widths.append(_ALL_TIME)
    duration_us = micros_between(start, end)
    candidate_widths = [
        F.when(duration_us <= width * _CELLS_PER_INTERVAL, width)
        for width in widths[:-1]
    ]

    def to_cell(ts_col: str, salt: Column | int) -> Column:
        # The offset keeps timestamps before 1970 positive.
        time_cell = floor_div(epoch_micros(ts_col) + _ALL_TIME // 2, F.col("_width"))
        return F.when(F.col("_width") == _ALL_TIME, salt).otherwise(time_cell)

    non_empty = intervals.where(F.col(end).isNull() | (F.col(start) < F.col(end)))
    with_width = non_empty.withColumn(
        "_width", F.coalesce(*candidate_widths, F.lit(widths[-1])).cast("long")
    )
    first_cell = to_cell(start, 0)
    last_cell = to_cell(end, _ALL_TIME_SALTS - 1)
    if len(widths) > 1:
        interval_cells = with_width.withColumn(
            "_cell", F.explode(F.sequence(first_cell, last_cell))
        )
    else:
        interval_cells = explode_range(
            with_width, "_cell", first_cell, last_cell, F.lit(1), list(keys)
        )
    exploded_points = points.withColumn(
        "_width", F.explode(F.array(*[F.lit(width).cast("long") for width in widths]))
    )
    point_cell = to_cell(
        time_col, F.pmod(F.xxhash64(*points.columns), F.lit(_ALL_TIME_SALTS))
    )
    joined = exploded_points.withColumn("_cell", point_cell).join(
        interval_cells, [*keys, "_width", "_cell"]
    )
    in_interval = (F.col(start) <= F.col(time_col)) & (
        F.col(end).isNull() | (F.col(time_col) < F.col(end))
    )
    return joined.where(in_interval).drop("_width", "_cell")


def max_active_value(
    intervals: DataFrame,
    keys: Sequence[str],
    bound_cols: tuple[str, str],
    value_col: str,
) -> DataFrame:
    """Return, per key, the maximum `value_col` of the intervals active at each interval boundary (`turn`).

    Values must differ between intervals; the result is null where none is active. The cost is O(n log n) however
    many intervals overlap. Boundaries are dense-ranked, and open-ended intervals need only a running maximum.
    Each bounded interval is covered by aligned blocks of 1, 2, 4, ... boundaries, at most two of each size. Blocks
    keep only their maximum value, and a boundary is looked up once per block size.
    """
    start, end = bound_cols
    non_empty = intervals.where(F.col(end).isNull() | (F.col(start) < F.col(end)))
    boundaries = non_empty.select(
        *keys,
        value_col,
        F.col(end).isNull().alias("_endless"),
        F.explode(F.array_compact(F.array(start, end))).alias("turn"),
    )
    open_ended_value = F.when(F.col("_endless"), F.col(value_col))
    ranked = stage(
        Series.of(
            boundaries.withColumn("_tie", F.xxhash64(value_col)), keys, ["turn", "_tie"]
        )
        .greatest_before(_last_turn=F.col("turn"), _so_far=open_ended_value)
        .numbered("_place", starts=~F.col("turn").eqNullSafe(F.col("_last_turn")))
        .with_columns(_so_far=F.greatest("_so_far", open_ended_value))
        .rows()
    )
    rank = F.col("_place")
    bounded = ranked.where(~F.col("_endless")).groupBy(*keys, value_col)
    blocks = _aligned_blocks(
        bounded.agg(F.min(rank).alias("_first"), F.max(rank).alias("_end"))
    )
    block_maxima = blocks.groupBy(*keys, "_size", "_block").agg(
        F.max(value_col).alias(value_col)
    )
    # Ranks start at 1, so a block's size never exceeds any rank it contains.
    lookups = ranked.groupBy(*keys, "turn", rank).agg(F.max("_so_far").alias("_so_far"))
    lookups = _explode_block_sizes(lookups, rank).withColumn(
        "_block", floor_div(rank, F.col("_size"))
    )
    joined = lookups.join(block_maxima, [*keys, "_size", "_block"], "left")
    return joined.groupBy(*keys, "turn").agg(
        F.max(F.greatest(value_col, "_so_far")).alias(value_col)
    )


def _explode_block_sizes(df: DataFrame, max_size: Column) -> DataFrame:
    """Explode each row into one row per power of two up to `max_size`, stored in `_size`."""
    levels = df.withColumn(
        "_size", F.explode(F.sequence(F.lit(0), F.length(F.bin(max_size)) - 1))
    )
    return levels.withColumn("_size", F.expr("shiftleft(1L, _size)"))


def _aligned_blocks(ranges: DataFrame) -> DataFrame:
    """Return, for each block size, the first and last `_block` contained in the rank range [`_first`, `_end`)."""
    size = F.col("_size")
    first_block = floor_div(F.col("_first") + size - 1, size)
    last_block = floor_div(F.col("_end"), size) - 1
    valid_sizes = _explode_block_sizes(ranges, F.col("_end") - F.col("_first")).where(
        first_block <= last_block
    )
    return valid_sizes.withColumn(
        "_block", F.explode(F.array_distinct(F.array(first_block, last_block)))
    )
