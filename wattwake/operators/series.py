"""Skew-tolerant window operations over ordered series of any length.

`Window.partitionBy(vessel)` sends a vessel's whole history to one task. Partitioning by day only moves
the problem, since a stuck or missing clock puts any number of rows into one day. `Series` therefore
counts rows per key first, and splits each series that is too long for a task into slices of about equal
size, at boundaries sampled from its own sort keys. An operation then has three steps:

1. apply an ordinary window function within each slice;
2. aggregate each slice to one row, and combine these in order into each slice's carry-over from its neighbours;
3. broadcast join the carry-over values back to the slice's rows.

The number of slices depends on shuffle parallelism rather than data size, and is capped by `MAX_SLICES`,
so both broadcast tables are small at any scale. The rows are shuffled and sorted once for a whole chain
of operations. If no series is too long, only the first step runs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattwake.functions.numbers import zero_if_null, total
from wattwake.operators.limits import short_series_rows
from wattwake.sources.storage import reliable_checkpoint, estimate_source_bytes, stage

MAX_SLICES = 100_000
# Slices are hash-partitioned, which balances the load only if each task gets many.
_SLICES_PER_SHARE = 16
_SAMPLES_PER_SLICE = 16
_MAX_NAMED_KEYS = 100
# Assumed row size, used to skip counting inputs too small to hold a long series. It only affects performance.
_STORED_BYTES_PER_ROW = 16
_IS_CUT = "_is_cut"
_SLICE = "_slice"
_CUTS = "_cuts"


@dataclass(frozen=True)
class Series:
    """Rows partitioned by `keys` and ordered within each partition. Build one with `Series.of`."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: Column | None = None
    """Predicate matching the rows of sliced series; None if no series is sliced."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        sized_by: DataFrame | None = None,
        merge_copies: bool = False,
    ) -> Series:
        """Build a series ordered by `order_by`, ascending with nulls first. Large inputs are counted eagerly.

        Keys should not be null: a series with a null key gives correct results but is never sliced.

        If `df` is expensive to compute, pass as `sized_by` a cheap table with similar row counts for the
        key columns it has. It is counted instead, and `df` is staged and counted only if that shows skew.
        With `merge_copies`, identical rows are deduplicated, with their count in `copies`.
        """
        if sized_by is None:
            sizing = _detect_skew(df, keys)
        else:
            sizing = _detect_skew(
                sized_by, [key for key in keys if key in sized_by.columns]
            )
        if merge_copies:
            # Short series deduplicate within the window's shuffle; long ones must be reduced before any shuffle.
            partitioned = df if sizing else df.repartition(*keys)
            df = partitioned.groupBy(*df.columns).agg(F.count("*").alias("copies"))
        if sizing and (merge_copies or sized_by is not None):
            df = stage(df)
            sizing = _detect_skew(df, keys)
        if not sizing:
            return cls(df, tuple(keys), tuple(order_by))
        sliced, is_cut = _with_slices(df, keys, order_by, sizing)
        return cls(sliced, tuple(keys), tuple(order_by), is_cut)

    def rows(self) -> DataFrame:
        """Return the rows with all columns added so far."""
        return self.frame.drop(_IS_CUT, _SLICE)

    def then_by(self, *tiebreakers: str) -> Series:
        """Add tiebreaker columns to the ordering. They may be large, since slice boundaries do not use them."""
        return replace(self, order=(*self.order, *tiebreakers))

    def with_columns(self, **columns: Column) -> Series:
        """Add or replace columns that depend only on the current row."""
        return replace(self, frame=self.frame.withColumns(columns))

    def where(self, condition: Column) -> Series:
        """Filter the rows; later operations see only those that match."""
        return replace(self, frame=self.frame.where(condition))

    def previous(self, **columns: Column) -> Series:
        """Add each expression's last non-null value among the preceding rows.

        A struct is never null, so it always yields the immediately preceding row.
        """
        return self._scan(columns, _last_before, self._last_given, F.coalesce)

    def latest(self, **columns: Column) -> Series:
        """Forward-fill each expression: add its last non-null value up to and including the current row."""
        with_previous = self.previous(
            **{f"_earlier_{name}": value for name, value in columns.items()}
        )
        filled = {
            name: F.coalesce(value, f"_earlier_{name}")
            for name, value in columns.items()
        }
        return replace(
            self,
            frame=with_previous.frame.withColumns(filled).drop(
                *[f"_earlier_{n}" for n in columns]
            ),
        )

    def following(self, **columns: Column) -> Series:
        """Add each expression's value on the next row. The expressions must never be null."""
        return self._scan(
            columns,
            _next_value,
            lambda value: F.min_by(value, F.struct(*self.order)),
            F.coalesce,
        )

    def greatest_before(self, **columns: Column) -> Series:
        """Add each expression's maximum over the preceding rows."""
        return self._scan(columns, _max_before, F.max, F.greatest)

    def running_total(self, **amounts: Column) -> Series:
        """Add the cumulative sum of each non-negative amount, including the current row; null counts as 0.

        Each slice carries over its last running value rather than a separately computed sum, which could
        differ in the last bit and make the total decrease at a slice boundary.
        """
        running_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {
            name: F.sum(zero_if_null(amount)).over(running_window)
            for name, amount in amounts.items()
        }
        df = self.frame.withColumns(totals)
        if self.is_cut is not None:
            carry_df = self._inherited(
                df, {name: F.max(name) for name in amounts}, _sum_before
            )
            df = self._hand_over(
                df,
                carry_df,
                lambda slice_total, carry: slice_total + zero_if_null(carry),
            )
        return replace(self, frame=df)

    def numbered(self, name: str, starts: Column | None = None) -> Series:
        """Number the rows from 1 or, given `starts`, the runs of rows that begin where it is true."""
        increment = F.lit(1) if starts is None else F.when(starts, 1)
        return self.running_total(**{name: increment})

    def with_ordinal(self, name: str) -> Series:
        """Add a monotonically increasing ordinal that may have gaps; cheaper than `numbered`.

        `min_by` and `max_by` over it select first and last values in a hash aggregation.
        """
        offset = F.shiftleft(
            (F.lit(0) if self.is_cut is None else F.col(_SLICE)).cast("long"), 32
        )
        return self.with_columns(
            **{name: offset + F.row_number().over(self._within_slice())}
        )

    def with_slice(self, name: str) -> Series:
        """Add the row's slice index, which increases along the series; null if the series is not sliced."""
        slice_index = (
            F.lit(None).cast("int")
            if self.is_cut is None
            else F.when(F.col(_IS_CUT), F.col(_SLICE))
        )
        return self.with_columns(**{name: slice_index})

    def _within_slice(self) -> WindowSpec:
        slice_cols = () if self.is_cut is None else (_IS_CUT, _SLICE)
        return Window.partitionBy(*self.keys, *slice_cols).orderBy(*self.order)

    def _last_given(self, value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))

    def _scan(
        self,
        columns: Mapping[str, Column],
        window_fn: Callable[[Column, WindowSpec], Column],
        agg_fn: Callable[[Column], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> Series:
        """Apply a window function that excludes the current row, first within slices and then across them."""
        window = self._within_slice()
        df = self.frame.withColumns(
            {name: window_fn(value, window) for name, value in columns.items()}
        )
        if self.is_cut is not None:
            aggregates = {name: agg_fn(value) for name, value in columns.items()}
            df = self._hand_over(
                df, self._inherited(self.frame, aggregates, window_fn), combine_fn
            )
        return replace(self, frame=df)

    def _inherited(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Column],
        window_fn: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Return one row per slice of a sliced series, with the carry-over from other slices in `_inherited`."""
        # Grouping by the window's partition columns lets the aggregation follow it without another shuffle.
        slices = df.where(self.is_cut).groupBy(*self.keys, _IS_CUT, _SLICE)
        slices = slices.agg(
            *[aggregate.alias(name) for name, aggregate in aggregates.items()]
        )
        series_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        values = F.struct(
            *[window_fn(F.col(name), series_window).alias(name) for name in aggregates]
        )
        return reliable_checkpoint(
            slices.select(*self.keys, _SLICE, values.alias("_inherited"))
        )

    def _hand_over(
        self,
        df: DataFrame,
        carry_df: DataFrame,
        combine_fn: Callable[[Column, Column], Column],
    ) -> DataFrame:
        names = carry_df.schema["_inherited"].dataType.names
        joined = df.join(F.broadcast(carry_df), [*self.keys, _SLICE], "left")
        combined = {
            name: combine_fn(F.col(name), F.col("_inherited")[name]) for name in names
        }
        return joined.withColumns(combined).select(*df.columns)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _last_before(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(_preceding_frame(window))


def _max_before(value: Column, window: WindowSpec) -> Column:
    return F.max(value).over(_preceding_frame(window))


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(_preceding_frame(window))


def _next_value(value: Column, window: WindowSpec) -> Column:
    return F.lead(value).over(window)


class _SliceSizing(NamedTuple):
    """Target row counts per task and per slice."""

    task_rows: int
    slice_rows: int


def _detect_skew(df: DataFrame, keys: Sequence[str]) -> _SliceSizing | None:
    """Return the target task and slice sizes, or None if every series fits within the target task size."""
    spark = df.sparkSession
    min_task_rows = short_series_rows(spark)
    if estimate_source_bytes(df) <= min_task_rows * _STORED_BYTES_PER_ROW:
        return None
    total_rows, max_key_rows = (
        df.groupBy(*keys)
        .count()
        .agg(total("count"), zero_if_null(F.max("count")))
        .first()
    )
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_SLICES
    )
    task_rows = max(min_task_rows, total_rows // num_partitions)
    slice_rows = math.ceil(max(task_rows / _SLICES_PER_SHARE, total_rows / MAX_SLICES))
    return _SliceSizing(task_rows, slice_rows) if max_key_rows > task_rows else None


def _with_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sizing: _SliceSizing
) -> tuple[DataFrame, Column]:
    """Add each row's slice index: the number of slice boundaries in its series at or before the row.

    The sample holds about `_SAMPLES_PER_SLICE * MAX_SLICES` rows at most. The choice of boundaries does not
    affect results; they are checkpointed so that every reader and every retried task sees the same ones.
    Also returns the predicate matching the rows of sliced series.
    """
    sort_key = F.struct(*order_by)
    stride = min(_SAMPLES_PER_SLICE, sizing.slice_rows)
    sample = df.select(*keys, sort_key.alias("position")).sample(
        stride / sizing.slice_rows, seed=0
    )
    quantiles = F.filter(
        F.sort_array(F.collect_list("position")), lambda _, i: (i + 1) % stride == 0
    )
    needs_slicing = F.size(_CUTS) >= sizing.task_rows / sizing.slice_rows / 2
    bounds = reliable_checkpoint(
        sample.groupBy(*keys).agg(quantiles.alias(_CUTS)).where(needs_slicing)
    )
    max_bounds, hot_keys = (
        bounds.coalesce(1)
        .agg(zero_if_null(F.max(F.size(_CUTS))), F.collect_set(keys[0]))
        .first()
    )
    # With few hot keys, a pushed-down IN filter lets the scans for slice aggregates skip row groups without them.
    key_filter = (
        F.col(keys[0]).isin(hot_keys)
        if len(hot_keys) <= _MAX_NAMED_KEYS
        else F.lit(True)
    )

    # Binary search, unrolled so that it stays in generated code and never copies the array.
    sliced = df.join(F.broadcast(bounds), list(keys), "left")
    sliced = sliced.withColumns(
        {_IS_CUT: F.col(_CUTS).isNotNull(), _SLICE: F.lit(0), "_position": sort_key}
    )
    for bit in reversed(range(max_bounds.bit_length())):
        candidate = F.col(_SLICE) + 2**bit
        reached_bound = F.get(_CUTS, candidate - 1) <= F.col("_position")
        sliced = sliced.withColumn(
            _SLICE, F.when(reached_bound, candidate).otherwise(F.col(_SLICE))
        )
    # The optimizer traces join keys back through projections, which would triple the expression at every
    # step of the search. A generator acts as an optimization barrier.
    slice_index = F.explode(F.array(_SLICE)).alias(_SLICE)
    return sliced.select(*df.columns, _IS_CUT, slice_index), key_filter & F.col(_IS_CUT)
