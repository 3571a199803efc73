"""Douglas-Peucker simplification of polylines of any length.

The algorithm keeps the point of a span that lies farthest from the segment between its endpoints, and then
recurses on both halves. The halves are independent. Spans too long for a task are therefore split by
Spark aggregations first, and each short span is simplified with NumPy; the result is the same.
"""

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwake.functions.numbers import clamp, zero_if_null, floor_div
from wattwake.operators.groups import apply_to_groups, compute_group_sizes
from wattwake.operators.limits import max_group_rows
from wattwake.sources.storage import stage

# Distances are compared in whole millimetres, so that floating-point error cannot break ties between points.
_MM_PER_METRE = 1000
_FIRST_SPAN = -1


def simplify_lines(
    points: DataFrame, keys: Sequence[str], tolerance_m: float
) -> DataFrame:
    """Simplify each line identified by `keys` and return the retained rows.

    Points must have `x` and `y` in metres and a positive, consecutive `ordinal`. Distance ties go to the earliest.
    """
    keys = list(keys)
    tolerance_mm = round(tolerance_m * _MM_PER_METRE)
    points = stage(points)
    sizes = compute_group_sizes(points, keys)
    spans = points.withColumn("span", F.lit(_FIRST_SPAN).cast("long"))
    if sizes.oversized is not None:
        long_lines = stage(sizes.oversized)
        split_spans = _split_long_spans(
            stage(points.join(long_lines, keys, "left_semi")), keys, tolerance_mm
        )
        spans = spans.join(long_lines, keys, "left_anti").unionByName(split_spans)

    def simplify_batch(batch: pa.Table, span_starts: np.ndarray) -> pa.Table:
        keep_mask = _douglas_peucker(
            batch["x"].to_numpy(), batch["y"].to_numpy(), span_starts, tolerance_mm
        )
        # A split point ends one span and starts the next; emit it only from the former to avoid a duplicate.
        keep_mask[span_starts] = batch["span"].to_numpy()[span_starts] == _FIRST_SPAN
        return batch.filter(keep_mask)

    return apply_to_groups(
        spans, [*keys, "span"], "ordinal", sizes.rows, simplify_batch, spans.schema
    ).drop("span")


def _split_long_spans(
    points: DataFrame, keys: list[str], tolerance_mm: int
) -> DataFrame:
    """Return the points with their `span`, splitting until each span fits in a task or reduces to its endpoints.

    Each pass reads the points but writes only the span endpoints.
    """
    limit = max_group_rows(points.sparkSession)
    ordinal = F.col("ordinal")
    first = F.col("start.ordinal")
    last = F.col("end.ordinal")

    def join_points(spans: DataFrame) -> DataFrame:
        cells = spans.withColumn(
            "cell",
            F.explode(F.sequence(floor_div(first, limit), floor_div(last, limit))),
        )
        joined = points.withColumn("cell", floor_div(ordinal, limit)).join(
            cells, [*keys, "cell"]
        )
        return joined.where(ordinal.between(first, last))

    endpoints = _vertex_by(F.min_by, ordinal).alias("start"), _vertex_by(
        F.max_by, ordinal
    ).alias("end")
    pending = stage(
        points.groupBy(*keys)
        .agg(*endpoints)
        .withColumn("span", F.lit(_FIRST_SPAN).cast("long"))
    )
    needs_split = ~F.col("is_straight") & (last - first >= limit)
    finished = []
    while not pending.isEmpty():
        subspans = stage(
            _split_at_farthest_point(join_points(pending), keys, tolerance_mm)
        )
        finished.append(subspans.where(~needs_split))
        pending = subspans.where(needs_split)
    span_points = join_points(reduce(DataFrame.unionByName, finished))
    return span_points.where(~F.col("is_straight") | ordinal.isin(first, last)).select(
        *points.columns, "span"
    )


def _split_at_farthest_point(
    span_points: DataFrame, keys: list[str], tolerance_mm: int
) -> DataFrame:
    """Split each span at its farthest point, whose ordinal is the second half's ID, or mark the span as straight."""
    start = F.col("start")
    end = F.col("end")
    pivot = F.col("pivot")

    def make_span(
        span_id: Column,
        start_point: Column,
        end_point: Column,
        is_straight: bool = False,
    ) -> Column:
        fields = {
            "span": span_id,
            "start": start_point,
            "end": end_point,
            "is_straight": F.lit(is_straight),
        }
        return F.struct(*[value.alias(field) for field, value in fields.items()])

    # Encode "farthest, then earliest" as one number: unlike a struct, it can be aggregated without a sort.
    priority = F.col("offset").cast("decimal(18,0)") * 10**18 - F.col("ordinal")
    pivots = (
        span_points.withColumn("offset", _segment_distance_mm(start, end))
        .groupBy(*keys, "span", "start", "end")
        .agg(
            F.max("offset").alias("offset"),
            _vertex_by(F.max_by, priority).alias("pivot"),
        )
    )
    halves = F.array(
        make_span(F.col("span"), start, pivot), make_span(pivot["ordinal"], pivot, end)
    )
    spans = F.when(F.col("offset") > tolerance_mm, halves).otherwise(
        F.array(make_span(F.col("span"), start, end, True))
    )
    return pivots.select(*keys, F.inline(spans))


def _vertex_by(agg_fn: Callable[[str, Column], Column], sort_key: Column) -> Column:
    return F.struct(
        *[agg_fn(name, sort_key).alias(name) for name in ("ordinal", "x", "y")]
    )


def _segment_distance_mm(start: Column, end: Column) -> Column:
    """Return the distance from the row's point to the segment, using the same arithmetic as `_douglas_peucker`."""
    dx = end["x"] - start["x"]
    dy = end["y"] - start["y"]
    x = F.col("x") - start["x"]
    y = F.col("y") - start["y"]
    fraction = zero_if_null(F.try_divide(x * dx + y * dy, dx * dx + dy * dy))
    fraction = clamp(fraction, 0.0, 1.0)
    return F.floor(F.hypot(x - fraction * dx, y - fraction * dy) * _MM_PER_METRE + 0.5)


def _douglas_peucker(
    xs: np.ndarray, ys: np.ndarray, span_starts: np.ndarray, tolerance_mm: int
) -> np.ndarray:
    """Return a mask of points to keep for spans beginning at `span_starts`. Each pass splits all pending segments."""
    lengths = np.diff(span_starts, append=len(xs))
    span_ends = span_starts + lengths - 1
    keep_mask = np.zeros(len(xs), dtype=bool)
    keep_mask[span_starts] = keep_mask[span_ends] = True
    indices = np.flatnonzero(~keep_mask)
    start = span_starts.repeat(lengths)[indices]
    end = span_ends.repeat(lengths)[indices]
    while len(indices):
        dx, dy = xs[end] - xs[start], ys[end] - ys[start]
        x = xs[indices] - xs[start]
        y = ys[indices] - ys[start]
        length_sq = dx * dx + dy * dy
        fraction = np.divide(
            x * dx + y * dy, length_sq, out=np.zeros_like(x), where=length_sq > 0
        ).clip(0, 1)
        distance = np.floor(
            np.hypot(x - fraction * dx, y - fraction * dy) * _MM_PER_METRE + 0.5
        )

        is_segment_start = np.diff(start, prepend=-1) > 0
        segment_starts = np.flatnonzero(is_segment_start)
        segment_ids = np.cumsum(is_segment_start) - 1
        max_distance = np.maximum.reduceat(distance, segment_starts)[segment_ids]
        pivot = np.minimum.reduceat(
            np.where(distance == max_distance, indices, len(xs)), segment_starts
        )[segment_ids]
        exceeds_tolerance = max_distance > tolerance_mm
        keep_mask[pivot[exceeds_tolerance]] = True

        start = np.where(indices > pivot, pivot, start)
        end = np.where(indices < pivot, pivot, end)
        is_pending = exceeds_tolerance & (indices != pivot)
        indices = indices[is_pending]
        start = start[is_pending]
        end = end[is_pending]
    return keep_mask
