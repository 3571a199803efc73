"""K-means for large point sets in the square [-1, 1] x [-1, 1].

Trying several initialisations on the full dataset would take dozens of passes. Instead, one pass aggregates
the points on a fixed grid, the initialisations are tried on those few weighted cells, and Lloyd's algorithm
then refines the best result on the full dataset, which takes one or two further passes.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattwake.functions.numbers import clamp, has_multiple_values

# At most 129 x 129 cells, regardless of the number of points.
_CELLS_PER_UNIT = 64
_NUM_STARTS = 10
_GRID_ITERATIONS = 50
_MIN_IMPROVEMENT = 1e-3
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cluster:
    """A cluster centre, with the number of points assigned to it and the sum of their squared distances."""

    x: float
    y: float
    size: int
    squared_error: float


def kmeans(points: DataFrame, k: int, tolerance: float = 0.002) -> list[Cluster]:
    """Cluster the points (`x`, `y`), returning fewer than `k` clusters only if there are fewer distinct points.

    Clusters are ordered by y, then x, and equidistant points are assigned to the earlier cluster. No cluster
    is empty, and each centre lies within `tolerance` of the mean of its points.
    """
    centres = _init_centres_from_grid(points, k)
    if not len(centres):
        return []
    while True:
        centres = centres[np.lexsort(centres.T)]
        assigned = _assign_clusters(points, centres)
        stats = _summarise_clusters(assigned)
        used_centres = centres[[row.cluster for row in stats]]
        means = np.array([(row.x, row.y) for row in stats])
        shifts = np.hypot(*(means - used_centres).T)
        improvement = sum(
            row.size * shift**2 for row, shift in zip(stats, shifts, strict=True)
        )
        is_significant = improvement > _MIN_IMPROVEMENT * sum(
            row.error for row in stats
        )
        splittable_ids = [row.cluster for row in stats if row.varied and row.error > 0]
        if shifts.max() > tolerance or (
            is_significant and shifts.max() > _ROUNDING_TOLERANCE
        ):
            centres = means
        elif len(stats) < k and splittable_ids:
            farthest = assigned.where(F.col("cluster").isin(splittable_ids)).agg(
                F.max(F.struct("error", "x", "y"))
            )
            centres = np.vstack([used_centres, farthest.first()[0][1:]])
        else:
            return [
                Cluster(*centre.tolist(), row.size, row.error)
                for centre, row in zip(used_centres, stats, strict=True)
            ]


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the index of the nearest centre, `cluster`, and the squared distance to it, `error`."""

    def square(value: Column) -> Column:
        return value * value

    errors = F.array(
        *[square(F.col("x") - x) + square(F.col("y") - y) for x, y in centres.tolist()]
    )
    with_errors = points.withColumn("errors", errors).withColumn(
        "error", F.array_min("errors")
    )
    return with_errors.withColumn(
        "cluster", F.array_position("errors", F.col("error")) - 1
    )


def _mean(axis: str) -> Column:
    """Return a mean aggregate that avoids rounding error when all values are equal."""
    return F.when(has_multiple_values(axis), F.avg(axis)).otherwise(F.min(axis))


def _summarise_clusters(assigned: DataFrame) -> list[Row]:
    """Collect one row of statistics per non-empty cluster, ordered by cluster index."""
    stats = assigned.groupBy("cluster").agg(
        F.count("*").alias("size"),
        _mean("x").alias("x"),
        _mean("y").alias("y"),
        F.sum("error").alias("error"),
        (has_multiple_values("x") | has_multiple_values("y")).alias("varied"),
    )
    return sorted(stats.collect())


def _init_centres_from_grid(points: DataFrame, k: int) -> np.ndarray:
    """Return the best centres from several k-means runs on the non-empty grid cells, weighted by point count."""
    grid = points.groupBy(
        *[
            F.floor(clamp(F.col(axis), -1.0, 1.0) * _CELLS_PER_UNIT)
            for axis in ("x", "y")
        ]
    )
    cells = np.array(
        sorted(grid.agg(_mean("x"), _mean("y"), F.count("*")).collect())
    ).reshape(-1, 5)
    coords, weights = cells[:, 2:4], cells[:, 4]
    if len(cells) <= k:
        return coords
    rng = np.random.default_rng(0)
    runs = [_run_weighted_kmeans(coords, weights, k, rng) for _ in range(_NUM_STARTS)]
    return min(
        runs,
        key=lambda centres: weights @ _squared_distances(coords, centres).min(axis=1),
    )


def _run_weighted_kmeans(
    coords: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means++ initialisation (Arthur and Vassilvitskii, 2007) followed by Lloyd's algorithm."""
    centres = np.empty((0, 2))
    sampling_weights = weights
    for _ in range(k):
        centres = np.vstack(
            [centres, rng.choice(coords, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * _squared_distances(coords, centres).min(axis=1)
    for _ in range(_GRID_ITERATIONS):
        labels = _squared_distances(coords, centres).argmin(axis=1)
        new_centres = centres.copy()
        for cluster in np.unique(labels):
            new_centres[cluster] = np.average(
                coords[labels == cluster], axis=0, weights=weights[labels == cluster]
            )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return centres


def _squared_distances(coords: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((coords[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
