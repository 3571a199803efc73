"""Connected components of graphs, and of cells on a grid that wraps around like longitude."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattwake.operators.lookups import lookup_join
from wattwake.sources.storage import reliable_checkpoint, stage

TILE_CELLS = 250
# Tiles are labelled in batches of about this many cells, regardless of sparsity.
_BATCH_CELLS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges (`a`, `b`) to `root`, the minimum node in its component. Roots get no row.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), "Connected components in
    MapReduce and beyond". Each step shortens all paths at once and never adds edges, so even a very
    long path converges in few iterations.
    """
    oriented_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    current_edges = reliable_checkpoint(
        oriented_edges.where(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = reliable_checkpoint(_small_star(_large_star(current_edges)))
    return current_edges


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, computed within one task from the edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return roots


def grid_components(
    cells: DataFrame, width: int, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Label each cell (`row`, `col`) with `component`, the minimum `row * width + col` in its connected component.

    Uses 8-connectivity, and the last column wraps around to the first. Tiles of bounded size are labelled
    independently. Each tile overlaps the first row and column of the next tiles, and only the labels that
    share an overlapping cell are merged by `connected_components`.
    """
    if width % tile_cells:
        raise ValueError("the tile size must divide the width of the grid")
    cells = stage(cells)
    row_offset = F.col("row") % tile_cells
    col_offset = F.col("col") % tile_cells
    tiled_cells = (
        cells.withColumn(
            "down",
            F.explode(F.sequence(row_offset, F.lit(tile_cells), F.lit(tile_cells))),
        )
        .withColumn(
            "across",
            F.explode(F.sequence(col_offset, F.lit(tile_cells), F.lit(tile_cells))),
        )
        .select(
            (F.col("row") - F.col("down")).alias("tile_row"),
            F.pmod(F.col("col") - F.col("across"), F.lit(width)).alias("tile_col"),
            "down",
            "across",
            F.col("row").cast("long"),
            F.col("col").cast("long"),
            (F.col("row").cast("long") * width + F.col("col")).alias("id"),
        )
    )
    batch_id = F.pmod(
        F.xxhash64("tile_row", "tile_col"),
        F.lit(math.ceil((cells.count() + 1) / _BATCH_CELLS)),
    )
    tile_labels = tiled_cells.groupBy(batch_id).applyInArrow(
        _label_tiles, "row long, col long, label long"
    )
    # A cell belongs to at most four tiles.
    labelled_cells = stage(
        tile_labels.groupBy("row", "col").agg(F.collect_set("label").alias("labels"))
    )
    min_label = F.array_min("labels")
    roots = connected_components(
        labelled_cells.select(min_label.alias("a"), F.explode("labels").alias("b"))
    )
    return (
        labelled_cells.withColumn("node", min_label)
        .join(roots, "node", "left")
        .select("row", "col", F.coalesce("root", "node").alias("component"))
    )


def _label_tiles(cells: pa.Table) -> pa.Table:
    """Label the components of each tile with their minimum id. Tiles share one flat index, separated by padding."""
    cells = cells.sort_by("id")
    tile_row, tile_col, row_offset, col_offset, ids = (
        cells[name].to_numpy().astype(np.int64)
        for name in ("tile_row", "tile_col", "down", "across", "id")
    )
    stride = max(row_offset.max(), col_offset.max()) + 2
    tile_index = np.unique(np.stack([tile_row, tile_col]), axis=1, return_inverse=True)[
        1
    ].ravel()
    positions = (tile_index * stride + row_offset) * stride + col_offset
    sort_order = np.argsort(positions)
    neighbour_positions = positions + np.array(
        [[1], [stride - 1], [stride], [stride + 1]]
    )
    candidates = sort_order[
        np.searchsorted(positions, neighbour_positions, sorter=sort_order)
        % len(positions)
    ]
    direction, cell_index = np.nonzero(positions[candidates] == neighbour_positions)
    labels = ids[
        local_connected_components(
            len(ids), cell_index, candidates[direction, cell_index]
        )
    ]
    return cells.select(["row", "col"]).append_column("label", pa.array(labels))


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add `least`, the minimum smaller neighbour of each edge's `endpoint_col`.

    The edges of a high-degree node are spread across several tasks to avoid skew.
    """
    return lookup_join(
        edges,
        stage(
            edges.groupBy(F.col("node").alias(endpoint_col)).agg(
                F.min("root").alias("least")
            )
        ),
        [endpoint_col],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "root")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = _with_min_neighbour(edges, "node")
    return joined.select(
        source_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    violation_flags = endpoints.groupBy("id").agg(
        (F.bool_or(F.col("role") == "node") & (F.count("*") > 1)).alias("tangled")
    )
    return violation_flags.where("tangled").isEmpty()
