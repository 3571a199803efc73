"""Tests comparing route simplification, connected components and coverage with brute-force implementations."""

import math
import random
from itertools import groupby, pairwise

import numpy as np

from tests.builders import frame, collect_tuples
from tests.comparison import run_sql
from wattwake.operators.components import connected_components, grid_components
from wattwake.operators.simplify import simplify_lines
from wattwake.plans.logbook.queries import approx_waters_covered, route_waypoints
from wattwake.sql_definitions import load_sql_definition


def douglas_peucker(points: list[complex], first: int, last: int) -> set[int]:
    """Return the indices retained by the standard recursive Douglas-Peucker algorithm with a 10 m tolerance."""

    def distance_to_segment_mm(index: int) -> int:
        segment = points[last] - points[first]
        offset = points[index] - points[first]
        fraction = min(max((offset / segment).real, 0), 1) if segment else 0
        return round(abs(offset - fraction * segment) * 1000)

    pivot = max(range(first + 1, last), key=distance_to_segment_mm, default=None)
    if pivot is None or distance_to_segment_mm(pivot) <= 10_000:
        return {first, last}
    return douglas_peucker(points, first, pivot) | douglas_peucker(points, pivot, last)


def on_chart(row: dict) -> bool:
    return (
        bool(row["gps_lat"] and row["gps_lon"])
        and abs(row["gps_lat"]) <= 90
        and abs(row["gps_lon"]) <= 180
    )


def test_waypoints_match_recursive_douglas_peucker(either_spark, odd_fleet_dir):
    trip_rows = run_sql(load_sql_definition("trip_rows"), odd_fleet_dir).to_pylist()
    gps_fixes = sorted(
        filter(on_chart, trip_rows), key=lambda row: (row["vessel_id"], row["seq"])
    )
    expected = []
    for trip_key, group in groupby(
        gps_fixes, key=lambda row: (row["vessel_id"], row["trip_no"])
    ):
        rows = list(group)
        lat, lon = rows[0]["gps_lat"], rows[0]["gps_lon"]
        east_offsets = [
            math.cos(math.radians(lat)) * ((row["gps_lon"] - lon + 180) % 360 - 180)
            for row in rows
        ]
        points = [
            111120 * complex(x, row["gps_lat"] - lat)
            for x, row in zip(east_offsets, rows, strict=True)
        ]
        waypoint_indices = sorted(douglas_peucker(points, 0, len(rows) - 1))
        expected += [
            (*trip_key, n, rows[i]["source_file"], rows[i]["line_no"])
            for n, i in enumerate(waypoint_indices, start=1)
        ]
    actual_df = route_waypoints(either_spark, odd_fleet_dir)
    assert (
        collect_tuples(
            actual_df, "vessel_id", "trip_no", "waypoint_no", "source_file", "line_no"
        )
        == expected
    )


def test_simplification_matches_reference_when_lines_are_split_across_tasks(
    strained_spark,
):
    rng = random.Random(2)
    lines = [
        np.cumsum(
            [complex(rng.uniform(-3, 9), rng.uniform(-8, 8)) for _ in range(200)]
        ).tolist(),
        [complex(x, 0) for x in range(100)],
        [
            50 * complex(math.cos(step * math.tau / 90), math.sin(step * math.tau / 90))
            for step in [*range(90), 0]
        ],
        [complex(x, 30 * (x in (25, 55))) for x in range(80)],
        [0j],
    ]
    rows = [
        (n, i + 1, point.real, point.imag)
        for n, line in enumerate(lines)
        for i, point in enumerate(line)
    ]
    simplified_df = simplify_lines(
        frame(strained_spark, rows, "line int, ordinal long, x double, y double"),
        ["line"],
        10,
    )
    expected = [
        (n, i + 1)
        for n, line in enumerate(lines)
        for i in sorted(douglas_peucker(line, 0, len(line) - 1))
    ]
    assert collect_tuples(simplified_df, "line", "ordinal") == expected


def test_long_shuffled_chain_is_one_connected_component(spark):
    chain = random.Random(4).sample(range(10, 210), 200)
    edges_df = frame(spark, [*pairwise(chain), (1, 2), (2, 1), (5, 5)], "a int, b int")
    assert collect_tuples(connected_components(edges_df)) == [
        (2, 1),
        *[(node, 10) for node in range(11, 210)],
    ]


def test_grid_components_match_flood_fill_across_tiles_and_wraparound(spark):
    rng, width = random.Random(6), 40
    cells = {
        (row, col) for row in range(30) for col in range(width) if rng.random() < 0.33
    }
    expected = {}
    for seed in sorted(cells):
        stack = [seed]
        while stack:
            row, col = cell = stack.pop()
            if cell in cells and cell not in expected:
                expected[cell] = seed[0] * width + seed[1]
                stack += [
                    (row + i, (col + j) % width) for i in (-1, 0, 1) for j in (-1, 0, 1)
                ]
    actual_df = grid_components(
        frame(spark, sorted(cells), "row int, col int"), width, tile_cells=8
    )
    assert collect_tuples(actual_df) == sorted(
        (*cell, label) for cell, label in expected.items()
    )


def test_approximate_distinct_cell_count_is_within_tolerance(spark, fleet_dir):
    rows = filter(
        on_chart, run_sql(load_sql_definition("track_rows"), fleet_dir).to_pylist()
    )
    cells_by_scope: dict[int | None, list] = {}
    for row in rows:
        cell = math.floor(row["gps_lat"] * 1e4), math.floor(row["gps_lon"] * 1e4)
        for scope in (row["vessel_id"], None):
            cells_by_scope.setdefault(scope, []).append(cell)
    estimates = approx_waters_covered(spark, fleet_dir).collect()
    assert len(estimates) == len(cells_by_scope)
    for scope, vessel_id, position_count, approx_count in estimates:
        exact_count = len(set(cells_by_scope[vessel_id]))
        assert (scope, position_count) == (
            "fleet" if vessel_id is None else "vessel",
            len(cells_by_scope[vessel_id]),
        )
        assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)
