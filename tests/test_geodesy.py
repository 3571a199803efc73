"""Tests comparing distances with an independent reference: numerical integration of the geodesic equations."""

import numpy as np
import pytest

from tests.builders import frame
from wattwake.functions.geodesy import (
    EQUATOR_RADIUS_M,
    FLATTENING,
    METRES_PER_NM,
    geodesic_nm,
    nearby_nm,
    position,
)

POLE_TO_POLE_M = 20_003_931.4586


def integrate_geodesics(
    lat: np.ndarray,
    lon: np.ndarray,
    azimuth: np.ndarray,
    distance_m: np.ndarray,
    steps: int = 4000,
):
    """Compute geodesic endpoints using fourth-order Runge-Kutta integration."""
    eccentricity_sq = FLATTENING * (2 - FLATTENING)

    def derivative(state: np.ndarray) -> np.ndarray:
        phi, _, alpha = state
        w = 1 - eccentricity_sq * np.sin(phi) ** 2
        prime_vertical_radius = EQUATOR_RADIUS_M / np.sqrt(w)
        meridional_radius = EQUATOR_RADIUS_M * (1 - eccentricity_sq) / w**1.5
        lon_rate = np.sin(alpha) / (prime_vertical_radius * np.cos(phi))
        return np.array(
            [np.cos(alpha) / meridional_radius, lon_rate, lon_rate * np.sin(phi)]
        )

    state, step = np.radians([lat, lon, azimuth]), distance_m / steps
    for _ in range(steps):
        k1 = derivative(state)
        k2 = derivative(state + step / 2 * k1)
        k3 = derivative(state + step / 2 * k2)
        state = state + step / 6 * (
            k1 + 2 * k2 + 2 * k3 + derivative(state + step * k3)
        )
    return np.degrees(state[:2])


def compute_distances(
    spark, pairs: list[tuple], distance_fn=geodesic_nm
) -> list[float | None]:
    endpoints_df = frame(spark, pairs, "a double, b double, c double, d double")
    distance_m = distance_fn(position("a", "b"), position("c", "d")) * METRES_PER_NM
    return [row[0] for row in endpoints_df.select(distance_m).collect()]


def test_distances_match_integration_from_short_range_to_near_antipodal(spark):
    rng = np.random.default_rng(1)
    expected_m = np.concatenate(
        [np.geomspace(20, 1.9e7, 200), rng.uniform(1.9e7, 1.9969e7, 100)]
    )
    lat = rng.uniform(-70, 70, len(expected_m))
    lon = rng.uniform(-180, 180, len(expected_m))
    azimuth = rng.uniform(25, 155, len(expected_m)) * rng.choice(
        [-1, 1], len(expected_m)
    )
    pairs = list(
        zip(lat, lon, *integrate_geodesics(lat, lon, azimuth, expected_m), strict=True)
    )
    assert compute_distances(spark, pairs) == pytest.approx(
        expected_m, rel=2e-9, abs=1e-5
    )
    assert compute_distances(spark, pairs, nearby_nm) == pytest.approx(
        expected_m, rel=0.1
    )


def test_antipodal_distance_equals_pole_to_pole_distance(spark):
    pairs = [(0, 0, 0, 180), (35, 10, -35, -170), (90, 0, -90, 0)]
    assert compute_distances(spark, pairs) == pytest.approx(
        [POLE_TO_POLE_M] * 3, rel=1e-9
    )


def test_geodesic_leaves_equator_only_for_near_antipodal_points(spark):
    equatorial_m, near_antipodal_m = compute_distances(
        spark, [(0, 0, 0, 170), (0, 0, 0, 179.5)]
    )
    assert equatorial_m == pytest.approx(EQUATOR_RADIUS_M * np.radians(170), rel=1e-9)
    assert near_antipodal_m == pytest.approx(19_980_861.9089, rel=1e-9)


def test_longitudes_wrap_and_invalid_coordinates_return_null(spark):
    across_180, across_0 = compute_distances(
        spark, [(10, 179.9999, 10, -179.9999), (10, -0.0001, 10, 0.0001)]
    )
    assert across_180 == pytest.approx(across_0)
    assert compute_distances(
        spark, [(5, 5, 5, 5), (91, 181, 5, 5), (None, 1, 1, 1), (1, None, 1, 1)]
    ) == [0, None, None, None]
