"""Geodesic distances on the WGS-84 ellipsoid, in nautical miles.

Nearly all track segments are a few metres long and use a closed-form approximation that supports
whole-stage codegen. Only the rare long segments need the iterative method of T. Vincenty (1975),
"Direct and inverse solutions of geodesics on the ellipsoid with application of nested equations".
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The WGS-84 ellipsoid and the international nautical mile.
EQUATOR_RADIUS_M = 6378137.0
FLATTENING = 1 / 298.257223563
METRES_PER_NM = 1852.0

_POLAR_RADIUS_M = EQUATOR_RADIUS_M * (1 - FLATTENING)
_ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
_SECOND_ECCENTRICITY_SQUARED = _ECCENTRICITY_SQUARED / (1 - _ECCENTRICITY_SQUARED)

NEARBY_NM = 2.0
_NEAR_ANTIPODAL_ANGLE = math.radians(165)
_LONG_ARC_ANGLE = math.radians(60)
# Iteration counts that bring the relative error below 1e-9.
_SHORT_ARC_STEPS = 4
_LONG_ARC_STEPS = 8
_BISECTION_STEPS = 44
_AZIMUTH_STEPS = 3


def position(lat: Column | str = "gps_lat", lon: Column | str = "gps_lon") -> Column:
    """Build the (lat, lon) struct, in degrees, that the distance functions expect."""
    return F.named_struct(F.lit("lat"), lat, F.lit("lon"), lon)


def nearby_nm(start: Column, end: Column) -> Column:
    """Approximate the distance between nearby positions; null if either is missing or has an invalid latitude.

    The relative error is below 1e-9 up to `NEARBY_NM` and below 10% at any distance, so the result
    can also be used to check whether a segment is short.
    """
    w_squared = 1 - _ECCENTRICITY_SQUARED * F.pow(
        F.sin(F.radians(start["lat"] + end["lat"]) / 2), 2
    )
    sin_half_dlat = F.sin(F.radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["lon"] - start["lon"]) / 2)
    lon_term = (
        F.cos(F.radians(start["lat"]))
        * F.cos(F.radians(end["lat"]))
        * F.pow(sin_half_dlon, 2)
    )
    half_chord = F.sqrt(
        F.pow((1 - _ECCENTRICITY_SQUARED) / w_squared * sin_half_dlat, 2) + lon_term
    )
    metres = (
        2
        * EQUATOR_RADIUS_M
        / F.sqrt(w_squared)
        * F.asin(F.least(half_chord, F.lit(1.0)))
    )
    return F.when(_is_valid_point(start) & _is_valid_point(end), metres / METRES_PER_NM)


def geodesic_nm(start: Column, end: Column, nearby: Column | None = None) -> Column:
    """Compute the distance between any two positions; null if either is missing or has an invalid latitude.

    The iteration disables whole-stage codegen for the entire projection. When processing a track,
    compute `nearby_nm` as a separate column first and pass it as `nearby`.
    """
    nearby = nearby_nm(start, end) if nearby is None else nearby
    return F.when(
        nearby > NEARBY_NM,
        _let(_to_auxiliary_sphere(start, end), _long_range_distance_nm),
    ).otherwise(nearby)


def _is_valid_point(point: Column) -> Column:
    return (F.abs(point["lat"]) <= 90) & point["lon"].isNotNull()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _to_auxiliary_sphere(start: Column, end: Column) -> Column:
    """Return the sines and cosines of both reduced latitudes, and the longitude difference in [0, pi]."""
    u1, u2 = (
        F.atan((1 - FLATTENING) * F.tan(F.radians(point["lat"])))
        for point in (start, end)
    )
    return F.struct(
        F.sin(u1).alias("sin1"),
        F.cos(u1).alias("cos1"),
        F.sin(u2).alias("sin2"),
        F.cos(u2).alias("cos2"),
        F.radians(
            F.abs(F.pmod(end["lon"] - start["lon"] + 180, F.lit(360.0)) - 180)
        ).alias("lon"),
    )


def _long_range_distance_nm(ends: Column) -> Column:
    def compute_distance(angle: Column) -> Column:
        arc = _let(
            _solve_sphere_longitude(ends, angle),
            lambda sphere_dlon: _final_arc(ends, sphere_dlon, angle),
        )
        return _let(arc, _arc_length_nm)

    return _let(_great_circle_arc(ends, ends["lon"])["angle"], compute_distance)


def _great_circle_arc(ends: Column, sphere_dlon: Column) -> Column:
    """Return the arc between endpoints `sphere_dlon` radians of longitude apart on the auxiliary sphere."""
    east = ends["cos2"] * F.sin(sphere_dlon)
    north = ends["cos1"] * ends["sin2"] - ends["sin1"] * ends["cos2"] * F.cos(
        sphere_dlon
    )
    sin_product = ends["sin1"] * ends["sin2"]
    return F.struct(
        F.atan2(
            F.hypot(east, north),
            sin_product + ends["cos1"] * ends["cos2"] * F.cos(sphere_dlon),
        ).alias("angle"),
        (ends["cos1"] * F.sin(F.atan2(east, north))).alias("sin_azimuth"),
        sin_product.alias("sines"),
    )


def _cos_sq_equatorial_azimuth(arc: Column) -> Column:
    """Return the squared cosine of the equatorial azimuth: 0 along the equator, 1 along a meridian."""
    return 1 - F.pow(arc["sin_azimuth"], 2)


def _midpoint_term(arc: Column) -> Column:
    """Return cos(2 * sigma_m), where sigma_m is the angle from the equator to the arc's midpoint."""
    return F.cos(arc["angle"]) - 2 * arc["sines"] / F.greatest(
        _cos_sq_equatorial_azimuth(arc), F.lit(1e-15)
    )


def _longitude_correction_factor(arc: Column) -> Column:
    """Return the longitude correction (auxiliary sphere minus ellipsoid) per unit of `sin_azimuth`."""
    cos_sq_az = _cos_sq_equatorial_azimuth(arc)
    angle = arc["angle"]

    def compute_factor(terms: Column) -> Column:
        coeff_c, cos_2sigma_m = terms[0], terms[1]
        periodic_term = F.sin(angle) * (
            cos_2sigma_m
            + coeff_c * F.cos(angle) * (2 * cos_2sigma_m * cos_2sigma_m - 1)
        )
        return (1 - coeff_c) * FLATTENING * (angle + coeff_c * periodic_term)

    return _let(
        F.array(
            FLATTENING / 16 * cos_sq_az * (4 + FLATTENING * (4 - 3 * cos_sq_az)),
            _midpoint_term(arc),
        ),
        compute_factor,
    )


def _iterate(
    iterations: Column, start: Column, step: Callable[[Column], Column]
) -> Column:
    return F.aggregate(
        F.array_repeat(F.lit(0), iterations), start, lambda state, _: step(state)
    )


def _solve_sphere_longitude(ends: Column, angle: Column) -> Column:
    """Solve for the longitude difference on the auxiliary sphere, given the one on the ellipsoid.

    Fixed-point iteration converges in a few steps, but slows down as the `angle` between the endpoints
    grows and diverges for near-antipodal points. Those are solved by bisection.
    """
    use_bisection = angle > _NEAR_ANTIPODAL_ANGLE

    def refine_bracket(bracket: Column) -> Column:
        estimate = (bracket[0] + bracket[1]) / 2
        correction = _let(
            _great_circle_arc(ends, estimate),
            lambda arc: arc["sin_azimuth"] * _longitude_correction_factor(arc),
        )
        return _let(
            ends["lon"] + correction,
            lambda next_estimate: F.when(
                ~use_bisection, F.array(next_estimate, next_estimate)
            )
            .when(next_estimate > estimate, F.array(estimate, bracket[1]))
            .otherwise(F.array(bracket[0], estimate)),
        )

    steps = (
        F.when(use_bisection, _BISECTION_STEPS)
        .when(angle > _LONG_ARC_ANGLE, _LONG_ARC_STEPS)
        .otherwise(_SHORT_ARC_STEPS)
    )
    max_correction = F.when(use_bisection, FLATTENING * math.pi).otherwise(0.0)
    return _iterate(
        steps,
        F.array(ends["lon"], F.least(ends["lon"] + max_correction, F.lit(math.pi))),
        refine_bracket,
    )[0]


def _final_arc(ends: Column, sphere_dlon: Column, angle: Column) -> Column:
    """Return the solved arc.

    The azimuth is ill-conditioned for near-antipodal points, so it is derived from the longitude correction there.
    """
    return _iterate(
        F.when(angle > _NEAR_ANTIPODAL_ANGLE, _AZIMUTH_STEPS).otherwise(0),
        _great_circle_arc(ends, sphere_dlon),
        lambda arc: arc.withField(
            "sin_azimuth",
            (sphere_dlon - ends["lon"]) / _longitude_correction_factor(arc),
        ),
    )


def _arc_length_nm(arc: Column) -> Column:
    angle = arc["angle"]

    def compute_length(terms: Column) -> Column:
        u_squared, cos_2sigma_m = terms[0], terms[1]
        coeff_a = 1 + u_squared / 16384 * (
            4096 + u_squared * (-768 + u_squared * (320 - 175 * u_squared))
        )
        coeff_b = (
            u_squared
            / 1024
            * (256 + u_squared * (-128 + u_squared * (74 - 47 * u_squared)))
        )
        third_order = (
            coeff_b
            / 6
            * cos_2sigma_m
            * (4 * F.pow(F.sin(angle), 2) - 3)
            * (4 * cos_2sigma_m * cos_2sigma_m - 3)
        )
        second_order = (
            coeff_b
            / 4
            * (F.cos(angle) * (2 * cos_2sigma_m * cos_2sigma_m - 1) - third_order)
        )
        return (
            _POLAR_RADIUS_M
            / METRES_PER_NM
            * coeff_a
            * (angle - coeff_b * F.sin(angle) * (cos_2sigma_m + second_order))
        )

    return _let(
        F.array(
            _cos_sq_equatorial_azimuth(arc) * _SECOND_ECCENTRICITY_SQUARED,
            _midpoint_term(arc),
        ),
        compute_length,
    )
