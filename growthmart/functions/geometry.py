"""Planar geometry functions for multi-polygons stored as nested arrays: polygons, rings, points."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    flatten,
    get,
    lit,
    sequence,
    signum,
    struct,
    transform,
    when,
)

MOMENTS = ("area", "moment_x", "moment_y")


def length_or_zero(items: Column) -> Column:
    """Return the array length as a bigint, or 0 if the array is null."""
    return coalesce(array_size(items), lit(0)).cast("bigint")


def flatten_rings(geom: Column) -> Column:
    """Return all rings of a multi-polygon, including holes. Null elements are skipped."""
    return array_compact(flatten(array_compact(geom)))


def flatten_points(geom: Column) -> Column:
    """Return all stored points of a multi-polygon. Null elements are skipped."""
    return array_compact(flatten(flatten_rings(geom)))


def hole_count(geom: Column) -> Column:
    """Count the interior rings, i.e. all rings after the first in each polygon."""
    non_empty_polygons = F.filter(geom, lambda polygon: array_size(polygon) > 0)
    return length_or_zero(flatten(non_empty_polygons)) - length_or_zero(
        non_empty_polygons
    )


def area_moments(geom: Column) -> Column:
    """Return a struct of the area and its first moments, subtracting holes, regardless of winding order.

    All three values are additive across shapes, and dividing a moment by the area gives a centroid coordinate.
    The combined centroid of many geometries can therefore be computed with a sum, without collecting their points.
    """

    def compute_polygon_moments(polygon: Column) -> Column:
        return transform(
            polygon,
            lambda ring, index: _ring_moments(ring, when(index == 0, 1).otherwise(-1)),
        )

    ring_moments = array_compact(
        flatten(transform(array_compact(geom), compute_polygon_moments))
    )
    return coalesce(
        aggregate(ring_moments, _zero_moments(), _add_moments), _zero_moments()
    )


def centroid(area: Column, moment_x: Column, moment_y: Column) -> list[Column]:
    """Return the centroid as ``lon`` and ``lat`` columns, which are null unless the area is positive."""
    return [
        when(area > 0, moment_x / area).alias("lon"),
        when(area > 0, moment_y / area).alias("lat"),
    ]


def _moments_struct(*values: Column) -> Column:
    return struct(*[value.alias(name) for name, value in zip(MOMENTS, values)])


def _zero_moments() -> Column:
    return _moments_struct(*[lit(0.0)] * len(MOMENTS))


def _add_moments(left: Column, right: Column) -> Column:
    return _moments_struct(*[left[name] + right[name] for name in MOMENTS])


def _ring_moments(ring: Column, sign: Column) -> Column:
    """Compute a ring's area and first moments by fan triangulation from its first vertex.

    Using that vertex as a local origin avoids precision loss for small polygons far from the global origin.
    """
    origin = get(ring, 0)

    def add_triangle(acc: Column, index: Column) -> Column:
        a, b = get(ring, index), get(ring, index + 1)
        ax, ay, bx, by = (
            point[axis] - origin[axis] for point in (a, b) for axis in "xy"
        )
        cross_product = ax * by - bx * ay
        return _moments_struct(
            acc["area"] + cross_product,
            acc["moment_x"] + (ax + bx) * cross_product,
            acc["moment_y"] + (ay + by) * cross_product,
        )

    def to_global_moments(acc: Column) -> Column:
        sign_correction = signum(acc["area"]) * sign
        area = sign_correction * acc["area"] / 2
        return _moments_struct(
            area,
            sign_correction * acc["moment_x"] / 6 + area * origin["x"],
            sign_correction * acc["moment_y"] / 6 + area * origin["y"],
        )

    num_vertices = array_size(ring)
    moments = aggregate(
        sequence(lit(1), num_vertices - 2),
        _zero_moments(),
        add_triangle,
        to_global_moments,
    )
    return when(num_vertices >= 3, moments)
