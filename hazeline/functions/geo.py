"""Geospatial distance expressions.

Coordinates are converted to 3D Cartesian points. Euclidean (chord) distance is monotonic in great-circle
distance, and a 3D grid needs no special handling at the poles or the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_cartesian(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert coordinates in degrees to an Earth-centred struct of ``x``, ``y`` and ``z`` in km."""
    lat = radians(latitude)
    lon = radians(longitude)
    return struct(
        (EARTH_RADIUS_KM * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat)).alias("z"),
    )


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two Cartesian points."""
    return _euclidean_norm([a[axis] - b[axis] for axis in AXES])


def min_box_distance(
    min_a: Column, max_a: Column, min_b: Column, max_b: Column
) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes, given their min and max corners."""
    return _euclidean_norm(
        [
            greatest(min_a[axis] - max_b[axis], min_b[axis] - max_a[axis], lit(0.0))
            for axis in AXES
        ]
    )


def arc_to_chord(km: float) -> float:
    """Convert a great-circle distance to a chord length, both in km."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def chord_to_arc_km(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance, both in km."""
    return 2 * EARTH_RADIUS_KM * asin(least(chord / (2 * EARTH_RADIUS_KM), lit(1.0)))


def _euclidean_norm(components: list[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)
