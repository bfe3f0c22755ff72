"""Spherical geometry expressions.

A *point* is a position represented as a unit vector, ``struct<x, y, z>``. Comparing two points requires no
trigonometry and no special handling of the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether ``lat`` and ``lon`` are within valid degree ranges. NaN is out of range; nulls propagate."""
    return F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)


def point_from_radians(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert a latitude and longitude in radians to a point."""
    return F.struct(
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    )


def point_from_degrees(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert a latitude and longitude in degrees to a point."""
    return point_from_radians(F.radians(latitude), F.radians(longitude))


def position_point() -> Column:
    """Build a point from the ``lat`` and ``lon`` columns, in degrees."""
    return point_from_degrees("lat", "lon")


def centre_point() -> Column:
    """Build a point from the centre of a city or district, stored in radians."""
    return point_from_radians("rad_latitude", "rad_longitude")


def squared_length(x: Column, y: Column, z: Column) -> Column:
    """Return the squared length of a vector."""
    return x * x + y * y + z * z


def squared_chord(a: Column, b: Column) -> Column:
    """Return the squared chord length between two points, which is monotonic in great-circle distance."""
    return squared_length(*(a[axis] - b[axis] for axis in AXES))


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance in km. Numerically stable from identical to antipodal points."""
    squared_antipode_chord = squared_length(*(a[axis] + b[axis] for axis in AXES))
    return (
        2
        * EARTH_RADIUS_KM
        * F.atan2(F.sqrt(squared_chord(a, b)), F.sqrt(squared_antipode_chord))
    )


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def millimetres(km: Column) -> Column:
    """Round a distance to whole millimetres so that floating-point error does not break ties."""
    return F.floor(km * 1e6 + 0.5)


def grid_cell(point: Column, cell_size_km: float) -> Column:
    """Return the id of the 3D grid cell containing the point. ``cell_size_km`` is approximate and must be at least 0.01."""
    edge_length = km_to_chord(cell_size_km)
    x, y, z = (F.floor((point[axis] + 1) / edge_length) for axis in AXES)
    cells_per_axis = math.floor(2 / edge_length) + 1
    return (x * cells_per_axis + y) * cells_per_axis + z


def bounding_box(point: Column) -> Column:
    """Aggregate a group's points into an axis-aligned bounding box, ``struct<low, high>``."""
    return F.struct(
        F.struct(*(F.min(point[axis]).alias(axis) for axis in AXES)).alias("low"),
        F.struct(*(F.max(point[axis]).alias(axis) for axis in AXES)).alias("high"),
    )


def squared_chord_to_box(point: Column, box: Column) -> Column:
    """Return a lower bound on ``squared_chord`` between the point and any point in the bounding box."""
    low, high = box["low"], box["high"]
    return squared_length(
        *(
            F.greatest(low[axis] - point[axis], point[axis] - high[axis], F.lit(0.0))
            for axis in AXES
        )
    )


def least_squared_chord(a: Column, b: Column) -> Column:
    """Return a lower bound on ``squared_chord`` between points in two bounding boxes."""
    gaps = (
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in AXES
    )
    return squared_length(*gaps)


def greatest_squared_chord(a: Column, b: Column) -> Column:
    """Return an upper bound on ``squared_chord`` between points in two bounding boxes."""
    spans = (
        F.greatest(a["high"][axis] - b["low"][axis], b["high"][axis] - a["low"][axis])
        for axis in AXES
    )
    return squared_length(*spans)
