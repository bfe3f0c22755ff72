"""Spatial and spatiotemporal proximity joins, implemented as equi-joins on grid cells.

The grid covers the sphere's bounding cube, so cells are uniform everywhere. One side of a join is keyed by its
own cell and the other is replicated to every cell within its search radius, so each pair matches exactly once.
The cell key is a single 64-bit hash of its coordinates, which is fastest for Spark to sort and look up.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import (
    AXES,
    bounding_box,
    km_to_chord,
    squared_chord,
    squared_chord_to_box,
)
from geotrail.functions.times import MICROS_PER_SECOND
from geotrail.operators.columns import add_column_suffix
from geotrail.operators.skew import salted_fan_out
from geotrail.settings import CELL_WIDTH, LARGE_GROUP_THRESHOLD

_CELL = "_cell"


class _Dimension(NamedTuple):
    coordinate: Column
    reach: float


def join_within_radius(
    points: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    """Join each ``point`` row to the rows whose ``centre`` is at most ``radius_km`` away.

    Only ``centres`` is replicated, so it should be the smaller table. Points in hot cells are salted across
    tasks. ``points`` is read twice, so it should be materialised.
    """
    radius = km_to_chord(radius_km)
    point_cells = _assign_grid_cell(
        points, _build_spatial_dimensions(F.col("point"), radius), width=2
    )
    centre_cells = _explode_to_nearby_cells(
        centres, _build_spatial_dimensions(F.col("centre"), radius), width=2
    )
    is_within_radius = squared_chord(F.col("point"), F.col("centre")) <= radius**2
    return (
        salted_fan_out(point_cells, centre_cells, [_CELL], LARGE_GROUP_THRESHOLD)
        .where(is_within_radius)
        .drop(_CELL)
    )


def spatiotemporal_join(
    left: DataFrame,
    right: DataFrame,
    radius_km: float,
    max_gap_seconds: int,
    user_condition: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join ``user_id, message_ts, point`` rows that are at most ``radius_km`` and ``max_gap_seconds`` apart.

    Output columns get the suffixes ``_left`` and ``_right``. ``user_condition`` is a predicate on ``user_left``
    and ``user_right``, and both rows must match on the ``by`` columns. Left rows are first joined to one aggregate
    per user and cell, so an account with many rows at one location is never compared with its own rows. Both
    inputs are read several times, so they should be materialised.
    """
    radius = km_to_chord(radius_km)
    max_gap_micros = max_gap_seconds * MICROS_PER_SECOND
    width = CELL_WIDTH.of(left.sparkSession)
    point = F.col("point")
    micros = F.unix_micros("message_ts")
    dimensions = [
        *_build_spatial_dimensions(point, radius),
        _Dimension(micros, max_gap_micros),
    ]
    cell_keys = [_CELL, *by]

    right_cells = _assign_grid_cell(right, dimensions, width)
    user_bounds = right_cells.groupBy(
        *cell_keys, F.col("user_id").alias("user_right")
    ).agg(
        bounding_box(point).alias("_box"),
        F.min(micros).alias("_from"),
        F.max(micros).alias("_to"),
    )
    left_point = F.col("point_left")
    left_micros = F.unix_micros("message_ts_left")
    candidates = (
        salted_fan_out(
            add_column_suffix(
                _explode_to_nearby_cells(left, dimensions, width),
                "left",
                keep=cell_keys,
            ),
            user_bounds,
            cell_keys,
        )
        .where(
            user_condition
            & left_micros.between(
                F.col("_from") - max_gap_micros, F.col("_to") + max_gap_micros
            )
        )
        .where(squared_chord_to_box(left_point, F.col("_box")) <= radius**2)
        .drop("_box", "_from", "_to")
    )
    return (
        salted_fan_out(
            add_column_suffix(right_cells, "right", keep=cell_keys),
            candidates,
            [*cell_keys, "user_right"],
        )
        .where(F.abs(left_micros - F.unix_micros("message_ts_right")) <= max_gap_micros)
        .where(squared_chord(left_point, F.col("point_right")) <= radius**2)
        .drop(_CELL)
    )


def _build_spatial_dimensions(point: Column, radius: float) -> list[_Dimension]:
    return [_Dimension(point[axis], radius) for axis in AXES]


def _assign_grid_cell(
    df: DataFrame, dimensions: Sequence[_Dimension], width: int
) -> DataFrame:
    """Add the key of the grid cell containing each row. The cell size is ``width`` times the search radius."""
    return df.withColumn(
        _CELL,
        F.xxhash64(
            *(
                F.floor(coordinate / (width * radius))
                for coordinate, radius in dimensions
            )
        ),
    )


def _explode_to_nearby_cells(
    df: DataFrame, dimensions: Sequence[_Dimension], width: int
) -> DataFrame:
    """Replicate each row to every cell within its search radius."""
    index_columns = [f"_step_{i}" for i in range(len(dimensions))]
    for index_column, (coordinate, radius) in zip(
        index_columns, dimensions, strict=True
    ):
        first_index, last_index = (
            F.floor((coordinate + offset) / (width * radius))
            for offset in (-radius, radius)
        )
        df = df.withColumn(index_column, F.explode(F.sequence(first_index, last_index)))
    return df.withColumn(_CELL, F.xxhash64(*index_columns)).drop(*index_columns)
