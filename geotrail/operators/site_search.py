"""Executor-side nearest-site search over a bounded number of points and sites."""

import numpy as np
import pyarrow as pa

# Chord lengths that differ by less than this (under a micrometre) are treated as equal.
TIE_TOLERANCE = 1e-13

# A block of points is searched by brute force once it has at most this many point-site pairs.
_MAX_BRUTE_FORCE_PAIRS = 16_384


def find_nearest_rows(points: pa.StructArray, sites: pa.Table) -> pa.StructArray:
    """Return, for each point, the row of ``sites`` whose ``point`` is nearest. Ties go to the first row."""
    centres = sites["point"].combine_chunks()
    if len(points) and len(centres):
        nearest_indexes = pa.array(
            _find_nearest_indexes(
                _to_coordinate_array(points), _to_coordinate_array(centres)
            )
        )
    else:
        nearest_indexes = pa.nulls(len(points), pa.int64())
    return pa.StructArray.from_arrays(
        [column.combine_chunks().take(nearest_indexes) for column in sites],
        sites.column_names,
    )


def _to_coordinate_array(points: pa.StructArray) -> np.ndarray:
    return np.stack([axis.to_numpy() for axis in points.flatten()])


def _find_nearest_indexes(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each point's nearest centre index, bisecting blocks along their longest axis until few candidates remain."""
    nearest_indexes = np.empty(points.shape[1], dtype=np.int64)
    stack = [(np.arange(points.shape[1]), np.arange(centres.shape[1]))]
    while stack:
        block, candidates = stack.pop()
        block_points = points.take(block, axis=1)
        box_min = block_points.min(axis=1)
        box_max = block_points.max(axis=1)
        candidates = candidates[
            _candidate_centre_mask(centres.take(candidates, axis=1), box_min, box_max)
        ]
        if len(block) > 1 and len(block) * len(candidates) > _MAX_BRUTE_FORCE_PAIRS:
            split_index = len(block) // 2
            partitioned = block[
                np.argpartition(block_points[(box_max - box_min).argmax()], split_index)
            ]
            stack += [
                (partitioned[:split_index], candidates),
                (partitioned[split_index:], candidates),
            ]
        else:
            nearest_indexes[block] = candidates[
                _brute_force_nearest(block_points, centres.take(candidates, axis=1))
            ]
    return nearest_indexes


def _candidate_centre_mask(
    centres: np.ndarray, box_min: np.ndarray, box_max: np.ndarray
) -> np.ndarray:
    """Return False for centres that, even at their most favourable corner, are farther than the one nearest the box midpoint."""
    offsets = centres - ((box_min + box_max) / 2)[:, None]
    squared_distances = np.square(offsets).sum(axis=0)
    nearest_index = squared_distances.argmin()
    corner_margin = (box_max - box_min) @ np.abs(
        offsets - offsets[:, nearest_index, None]
    )
    return (
        squared_distances - squared_distances[nearest_index]
        <= corner_margin + 4 * TIE_TOLERANCE
    )


def _brute_force_nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_distances = sum(
        np.square(point_coords[:, None] - centre_coords)
        for point_coords, centre_coords in zip(points, centres, strict=True)
    )
    tie_threshold = np.square(
        np.sqrt(squared_distances.min(axis=1, keepdims=True)) + TIE_TOLERANCE
    )
    return (squared_distances <= tie_threshold).argmax(axis=1)
