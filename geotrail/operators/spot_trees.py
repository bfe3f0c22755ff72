"""Exact proximity metrics for given member pairs, without a full cross join of their points.

Each member's points are sorted along a space-filling curve and packed into a bounding box tree, which for most members
is a single leaf. For pairs with many points, both trees are traversed together, level by level. A node pair is
expanded only if its boxes straddle the distance threshold or could contain a closer pair than the closest so far.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    bounding_box,
    km_to_chord,
    distance_km,
    greatest_squared_chord,
    least_squared_chord,
    squared_chord,
)
from geotrail.operators.columns import add_column_suffix
from geotrail.operators.pairs import MEMBER_PAIR
from geotrail.operators.sequences import SkewAwareWindow
from geotrail.operators.skew import salted_fan_out, salted_join
from geotrail.settings import MAX_BROADCAST_ROWS, LEAF_SITES
from geotrail.sources.scratch import checkpoint

_BRANCHING_FACTOR = 8
_CURVE_BITS = 21
_SIDES = ("left", "right")


class PointTrees:
    """Spatial index of checkpointed ``member, point, weight, rank`` rows. Points under ``radius_km`` apart are *near*."""

    def __init__(self, points: DataFrame, radius_km: float):
        spark = points.sparkSession
        z_indexed = points.withColumn("curve", _z_order_index(F.col("point")))
        numbered = (
            SkewAwareWindow.of(z_indexed, ["member"], ["curve"]).numbered("seat").rows
        )
        leaf_groups = numbered.groupBy(
            "member", F.floor((F.col("seat") - 1) / LEAF_SITES.of(spark)).alias("node")
        )
        leaf_points = F.collect_list(F.struct("point", "weight", "rank")).alias("spots")
        leaves = leaf_groups.agg(bounding_box(F.col("point")).alias("box"), leaf_points)
        self._leaves = checkpoint(
            leaves.withColumn(
                "size", F.sum(F.size("spots")).over(Window.partitionBy("member"))
            )
        )
        num_points, max_size, last_leaf = self._leaves.agg(
            F.sum(F.size("spots")), F.max("size"), F.max("node")
        ).first()
        self._are_few = (num_points or 0) <= MAX_BROADCAST_ROWS.of(spark)
        self._direct_limit = _BRANCHING_FACTOR * LEAF_SITES.of(spark) ** 2
        self._height = (
            math.ceil(math.log(last_leaf + 1, _BRANCHING_FACTOR))
            if (max_size or 0) ** 2 > self._direct_limit
            else 0
        )
        self._limit = km_to_chord(radius_km) ** 2

    def compare(self, pairs: DataFrame, only_near: bool = False) -> DataFrame:
        """For distinct ``member_left, member_right`` pairs, return the minimum ``distance_km`` between their points, the
        sum of weight products over near point pairs as ``near_weight``, and the minimum ``rank`` of a near left point.

        With ``only_near``, pairs with no near points are dropped, mostly by bounding box pruning alone.
        """
        partials, leaf_pairs = self.descend(pairs, only_near)
        point_pairs = leaf_pairs.select(
            *MEMBER_PAIR,
            F.explode("spots_left").alias("left"),
            "spots_right",
            "is_counted",
        )
        point_pairs = point_pairs.withColumn("right", F.explode("spots_right"))
        left, right = F.col("left"), F.col("right")
        is_near = squared_chord(left["point"], right["point"]) < self._limit
        grouped = reduce(
            DataFrame.union,
            partials,
            _compute_partial_result(point_pairs, left, right, is_near),
        ).groupBy(MEMBER_PAIR)
        metrics = grouped.agg(
            F.min("distance_km").alias("distance_km"),
            F.coalesce(F.sum("near_weight"), F.lit(0)).alias("near_weight"),
            F.min("rank").alias("rank"),
        )
        return metrics.where(F.col("near_weight") > 0) if only_near else metrics

    def descend(
        self, pairs: DataFrame, only_near: bool
    ) -> tuple[list[DataFrame], DataFrame]:
        """Traverse the trees, returning per-level partial results and the leaf pairs to compare point by point."""
        boxes = (F.col("box_left"), F.col("box_right"))
        lower_bound = least_squared_chord(*boxes)
        all_near = greatest_squared_chord(*boxes) < self._limit
        is_candidate = lower_bound < self._limit if only_near else F.lit(True)
        pairs = pairs.select(*MEMBER_PAIR, F.lit(False).alias("is_counted"))
        if not self._height:
            return [], self._beside(pairs, self._leaves, ["member"]).where(is_candidate)

        sizes = self._leaves.where(F.col("node") == 0).select("member", "size", "node")
        pair_sizes = checkpoint(self._beside(pairs, sizes, ["member"]))
        is_direct = F.col("size_left") * F.col("size_right") <= self._direct_limit
        node_pair_cols = [*MEMBER_PAIR, "node_left", "node_right"]
        partials = []
        frontier = pair_sizes.where(~is_direct).select(*node_pair_cols, "is_counted")
        for level in reversed(range(self._height)):
            parents = frontier.withColumnsRenamed(
                {f"node_{side}": f"parent_{side}" for side in _SIDES}
            )
            node_pairs = checkpoint(
                self._beside(parents, self._nodes(level), ["member", "parent"]).where(
                    is_candidate
                )
            )
            partials.append(
                _compute_partial_result(
                    node_pairs, F.col("summary_left"), F.col("summary_right"), all_near
                )
            )
            min_distances = (
                partials[-1]
                .groupBy(MEMBER_PAIR)
                .agg(F.min("distance_km").alias("closest_km"))
            )
            could_be_closer = lower_bound < F.pow(
                2 * F.sin(F.col("closest_km") / (2 * EARTH_RADIUS_KM)), 2
            )
            is_counted = F.col("is_counted") | all_near
            frontier = (
                salted_join(node_pairs, min_distances, MEMBER_PAIR)
                .where(could_be_closer | (~is_counted & (lower_bound < self._limit)))
                .select(*node_pair_cols, is_counted.alias("is_counted"))
            )
        direct_pairs = pair_sizes.where(is_direct).select(pairs.columns)
        leaf_pairs = self._beside(frontier, self._leaves, ["member", "node"])
        return partials, leaf_pairs.unionByName(
            self._beside(direct_pairs, self._leaves, ["member"])
        ).where(is_candidate)

    def _nodes(self, level: int) -> DataFrame:
        """Build the nodes ``level`` levels above the leaves, each with a ``summary``: one point, total weight, min rank."""
        node = F.floor(F.col("node") / _BRANCHING_FACTOR**level).alias("node")
        summary = F.struct(
            F.min("point").alias("point"),
            F.sum("weight").alias("weight"),
            F.min("rank").alias("rank"),
        )
        points = self._leaves.select("member", node, F.inline("spots"))
        nodes = points.groupBy("member", "node").agg(
            bounding_box(F.col("point")).alias("box"), summary.alias("summary")
        )
        return checkpoint(
            nodes.withColumn("parent", F.floor(F.col("node") / _BRANCHING_FACTOR))
        )

    def _beside(self, pairs: DataFrame, nodes: DataFrame, keys: list[str]) -> DataFrame:
        """Join ``nodes`` to both sides of each pair, producing every combination of matching left and right nodes."""
        for side in _SIDES:
            side_df = add_column_suffix(nodes, side)
            on = [f"{key}_{side}" for key in keys]
            pairs = (
                pairs.join(F.broadcast(side_df), on)
                if self._are_few
                else salted_fan_out(checkpoint(pairs), side_df, on)
            )
        return pairs


def _compute_partial_result(
    df: DataFrame, left: Column, right: Column, is_near: Column
) -> DataFrame:
    """Compute the contribution of two points, or two node summaries, to their member pair's result."""
    should_count = is_near & ~F.col("is_counted")
    return df.select(
        *MEMBER_PAIR,
        distance_km(left["point"], right["point"]).alias("distance_km"),
        F.when(should_count, left["weight"] * right["weight"]).alias("near_weight"),
        F.when(should_count, left["rank"]).alias("rank"),
    )


def _z_order_index(point: Column) -> Column:
    """Return the point's Z-order index. Parsing binary digits as octal spreads each axis over every third bit."""
    cells = (
        F.least(
            F.floor((point[axis] + 1) * 2 ** (_CURVE_BITS - 1)),
            F.lit(2**_CURVE_BITS - 1),
        )
        for axis in AXES
    )
    return sum(
        F.conv(F.bin(cell), 8, 10).cast("bigint") * 2**bit_offset
        for bit_offset, cell in enumerate(cells)
    )
