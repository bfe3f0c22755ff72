"""Proximity checks for given pairs of members, with any number of points per member.

A member's points are aggregated into one bounding box per grid cell, called an *area*, so the size of the
global grid bounds the number of areas per member. Most area pairs lie entirely within or entirely beyond
the distance threshold; individual points are compared only when the bounding boxes are inconclusive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import (
    bounding_box,
    km_to_chord,
    greatest_squared_chord,
    grid_cell,
    least_squared_chord,
    squared_chord,
)
from geotrail.operators.columns import add_column_suffix
from geotrail.operators.pairs import MEMBER_PAIR, join_pair_members
from geotrail.operators.skew import salted_join
from geotrail.sources.scratch import checkpoint

_AREA_KM = 150.0
_AREA_PAIR = ["area_left", "area_right"]


class Footprints:
    """Spatial index over distinct ``member, point`` rows. Points are *near* if less than ``radius_km`` apart."""

    def __init__(self, points_df: DataFrame, radius_km: float):
        area = F.struct("member", grid_cell(F.col("point"), _AREA_KM).alias("cell"))
        with_area_df = checkpoint(points_df.withColumn("area", area))
        self._areas = checkpoint(
            with_area_df.groupBy("member", "area").agg(
                bounding_box(F.col("point")).alias("box")
            )
        )
        self._spots = with_area_df.drop("member")
        self._limit = km_to_chord(radius_km) ** 2

    def near_pairs(self, pairs_df: DataFrame) -> DataFrame:
        """Return the ``member_left, member_right`` pairs that have points near each other."""
        ambiguous_areas = [self._if_open(name) for name in _AREA_PAIR]
        candidates_df = checkpoint(
            self._areas_in_reach(pairs_df)
            .select(*MEMBER_PAIR, *ambiguous_areas)
            .distinct()
        )
        box_matches_df = candidates_df.where(F.isnull("area_left")).select(MEMBER_PAIR)
        point_matches_df = self._near_spots(
            candidates_df.join(box_matches_df, MEMBER_PAIR, "left_anti")
        )
        return box_matches_df.union(point_matches_df.select(MEMBER_PAIR).distinct())

    def first_near_partners(self, pairs_df: DataFrame, partner_col: str) -> DataFrame:
        """For each point of a left member, return the minimum ``partner_col`` among its pairs with a point near it.

        ``partner_col`` is a column of ``pairs_df``. The point's own columns are returned with the ``_left`` suffix.
        """
        min_partner = F.min(partner_col).alias(partner_col)
        candidates_df = checkpoint(
            self._areas_in_reach(pairs_df)
            .groupBy("area_left", self._if_open("area_right"))
            .agg(min_partner)
        )
        box_matches_df = candidates_df.where(F.isnull("area_right")).select(
            "area_left", partner_col
        )
        unresolved_df = (
            candidates_df.join(
                box_matches_df.toDF("area_left", "_to_beat"), "area_left", "left"
            )
            .where(F.isnull("_to_beat") | (F.col(partner_col) < F.col("_to_beat")))
            .select(*_AREA_PAIR, partner_col)
        )
        left_points_df = add_column_suffix(self._spots, "left")
        box_match_points_df = salted_join(left_points_df, box_matches_df, ["area_left"])
        point_matches_df = self._near_spots(unresolved_df).select(
            box_match_points_df.columns
        )
        min_partners_df = (
            box_match_points_df.union(point_matches_df)
            .groupBy(left_points_df.columns)
            .agg(min_partner)
        )
        return min_partners_df.withColumn(
            "member_left", F.col("area_left.member")
        ).drop("area_left")

    def _areas_in_reach(self, pairs_df: DataFrame) -> DataFrame:
        area_pairs_df = join_pair_members(pairs_df, self._areas, "member")
        return area_pairs_df.where(
            least_squared_chord(F.col("box_left"), F.col("box_right")) < self._limit
        )

    def _if_open(self, column: str) -> Column:
        """Return the column if the bounding boxes are inconclusive, or null if they are entirely within range."""
        is_ambiguous = (
            greatest_squared_chord(F.col("box_left"), F.col("box_right")) >= self._limit
        )
        return F.when(is_ambiguous, F.col(column)).alias(column)

    def _near_spots(self, area_pairs_df: DataFrame) -> DataFrame:
        point_pairs_df = join_pair_members(area_pairs_df, self._spots, "area")
        return point_pairs_df.where(
            squared_chord(F.col("point_left"), F.col("point_right")) < self._limit
        )
