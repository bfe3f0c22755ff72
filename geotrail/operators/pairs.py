"""Pairs of members with groups in common, such as users who share channels or contacts.

Unless stated otherwise, *memberships* are distinct ``member, group`` rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.operators.columns import get_suffixed_name, add_column_suffix
from geotrail.operators.skew import (
    SALT_BUCKETS_PER_PARTITION,
    HotKeys,
    join_without_coalescing,
    salted_fan_out,
    salted_lookups,
)
from geotrail.settings import (
    MAX_BROADCAST_ROWS,
    LARGE_GROUP_THRESHOLD,
    SHUFFLE_PARTITIONS,
)
from geotrail.sources.scratch import checkpoint, stage

MEMBER_PAIR = ["member_left", "member_right"]


def tiled_self_join(
    df: DataFrame, keys: Sequence[str], member_column: str
) -> DataFrame:
    """Self-join on ``keys``, keeping the pairs with the smaller ``member_column`` value on the left.

    Use this when group sizes are bounded or the pairs themselves are the result. Large groups are split
    into a square grid of tiles spread over all tasks. Non-key columns get the suffixes
    ``_left`` and ``_right``. ``df`` is read three times, so it should be stored or checkpointed.
    """
    max_tiles = SHUFFLE_PARTITIONS.of(df.sparkSession) * SALT_BUCKETS_PER_PARTITION
    if hot_keys := HotKeys(
        df, keys, LARGE_GROUP_THRESHOLD, max_pieces=math.isqrt(max_tiles)
    ):
        join_keys = [*keys, "_tile_row", "_tile_column"]
        left = hot_keys.replicate(
            hot_keys.scatter(df, "_tile_row", member_column), "_tile_column"
        )
        right = hot_keys.replicate(
            hot_keys.scatter(df, "_tile_column", member_column), "_tile_row"
        )
        pairs = join_without_coalescing(
            add_column_suffix(left, "left", keep=join_keys),
            add_column_suffix(right, "right", keep=join_keys),
            join_keys,
        )
    else:
        pairs = add_column_suffix(df, "left", keep=keys).join(
            add_column_suffix(df, "right", keep=keys), list(keys)
        )
    is_ordered = F.col(get_suffixed_name(member_column, "left")) < F.col(
        get_suffixed_name(member_column, "right")
    )
    return pairs.where(is_ordered).drop("_tile_row", "_tile_column")


def join_pair_members(
    pairs: DataFrame, member_rows: DataFrame, member_column: str
) -> DataFrame:
    """Join each pair to every row of its left member and every row of its right member.

    Members with many rows are salted across tasks. If ``member_rows`` is small enough, it is broadcast for the
    right member's join to avoid shuffling the expanded pairs. ``member_rows`` must be distinct and checkpointed.
    """
    hot_keys = HotKeys(member_rows, [member_column], LARGE_GROUP_THRESHOLD)

    def join_side(side: str, pairs_df: DataFrame) -> DataFrame:
        side_column = get_suffixed_name(member_column, side)
        joined = hot_keys.fan_out(
            add_column_suffix(member_rows, side, keep=[member_column]),
            pairs_df.withColumnRenamed(side_column, member_column),
        )
        return joined.withColumnRenamed(member_column, side_column)

    with_left = join_side("left", pairs)
    if member_rows.count() <= MAX_BROADCAST_ROWS.of(member_rows.sparkSession):
        return with_left.join(
            F.broadcast(add_column_suffix(member_rows, "right")),
            get_suffixed_name(member_column, "right"),
        )
    return join_side("right", with_left)


def checkpoint_memberships(
    df: DataFrame, member_column: str, group_column: str
) -> DataFrame:
    """Checkpoint two columns as ``member, group``. Their combinations must already be distinct."""
    return checkpoint(
        df.select(
            F.col(member_column).alias("member"), F.col(group_column).alias("group")
        )
    )


def count_groups_per_member(memberships: DataFrame) -> DataFrame:
    """Return ``member, size``, where ``size`` is the number of groups the member belongs to."""
    return stage(memberships.groupBy("member").agg(F.count("*").alias("size")))


def find_multi_group_pairs(memberships: DataFrame) -> DataFrame:
    """Return pairs ``member_left < member_right`` with at least two groups in common, and their ``shared`` count.

    The join key is a pair of groups, so members who share only one group, however large, are never joined.
    The few members with too many groups to enumerate in pairs are joined on single groups instead.
    """
    high_degree_members = _find_high_degree_members(memberships)
    low_degree_rows = memberships.join(high_degree_members, "member", "left_anti")
    group_pair_keys = ["group_left", "group_right"]
    group_pairs = add_column_suffix(low_degree_rows, "left", keep=["member"]).join(
        add_column_suffix(low_degree_rows, "right", keep=["member"]), "member"
    )
    matches = tiled_self_join(
        checkpoint(group_pairs.where(F.col("group_left") < F.col("group_right"))),
        group_pair_keys,
        "member",
    )
    # Members who share n groups match n(n-1)/2 times; solve for n.
    shared_count = F.round((1 + F.sqrt(1 + 8 * F.count("*"))) / 2).cast("bigint")
    low_degree_pairs = matches.groupBy(*MEMBER_PAIR).agg(shared_count.alias("shared"))
    if high_degree_members.isEmpty():
        return low_degree_pairs
    return low_degree_pairs.unionByName(
        find_pairs_involving(high_degree_members, memberships).where(
            F.col("shared") >= 2
        )
    )


def find_pairs_involving(
    target_members: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return ``member_left < member_right, shared`` for pairs sharing a group and involving one of a few ``target_members``."""
    target_memberships = memberships.join(
        target_members, "member", "left_semi"
    ).withColumnRenamed("member", "chosen")
    return (
        salted_fan_out(
            memberships, target_memberships, ["group"], LARGE_GROUP_THRESHOLD
        )
        .where(F.col("member") != F.col("chosen"))
        .groupBy("member", "chosen")
        .count()
        .select(F.least("member", "chosen"), F.greatest("member", "chosen"), "count")
        .toDF(*MEMBER_PAIR, "shared")
        .distinct()
    )


def build_blocking_keys(memberships: DataFrame) -> DataFrame:
    """Return ``member, venue, role, weight``: a few join keys per member that match members with a common group.

    Two rows match if they have the same ``venue`` and opposite ``role`` values. The product of their weights is
    the number of common groups the match represents. A low-degree member gets one key per
    group, with role 0. A high-degree member instead gets a single dedicated key, with role 1, which is
    also assigned to everyone who shares a group with them, with role -1.
    """
    high_degree_members = _find_high_degree_members(memberships)
    unit_weight = F.lit(1).cast("bigint")
    group_keys = memberships.join(high_degree_members, "member", "left_anti").select(
        "member", "group", F.lit(0), unit_weight
    )
    hub_keys = high_degree_members.select("member", "member", F.lit(1), unit_weight)
    left_is_hub = F.isnotnull("size_left")
    left = F.col("member_left")
    right = F.col("member_right")
    neighbour = F.when(left_is_hub, right).otherwise(left)
    hub = F.when(left_is_hub, left).otherwise(right)
    hub_pairs = find_pairs_involving(high_degree_members, memberships).join(
        add_column_suffix(high_degree_members, "left"), "member_left", "left"
    )
    neighbour_keys = hub_pairs.select(neighbour, hub, F.lit(-1), "shared")
    return (
        group_keys.union(hub_keys)
        .union(neighbour_keys)
        .toDF("member", "venue", "role", "weight")
    )


def find_common_groups(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return one row per input pair and common ``group``, with ``size_left`` and ``size_right``.

    Only the member with fewer groups is expanded; those groups are looked up for the other. ``pairs`` should be materialised.
    """
    group_counts = count_groups_per_member(memberships)
    left_is_smaller = F.col("size_left") <= F.col("size_right")
    left = F.col("member_left")
    right = F.col("member_right")
    return (
        salted_lookups(
            pairs,
            {
                f"member_{side}": add_column_suffix(group_counts, side)
                for side in ("left", "right")
            },
        )
        .withColumn("member", F.when(left_is_smaller, left).otherwise(right))
        .join(memberships, "member")
        .withColumn("member", F.when(left_is_smaller, right).otherwise(left))
        .join(memberships.select("member", "group"), ["member", "group"], "left_semi")
        .drop("member")
    )


def _find_high_degree_members(memberships: DataFrame) -> DataFrame:
    return count_groups_per_member(memberships).where(
        F.col("size") > LARGE_GROUP_THRESHOLD.of(memberships.sparkSession)
    )
