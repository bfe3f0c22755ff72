"""For each location a user sent a message from, find the lowest-id candidate who sent one nearby.

The recommendation mart needs only that partner, so the full set of member pairs in a channel is never generated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import position_point
from geotrail.operators.columns import add_column_suffix
from geotrail.operators.footprints import Footprints
from geotrail.operators.pairs import MEMBER_PAIR, find_pairs_involving
from geotrail.operators.sequences import SkewAwareWindow
from geotrail.plans.candidates import (
    NEAR_KM,
    is_near_pair,
    passes_contact_rule,
    find_high_mobility_users,
)
from geotrail.sources.scratch import checkpoint, stage

# The initial block size, the number of blocks scanned per search pass, and the block size growth factor.
_BLOCKS = 16

_USER_DAY_KEYS = ["date", "user_id"]
_CHANNEL_KEYS = ["date", "channel_id"]
_LOCATION_KEYS = ["date", "user_left", "lat_left", "lon_left"]
_SEARCH_KEYS = [*_LOCATION_KEYS, "channel_id"]


def find_first_partners(members: DataFrame, positions: DataFrame) -> DataFrame:
    """Return ``date, user_left, lat, lon, user_right`` for each location that has a partner with a higher id.

    ``members`` comes from ``get_channel_members``; ``positions`` holds the distinct ``date, user_id, lat, lon``.
    """
    locations = checkpoint(positions.withColumn("point", position_point()))
    high_mobility_users = find_high_mobility_users(locations, _USER_DAY_KEYS)
    if high_mobility_users.isEmpty():
        matches = _search_channels(members, locations)
    else:
        low_mobility_members = members.join(
            high_mobility_users, _USER_DAY_KEYS, "left_anti"
        )
        matches = _search_channels(low_mobility_members, locations).union(
            _search_high_mobility_users(high_mobility_users, members, locations)
        )
    return (
        matches.groupBy(_LOCATION_KEYS)
        .min("user_right")
        .toDF("date", "user_left", "lat", "lon", "user_right")
    )


def _search_channels(members: DataFrame, locations: DataFrame) -> DataFrame:
    """Number each channel's members by id (``seat``), then probe growing blocks of later members per location.

    Members near each other match and stop searching early, so the work grows linearly with channel size.
    """
    ranked_members = (
        SkewAwareWindow.of(members, _CHANNEL_KEYS, ["user_id"]).numbered("seat").rows
    )
    channel_sizes = stage(
        members.groupBy(_CHANNEL_KEYS).agg(F.count("*").alias("size"))
    )
    max_channel_size = channel_sizes.agg(F.max("size")).first()[0] or 0
    member_locations = checkpoint(
        ranked_members.join(channel_sizes, _CHANNEL_KEYS).join(
            locations, _USER_DAY_KEYS
        )
    )

    # Most probes match in their own block or the next, so the first pass replicates each row only twice.
    probes = add_column_suffix(member_locations, "left", keep=_CHANNEL_KEYS)
    candidates = add_column_suffix(member_locations, "right", keep=_CHANNEL_KEYS)
    block_size = _BLOCKS
    matches_by_pass = [
        _search_blocks(
            probes, candidates, _CHANNEL_KEYS, block_size, blocks_ahead=range(2)
        )
    ]

    # A user without contacts can only match a user who has some, so later passes enforce this in the join key.
    probes = probes.withColumn("needs_witness", F.isnull("witness_left"))
    witness_keys = F.array_distinct(F.array(F.lit(False), F.isnotnull("witness_right")))
    candidates = candidates.withColumn("needs_witness", F.explode(witness_keys))
    while block_size < max_channel_size:
        unmatched = probes.join(matches_by_pass[-1], _SEARCH_KEYS, "left_anti")
        probes = checkpoint(
            unmatched.where(F.col("seat_left") + block_size < F.col("size_left"))
        )
        candidates = candidates.where(F.col("seat_right") > block_size)
        matches_by_pass.append(
            _search_blocks(
                probes,
                candidates,
                [*_CHANNEL_KEYS, "needs_witness"],
                block_size,
                range(1, _BLOCKS + 1),
            )
        )
        block_size *= _BLOCKS
    return reduce(DataFrame.union, matches_by_pass).select(
        *_LOCATION_KEYS, "user_right"
    )


def _search_blocks(
    probes: DataFrame,
    candidates: DataFrame,
    join_keys: list[str],
    block_size: int,
    blocks_ahead: range,
) -> DataFrame:
    """Return each probe's lowest-id match, if any, in the blocks at offsets ``blocks_ahead`` from its own block."""

    def block_index(rank_col: str) -> Column:
        return F.floor(F.col(rank_col) / block_size)

    blocks = F.sequence(
        block_index("seat_left") + blocks_ahead[0],
        block_index("seat_left") + blocks_ahead[-1],
    )
    return checkpoint(
        probes.withColumn("block", F.explode(blocks))
        .join(
            candidates.withColumn("block", block_index("seat_right")),
            [*join_keys, "block"],
        )
        .where(
            (F.col("seat_left") < F.col("seat_right"))
            & passes_contact_rule()
            & is_near_pair()
        )
        .groupBy(_SEARCH_KEYS)
        .agg(F.min("user_right").alias("user_right"))
    )


def _search_high_mobility_users(
    high_mobility_users: DataFrame, members: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find each high-mobility user's candidates, deduplicated across shared channels, and compare their footprints."""
    member = F.struct(*_USER_DAY_KEYS).alias("member")
    memberships = members.select(member, F.struct(*_CHANNEL_KEYS).alias("group"))
    users = members.select(member, "user_id", "witness").distinct()
    candidates = (
        find_pairs_involving(high_mobility_users.select(member), memberships)
        .join(add_column_suffix(users, "left"), "member_left")
        .join(add_column_suffix(users, "right"), "member_right")
        .where(passes_contact_rule())
        .select(*MEMBER_PAIR, "user_right")
    )
    footprints = Footprints(locations.select(member, "lat", "lon", "point"), NEAR_KM)
    matches = footprints.first_near_partners(candidates, "user_right")
    return matches.select("member_left.*", "lat_left", "lon_left", "user_right").toDF(
        *_LOCATION_KEYS, "user_right"
    )
