"""Conversion rates: how often recommendation candidates with no prior contact later message each other.

Nearly all candidate pairs share exactly one channel and never exchange messages, so they are counted in bulk
per channel. Only special cases are enumerated: pairs with multiple shared channels, pairs that have ever
been in contact, and pairs involving the few high-mobility users.
"""

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import (
    bounding_box,
    km_to_chord,
    greatest_squared_chord,
    grid_cell,
    least_squared_chord,
    position_point,
)
from geotrail.operators.columns import add_column_suffix
from geotrail.operators.events import (
    get_contact_pairs,
    get_geotagged_messages,
    get_sent_messages,
)
from geotrail.operators.footprints import Footprints
from geotrail.operators.pairs import (
    MEMBER_PAIR,
    checkpoint_memberships,
    find_common_groups,
    find_pairs_involving,
    find_multi_group_pairs,
    tiled_self_join,
)
from geotrail.operators.skew import salted_fan_out
from geotrail.plans.candidates import (
    NEAR_KM,
    Relationships,
    active_users,
    is_near_pair,
    find_high_mobility_users,
)
from geotrail.settings import LARGE_GROUP_THRESHOLD
from geotrail.sources.scratch import checkpoint

# Grid cell size. Users who sent messages from the same set of cells are counted together as a cohort.
_CELL_KM = 150.0


def compute_conversion_rates(events: DataFrame, date: dt.date) -> DataFrame:
    """Count pairs of that day's senders with a shared channel and no prior contact, and how many later made contact.

    Results are grouped by shared channel count and ``proximity``: 'near' or 'far' based on that day's
    messages, or 'unknown' if either user sent no geotagged message.
    """
    members = Relationships.of(events, date).with_channels(
        active_users(get_sent_messages(events), [date])
    )
    memberships = checkpoint_memberships(members, "user_id", "channel_id")
    positions = (
        get_geotagged_messages(events)
        .where(F.col("date") == date)
        .select("user_id", "lat", "lon")
        .distinct()
    )
    points = checkpoint(
        positions.select(
            F.col("user_id").alias("member"), position_point().alias("point")
        )
    )

    high_mobility_users = find_high_mobility_users(points, ["member"])
    bulk_memberships = checkpoint(
        memberships.join(high_mobility_users, "member", "left_anti")
    )
    special_cases = _find_special_case_pairs(
        bulk_memberships,
        find_pairs_involving(high_mobility_users, memberships),
        get_contact_pairs(events),
    )

    converted = F.coalesce(F.col("first_date") > date, F.lit(False))
    no_prior_contact = F.col("first_date").isNull() | converted
    # Subtract each special case from the bulk counts, then add eligible pairs back under their actual channel count.
    corrections = F.stack(
        F.lit(2),
        *(F.lit(1).cast("bigint"), -F.col("in_bulk"), F.lit(False)),
        *(F.col("shared"), no_prior_contact.cast("bigint"), converted),
    )
    return (
        _count_channel_pairs(
            bulk_memberships, points.join(high_mobility_users, "member", "left_anti")
        )
        .select(
            "proximity",
            F.lit(1).alias("shared_channels"),
            "pairs",
            F.lit(False).alias("converted"),
        )
        .union(_with_proximity(special_cases, points).select("proximity", corrections))
        .groupBy("proximity", "shared_channels")
        .agg(
            F.sum("pairs").alias("pair_count"),
            F.count_if("converted").alias("converted_pairs"),
        )
        .where(F.col("pair_count") > 0)
        .withColumn("conversion_rate", F.col("converted_pairs") / F.col("pair_count"))
    )


def _find_special_case_pairs(
    bulk_memberships: DataFrame, high_mobility_pairs: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return the pairs that must be counted individually.

    Each has its ``shared`` channel count, the times it was counted ``in_bulk``, and its ``first_date`` of contact.
    """
    contacts = checkpoint(contacts.toDF(*MEMBER_PAIR, "first_date"))
    contact_pairs = (
        find_common_groups(contacts, bulk_memberships).groupBy(MEMBER_PAIR).count()
    )
    bulk_pairs = (
        find_multi_group_pairs(bulk_memberships).union(contact_pairs).distinct()
    )
    pairs = bulk_pairs.withColumn("in_bulk", F.col("shared")).union(
        high_mobility_pairs.withColumn("in_bulk", F.lit(0))
    )
    return checkpoint(pairs.join(contacts, MEMBER_PAIR, "left"))


def _with_proximity(pairs: DataFrame, points: DataFrame) -> DataFrame:
    near_pairs = (
        Footprints(points, NEAR_KM)
        .near_pairs(pairs.select(MEMBER_PAIR))
        .withColumn("proximity", F.lit("near"))
    )
    geotagged_members = points.select("member", F.lit(True).alias("placed")).distinct()
    fallback = F.when(F.col("placed_left") & F.col("placed_right"), "far").otherwise(
        "unknown"
    )
    return (
        pairs.join(near_pairs, MEMBER_PAIR, "left")
        .join(add_column_suffix(geotagged_members, "left"), "member_left", "left")
        .join(add_column_suffix(geotagged_members, "right"), "member_right", "left")
        .withColumn("proximity", F.coalesce("proximity", fallback))
    )


def _count_channel_pairs(memberships: DataFrame, points: DataFrame) -> DataFrame:
    """Return partial counts as ``proximity, pairs`` rows that sum to the within-channel pairs of all channels."""
    member_points = checkpoint(
        memberships.join(_with_cell_sets(points), "member", "left")
    )
    cohorts = checkpoint(
        member_points.groupBy("group", "party").agg(
            F.count_distinct("member").alias("users")
        )
    )
    channel_counts = cohorts.groupBy("group").agg(
        _n_choose_two(F.sum("users")).alias("all"),
        _n_choose_two(
            F.sum(F.when(F.col("party").isNotNull(), F.col("users")).otherwise(0))
        ).alias("placed"),
    )
    near_counts = _count_near_pairs(
        member_points.where(F.col("party").isNotNull()),
        cohorts.where(F.col("party").isNotNull()),
    )
    unknown_or_far = F.stack(
        F.lit(2),
        F.lit("unknown"),
        F.col("all") - F.col("placed"),
        F.lit("far"),
        "placed",
    )
    corrections = F.stack(
        F.lit(2), F.lit("near"), "pairs", F.lit("far"), -F.col("pairs")
    )
    return channel_counts.select(unknown_or_far.alias("proximity", "pairs")).union(
        near_counts.select(corrections)
    )


def _with_cell_sets(points: DataFrame) -> DataFrame:
    """Add each point's grid cell as ``area``, and its user's full set of cells as the cohort key ``party``."""
    with_cells = points.withColumn("area", grid_cell(F.col("point"), _CELL_KM))
    return with_cells.withColumn(
        "party", F.sort_array(F.collect_set("area").over(Window.partitionBy("member")))
    )


def _count_near_pairs(member_points: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return partial counts in ``pairs`` that sum to the number of near pairs.

    Every user in a cohort has a point in each of its cells, so if any two bounding boxes from two cohorts are
    entirely within range, all pairs across those cohorts are near. These are summed without being enumerated.
    Only borderline cohort pairs are retained and compared user by user.
    """
    cohort_keys = ["group", "party"]
    cell_boxes = member_points.groupBy(*cohort_keys, "area").agg(
        bounding_box(F.col("point")).alias("box")
    )
    cohort_boxes = checkpoint(
        cell_boxes.groupBy(cohort_keys)
        .agg(F.collect_list("box").alias("boxes"))
        .join(cohorts, cohort_keys)
    )

    def any_boxes_near(distance_fn: Callable[[Column, Column], Column]) -> Column:
        limit = km_to_chord(NEAR_KM) ** 2
        return F.exists(
            "boxes_left",
            lambda left: F.exists(
                "boxes_right", lambda right: distance_fn(left, right) < limit
            ),
        )

    borderline_key = F.when(
        ~any_boxes_near(greatest_squared_chord),
        F.struct("group", "party_left", "party_right"),
    )
    candidate_counts = checkpoint(
        tiled_self_join(cohort_boxes, ["group"], "party")
        .where(any_boxes_near(least_squared_chord))
        .groupBy(borderline_key.alias("undecided"))
        .agg(F.sum(F.col("users_left") * F.col("users_right")).alias("pairs"))
    )
    borderline_pairs = candidate_counts.where(F.col("undecided").isNotNull()).select(
        "undecided.*"
    )
    for side in ("left", "right"):
        side_points = add_column_suffix(
            member_points.drop("area"), side, keep=["group"]
        )
        borderline_pairs = salted_fan_out(
            side_points,
            borderline_pairs,
            ["group", f"party_{side}"],
            LARGE_GROUP_THRESHOLD,
        )
    partial_counts = [
        candidate_counts.where(F.isnull("undecided")).select("pairs"),
        cohorts.select(_n_choose_two(F.col("users"))),
        borderline_pairs.where(is_near_pair()).agg(
            F.count_distinct("group", *MEMBER_PAIR)
        ),
    ]
    return reduce(DataFrame.union, partial_counts)


def _n_choose_two(n: Column) -> Column:
    return F.shiftright(n * (n - 1), 1)
