"""Exact top-N rankings and similarity joins for users and channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import millimetres, position_point
from geotrail.operators.events import USER_PAIR
from geotrail.operators.neighbours import find_nearest_sites
from geotrail.operators.overlap import make_top_n_selector, find_overlap_candidates
from geotrail.operators.pairs import (
    MEMBER_PAIR,
    checkpoint_memberships,
    find_common_groups,
    count_groups_per_member,
    find_multi_group_pairs,
)
from geotrail.operators.ranking import first_per_key, top_n_per_key
from geotrail.operators.sequences import SkewAwareWindow
from geotrail.operators.skew import salted_join
from geotrail.plans.candidates import is_near_pair, pair_distance_km
from geotrail.sources.scratch import checkpoint


def recommend_nearby_users(
    messages: DataFrame, subscriptions: DataFrame, contacts: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top N nearby non-contacts who share a channel with each sender.

    Candidates are ranked by shared channels (descending), then distance, then id. A user's location
    comes from their latest geotagged message in ``messages``. In large channels only each user's
    nearest neighbours are considered, since no other subscriber can reach the top N.
    """
    latest_messages = first_per_key(
        messages,
        ["user_id"],
        [F.desc_nulls_last("message_ts"), F.desc("lat"), F.desc("lon")],
    )
    locations = checkpoint(
        latest_messages.select(
            F.col("user_id").alias("member"), position_point().alias("point")
        )
    )
    sender_subscriptions = subscriptions.join(
        locations, F.col("user_id") == F.col("member"), "left_semi"
    )
    memberships = checkpoint_memberships(sender_subscriptions, "user_id", "channel_id")
    contact_pairs = contacts.select(
        F.col("user_id").alias("member"), F.col("contact_id").alias("other")
    )

    def find_nearest_neighbours(members: DataFrame) -> DataFrame:
        sites = checkpoint(
            members.join(locations, "member").withColumnRenamed("member", "site")
        )
        query_points = sites.withColumnRenamed("site", "seeker")
        users = members.select("member").distinct()
        excluded_pairs = contact_pairs.join(users, "member", "left_semi").union(
            users.select("member", "member")
        )
        neighbours = find_nearest_sites(
            query_points,
            sites,
            top_n,
            ["signature"],
            checkpoint(excluded_pairs.toDF("seeker", "site")),
        )
        return neighbours.select(
            F.col("seeker").alias("member"), F.col("site").alias("other")
        )

    eligible = (
        find_overlap_candidates(memberships, 1, find_nearest_neighbours)
        .join(contact_pairs, ["member", "other"], "left_anti")
        .join(locations.toDF("member", "point_left"), "member")
        .join(locations.toDF("other", "point_right"), "other")
        .where(is_near_pair())
        .withColumn("distance_km", pair_distance_km())
    )
    ranked = top_n_per_key(
        eligible,
        ["member"],
        [F.desc("shared"), millimetres(F.col("distance_km")), "other"],
        top_n,
        "rank",
    )
    return ranked.select("member", "rank", "other", "shared", "distance_km").toDF(
        "user_id", "suggestion_rank", "suggested_id", "shared_channels", "distance_km"
    )


def recommend_by_mutual_contacts(
    contacts: DataFrame, top_n: int = 10, min_mutual: int = 2
) -> DataFrame:
    """Return each user's top N non-contacts by mutual contact count, breaking ties by smallest id."""
    memberships = checkpoint_memberships(contacts, "user_id", "contact_id")
    # Over-fetch, since the candidates may include the user and their existing contacts, who are ineligible.
    select_candidates = make_top_n_selector(
        count_groups_per_member(memberships), ["member"], F.col("size") + top_n + 1
    )
    candidates = find_overlap_candidates(memberships, min_mutual, select_candidates)
    eligible = candidates.join(
        memberships.toDF("member", "other"), ["member", "other"], "left_anti"
    )
    ranked = top_n_per_key(
        eligible, ["member"], [F.desc("shared"), "other"], top_n, "rank"
    )
    return ranked.select("member", "rank", "other", "shared").toDF(
        "user_id", "suggestion_rank", "suggested_id", "mutual_contacts"
    )


def find_similar_channels(subscriptions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each channel's top N similar channels by highest Jaccard index, most shared users, then smallest id."""
    memberships = checkpoint_memberships(subscriptions, "channel_id", "user_id")
    audience_sizes = count_groups_per_member(memberships)
    # For the same number of shared users, a smaller audience gives a higher Jaccard index.
    select_candidates = make_top_n_selector(
        audience_sizes, ["size", "member"], F.lit(top_n + 1)
    )
    scored = (
        find_overlap_candidates(memberships, 1, select_candidates)
        .join(audience_sizes, "member")
        .join(audience_sizes.toDF("other", "other_size"), "other")
        .withColumn(
            "jaccard",
            F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared")),
        )
    )
    ranked = top_n_per_key(
        scored,
        ["member"],
        [F.desc("jaccard"), F.desc("shared"), "other"],
        top_n,
        "rank",
    )
    return ranked.select("member", "rank", "other", "shared", "jaccard").toDF(
        "channel_id", "overlap_rank", "other_channel_id", "shared_users", "jaccard"
    )


def find_similar_subscribers(
    subscriptions: DataFrame, min_jaccard: float = 0.5
) -> DataFrame:
    """Return all user pairs with at least two shared channels and a Jaccard index of at least ``min_jaccard``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with each user's channels sorted rarest first,
    a qualifying pair shares two channels within their prefixes. Only the prefixes are joined, and no pair is missed.
    """
    memberships = checkpoint_memberships(subscriptions, "user_id", "channel_id")
    audience_sizes = memberships.groupBy("group").agg(F.count("*").alias("audience"))
    enriched = checkpoint(
        salted_join(memberships, audience_sizes, ["group"]).join(
            count_groups_per_member(memberships), "member"
        )
    )
    ranked_by_rarity = (
        SkewAwareWindow.of(enriched, ["member"], ["audience", "group"])
        .numbered("place")
        .rows
    )
    # The upper bound assumes that this is the second shared channel and that all later channels are also shared.
    jaccard_upper_bound = (F.col("size") - F.col("place") + 2) / F.col("size")
    prefixes = checkpoint_memberships(
        ranked_by_rarity.where(jaccard_upper_bound >= min_jaccard), "member", "group"
    )

    intersection_size = F.count("*")
    union_size = F.max(F.col("size_left") + F.col("size_right")) - intersection_size
    return (
        find_common_groups(
            checkpoint(find_multi_group_pairs(prefixes).select(MEMBER_PAIR)),
            memberships,
        )
        .groupBy(*MEMBER_PAIR)
        .agg(intersection_size, intersection_size / union_size)
        .toDF(*USER_PAIR, "shared_channels", "jaccard")
        .where(F.col("jaccard") >= min_jaccard)
    )
