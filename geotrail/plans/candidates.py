"""Candidate generation for recommendations: pairs of users who were active on the same day and share a channel."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import (
    km_to_chord,
    distance_km,
    position_point,
    squared_chord,
)
from geotrail.operators.events import (
    USER_PAIR,
    symmetrize_pairs,
    get_personal_messages,
    subscriptions,
)
from geotrail.operators.pairs import MEMBER_PAIR, tiled_self_join, join_pair_members
from geotrail.operators.spot_trees import PointTrees
from geotrail.settings import LARGE_GROUP_THRESHOLD
from geotrail.sources.scratch import checkpoint

# Exclusive distance threshold for two positions to count as near: at most 1,000 km when rounded down.
NEAR_KM = 1001.0


@dataclass(frozen=True)
class Relationships:
    """The subscription and contact history used for recommendations, built from raw events or the state tables.

    ``subscriptions`` has one row per ``channel_id, user_id``. ``contacts`` has ``user_id, contact_id`` in both
    directions, includes self-contacts, and may contain duplicates. Each row is effective from its ``first_date``.
    """

    subscriptions: DataFrame
    contacts: DataFrame

    @classmethod
    def of(cls, events: DataFrame, as_of_date: dt.date) -> Self:
        """Build the relationships from events up to and including ``as_of_date``."""
        history = events.where(F.col("date") <= as_of_date)
        return cls(
            subscriptions(history),
            symmetrize_pairs(
                get_personal_messages(history).toDF("first_date", *USER_PAIR)
            ),
        )

    def with_channels(self, active_df: DataFrame) -> DataFrame:
        """Return one row per active user, date and ``channel_id`` subscribed to as of that date."""
        user_channels = self.subscriptions.select("user_id", "channel_id", "first_date")
        return (
            active_df.join(user_channels, "user_id")
            .where(F.col("first_date") <= F.col("date"))
            .drop("first_date")
        )

    def with_witness(self, active_df: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
        """Add ``witness``, which summarizes an active user's contacts as of each date for the contact rule.

        It is null for a user with no contacts and the contact's id for a user with exactly one. A user with several
        always has a contact other than the paired user, so their own id is used: it never equals the paired user's.
        """
        effective_date = F.greatest("first_date", F.lit(min(dates)))
        id_bounds = self.contacts.groupBy(
            F.col("user_id").alias("owner"), effective_date.alias("since")
        ).agg(F.min("contact_id").alias("least"), F.max("contact_id").alias("greatest"))
        join_condition = (F.col("owner") == F.col("user_id")) & (
            F.col("since") <= F.col("date")
        )
        witness = F.when(
            F.min("least") != F.max("greatest"), F.col("user_id")
        ).otherwise(F.min("least"))
        return (
            active_df.join(id_bounds, join_condition, "left")
            .groupBy("date", "user_id")
            .agg(witness.alias("witness"))
        )


def is_near_pair() -> Column:
    """Return whether ``point_left`` and ``point_right`` are less than ``NEAR_KM`` apart."""
    return (
        squared_chord(F.col("point_left"), F.col("point_right"))
        < km_to_chord(NEAR_KM) ** 2
    )


def pair_distance_km() -> Column:
    """Return the distance in km between ``point_left`` and ``point_right``."""
    return distance_km(F.col("point_left"), F.col("point_right"))


def passes_contact_rule() -> Column:
    """Return whether either user in a pair has a contact besides the other user. Self-contacts count."""
    return (F.col("witness_left") != F.col("user_right")) | (
        F.col("witness_right") != F.col("user_left")
    )


def active_users(messages: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Return the distinct ``date, user_id`` of messages sent on the given dates."""
    return (
        messages.where(F.col("date").isin(list(dates)))
        .select("date", "user_id")
        .distinct()
    )


def find_high_mobility_users(points: DataFrame, user_keys: Sequence[str]) -> DataFrame:
    """Return the few users with too many distinct points to replicate for each of their channels."""
    exceeds_threshold = F.col("count") > LARGE_GROUP_THRESHOLD.of(points.sparkSession)
    return checkpoint(
        points.groupBy(*user_keys).count().where(exceeds_threshold).drop("count")
    )


def get_channel_members(
    messages: DataFrame, relationships: Relationships, dates: Sequence[dt.date]
) -> DataFrame:
    """Return checkpointed ``date, channel_id, user_id, witness`` rows for the senders on each date."""
    return checkpoint(
        relationships.with_channels(
            relationships.with_witness(active_users(messages, dates), dates)
        )
    )


def find_candidate_pairs(
    messages: DataFrame, relationships: Relationships, date: dt.date
) -> DataFrame:
    """Return ``channel_id, user_left < user_right`` for the day's senders who share a channel and pass the contact rule."""
    members = get_channel_members(messages, relationships, [date]).drop("date")
    return (
        tiled_self_join(members, ["channel_id"], "user_id")
        .where(passes_contact_rule())
        .select("channel_id", *USER_PAIR)
    )


def find_uncontacted_pairs(
    messages: DataFrame, relationships: Relationships, date: dt.date
) -> DataFrame:
    """Return ``user_left < user_right, shared_channels`` for the day's senders who had never messaged each other."""
    members = checkpoint(
        relationships.with_channels(active_users(messages, [date])).drop("date")
    )
    contacted_pairs = relationships.contacts.where(
        (F.col("first_date") <= date) & (F.col("user_id") < F.col("contact_id"))
    )
    return (
        tiled_self_join(members, ["channel_id"], "user_id")
        .groupBy(*USER_PAIR)
        .agg(F.count("*").alias("shared_channels"))
        .join(
            contacted_pairs.select("user_id", "contact_id").toDF(*USER_PAIR).distinct(),
            USER_PAIR,
            "left_anti",
        )
    )


def compare_candidates(
    points: DataFrame,
    relationships: Relationships,
    date: dt.date,
    only_near: bool = False,
) -> DataFrame:
    """Run ``PointTrees.compare`` on each distinct pair from ``find_candidate_pairs``.

    ``points`` holds checkpointed ``date, user_id, point, weight, rank`` rows, one per position a user messaged from.
    """
    pairs = (
        find_candidate_pairs(points, relationships, date)
        .select(USER_PAIR)
        .distinct()
        .toDF(*MEMBER_PAIR)
    )
    trees = PointTrees(
        points.select(F.col("user_id").alias("member"), "point", "weight", "rank"),
        NEAR_KM,
    )
    return trees.compare(pairs, only_near).withColumnsRenamed(
        dict(zip(MEMBER_PAIR, USER_PAIR, strict=True))
    )


def compute_pair_distances(
    messages: DataFrame, relationships: Relationships, date: dt.date
) -> DataFrame:
    """Return each candidate pair's total and near counts of geotagged message pairs, and its minimum distance in km."""
    counts = (
        messages.where(F.col("date") == date)
        .groupBy("date", "user_id", "lat", "lon")
        .count()
    )
    points = checkpoint(
        counts.withColumns(
            {"point": position_point(), "weight": F.col("count"), "rank": F.lit(0)}
        )
    )
    user_totals = checkpoint(
        points.groupBy("user_id").agg(F.sum("count").alias("messages"))
    )
    return join_pair_members(
        compare_candidates(points, relationships, date), user_totals, "user_id"
    ).select(
        *USER_PAIR,
        (F.col("messages_left") * F.col("messages_right")).alias("message_pairs"),
        F.col("near_weight").alias("near_pairs"),
        "distance_km",
    )
