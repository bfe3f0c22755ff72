"""Link prediction for users who share multiple channels but have not yet messaged each other."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.learning.classifier import fit_classifier, with_score
from geotrail.operators.columns import add_column_suffix
from geotrail.operators.events import USER_PAIR, symmetrize_pairs
from geotrail.operators.pairs import (
    MEMBER_PAIR,
    checkpoint_memberships,
    find_common_groups,
    count_groups_per_member,
    find_multi_group_pairs,
)
from geotrail.operators.skew import HotKeys, salted_lookups
from geotrail.sources.scratch import checkpoint

_FEATURES = [
    "shared_channels",
    "channel_jaccard",
    "contact_affinity",
    "log_common_contacts",
]


def fit_link_model(
    subscriptions: DataFrame,
    contact_pairs: DataFrame,
    last_date: dt.date,
    model_path: str,
    horizon_days: int = 28,
) -> None:
    """Train on candidate pairs as of ``horizon_days`` before ``last_date``, labelled by contact up to ``last_date``."""
    pair_features = _build_pair_features(
        subscriptions, contact_pairs, last_date - dt.timedelta(days=horizon_days)
    )
    observed_contacts = contact_pairs.where(F.col("first_date") <= last_date)
    training_data = pair_features.join(observed_contacts, USER_PAIR, "left").withColumn(
        "wrote", F.col("first_date").isNotNull()
    )
    fit_classifier(training_data, _FEATURES, "wrote", model_path)


def score_links(
    subscriptions: DataFrame,
    contact_pairs: DataFrame,
    last_date: dt.date,
    model_path: str,
) -> DataFrame:
    """Predict the contact probability of each unconnected pair sharing at least two channels as of ``last_date``."""
    pair_features = _build_pair_features(subscriptions, contact_pairs, last_date)
    return with_score(pair_features, _FEATURES, model_path).select(
        *USER_PAIR, "shared_channels", "score"
    )


def _build_pair_features(
    subscriptions: DataFrame, contact_pairs: DataFrame, as_of_date: dt.date
) -> DataFrame:
    """Build candidate pairs and their features using only data available on ``as_of_date``."""
    is_observed = F.col("first_date") <= as_of_date
    channels = checkpoint_memberships(
        subscriptions.where(is_observed), "user_id", "channel_id"
    )
    contacts = checkpoint_memberships(
        symmetrize_pairs(contact_pairs.where(is_observed)), "user_id", "contact_id"
    )
    candidates = checkpoint(
        find_multi_group_pairs(channels).join(
            contacts.toDF(*MEMBER_PAIR), MEMBER_PAIR, "left_anti"
        )
    )

    # Weight common contacts by inverse degree, since highly connected users are less informative.
    common_contact_features = (
        HotKeys(contacts, ["group"])
        .join(
            find_common_groups(candidates, contacts),
            count_groups_per_member(contacts).toDF("group", "degree"),
        )
        .groupBy(*MEMBER_PAIR)
        .agg(
            F.sqrt(F.sum(1 / F.col("degree"))).alias("contact_affinity"),
            F.log1p(F.count("*")).alias("log_common_contacts"),
        )
    )
    channel_counts = count_groups_per_member(channels)
    return (
        salted_lookups(
            candidates,
            {
                f"member_{side}": add_column_suffix(channel_counts, side)
                for side in ("left", "right")
            },
        )
        .join(common_contact_features, MEMBER_PAIR, "left")
        .fillna(0.0)
        .withColumn(
            "channel_jaccard",
            F.col("shared")
            / (F.col("size_left") + F.col("size_right") - F.col("shared")),
        )
        .withColumnsRenamed(
            {
                "member_left": "user_left",
                "member_right": "user_right",
                "shared": "shared_channels",
            }
        )
    )
