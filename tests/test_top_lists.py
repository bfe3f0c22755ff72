"""Top-N results stay exact with many large, overlapping groups."""

import random

import pytest
from pyspark.sql import functions as F

from geotrail.operators.overlap import make_top_n_selector, find_overlap_candidates
from geotrail.operators.pairs import checkpoint_memberships, count_groups_per_member
from geotrail.settings import LARGE_GROUP_THRESHOLD
from geotrail.social import queries
from tests.compare import assert_matches_reference
from tests.rows import direct_message, message, subscription, write_tables


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Dataset of 130 channels and 130 users, where nearly all subscriber, subscription and contact counts exceed four."""
    rng, events = random.Random(0), []
    for user in range(130):
        events.append(message(user, at=(rng.uniform(0, 12), rng.uniform(0, 12))))
        events += [
            subscription(user, channel)
            for channel in rng.sample(range(130), rng.randint(5, 20))
        ]
        events += [
            direct_message(user, contact) for contact in rng.sample(range(130), 6)
        ]
    return write_tables(tmp_path_factory.mktemp("groups"), geo_events=events)


@pytest.mark.parametrize(
    "name",
    [
        "friend_suggestions_top",
        "mutual_contact_suggestions",
        "channel_audience_overlap",
    ],
)
def test_matches_reference_with_over_100_large_groups(spark, configure, data, name):
    configure(LARGE_GROUP_THRESHOLD.key, 4)
    assert (
        assert_matches_reference(
            getattr(queries, name)(spark, data), f"social.{name}", data
        )
        > 500
    )


def test_overlap_candidates_avoid_self_joining_large_groups(spark):
    """A full self-join within the 120 groups would produce about 1,000 candidates per member."""
    groups = F.array_distinct(
        F.array(
            *(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(120)) for seed in range(3))
        )
    )
    memberships_df = checkpoint_memberships(
        spark.range(14_000).withColumn("channel", F.explode(groups)), "id", "channel"
    )
    select_top_n = make_top_n_selector(
        count_groups_per_member(memberships_df), ["member"], F.lit(3)
    )
    assert (
        find_overlap_candidates(memberships_df, 1, select_top_n).count() < 14_000 * 50
    )
