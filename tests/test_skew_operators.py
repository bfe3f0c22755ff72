"""Skew-aware operators match their naive equivalents and distribute hot keys across tasks."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from geotrail import settings
from geotrail.operators.pairs import (
    find_common_groups,
    build_blocking_keys,
    find_multi_group_pairs,
    tiled_self_join,
    join_pair_members,
)
from geotrail.operators.sequences import SkewAwareWindow, exact_median
from geotrail.operators.skew import SALT_BUCKETS, HotKeys, salted_join, salted_lookups
from geotrail.sources.scratch import stage
from tests.compare import assert_same_rows, values

pytestmark = pytest.mark.usefixtures("low_limits")


@pytest.fixture(scope="module")
def series():
    """Ordered values for two hot keys (one with a long run of nulls) and two regular keys."""
    rng = random.Random(1)
    return {
        1: [rng.choice([1, 1, 1, 2, None]) for _ in range(150)],
        2: [None, 5, *[None] * 16, 6],
        3: [3, 3, 4],
        4: [None],
    }


@pytest.fixture
def table(spark, series):
    rows = [
        (key, index, value) for key in series for index, value in enumerate(series[key])
    ]
    return spark.createDataFrame(
        random.Random(2).sample(rows, len(rows)), "key int, place int, value int"
    )


@pytest.fixture
def sequences(table):
    return SkewAwareWindow.of(table, ["key"], ["place"])


@pytest.fixture(scope="module")
def groups_of():
    """Group IDs by member. Every member is in group 0, and member 0 is in every group."""
    rng = random.Random(3)
    return {
        member: {0, *rng.sample(range(12), member % 5)} for member in range(1, 40)
    } | {0: set(range(12))}


@pytest.fixture
def memberships(spark, groups_of):
    rows = [(member, group) for member in groups_of for group in groups_of[member]]
    return spark.createDataFrame(rows, "member bigint, group bigint")


def collect_in_order(window, column):
    values_by_key = defaultdict(list)
    for key, _, value in sorted(window.rows.select("key", "place", column).collect()):
        values_by_key[key].append(value)
    return values_by_key


def largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_lag_and_lead_cross_slice_boundaries(sequences, series):
    neighbours = sequences.with_neighbours("value")
    assert collect_in_order(neighbours, "previous.value") == {
        key: [None, *series[key][:-1]] for key in series
    }
    assert collect_in_order(neighbours, "following.value") == {
        key: [*series[key][1:], None] for key in series
    }


def test_running_total_crosses_slice_boundaries(sequences, series):
    totals = sequences.with_running_total("total", F.coalesce("value", F.lit(0)))
    assert collect_in_order(totals, "total") == {
        key: list(accumulate(value or 0 for value in series[key])) for key in series
    }


def test_fill_forward_crosses_all_null_slices(sequences, series):
    expected = {
        key: list(accumulate(series[key], lambda acc, value: value or acc))
        for key in series
    }
    assert collect_in_order(sequences.fill_forward("value"), "value") == expected


def test_trailing_window_spans_slices_shorter_than_window(sequences, series):
    expected = {
        key: [list(range(max(end - 4, 0), end + 1)) for end in range(len(series[key]))]
        for key in series
    }
    assert (
        collect_in_order(sequences.with_trail("trail", "place", 5), "trail") == expected
    )


def test_change_points_as_arrays(sequences, series):
    arrays_df = sequences.change_points("value").to_arrays("changes", F.col("value"))
    assert dict(arrays_df.collect()) == {
        key: [value for value, _ in groupby(series[key])] for key in series
    }


def test_exact_median(table, series):
    medians_df = exact_median(
        table.withColumn("square", F.col("place") ** 2 % 97), ["key"], "square"
    )
    expected = {
        key: statistics.median(index**2 % 97 for index in range(len(series[key])))
        for key in series
    }
    assert dict(medians_df.collect()) == expected


def test_window_distributes_hot_key_across_tasks(sequences, configure):
    configure("spark.sql.adaptive.enabled", "false")
    assert (
        largest_task_share(sequences.numbered("number").rows.where("number > 0")) < 0.5
    )


def test_hot_keys_are_detected_by_sampling(spark, configure):
    configure(settings.HOT_KEY_THRESHOLD.key, 10_000)
    df = spark.range(135_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 50).alias("key")
    )
    hot_df = HotKeys(df, ["key"]).with_pieces(df).where(F.col(SALT_BUCKETS) > 1)
    assert values(hot_df.distinct(), "key", SALT_BUCKETS) == [(-1, 5)]


def test_salted_join_matches_unsalted_join(spark, table, configure):
    configure("spark.sql.adaptive.enabled", "false")
    labels_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key int, label string"
    )
    joined_df = salted_join(table, labels_df, ["key"])
    assert_same_rows(joined_df, table.join(labels_df, "key"))
    assert largest_task_share(joined_df) < 0.5


@pytest.mark.parametrize("ends", [("source", "target"), ("target", "source")])
def test_salted_lookups_distribute_hub_edges_across_tasks(spark, configure, ends):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    out_edges_df = spark.range(1, 400).select(
        F.lit(0).cast("bigint").alias("source"), F.col("id").alias("target")
    )
    edges_df = stage(out_edges_df.union(out_edges_df.select("target", "source")))
    lookups = {
        key: spark.range(400).select(
            F.col("id").alias(key), F.negate("id").alias(f"of_{key}")
        )
        for key in ends
    }
    unsalted_df = edges_df.join(lookups[ends[0]], ends[0]).join(
        lookups[ends[1]], ends[1]
    )
    salted_df = salted_lookups(edges_df, lookups)
    is_hub_edge = F.col(ends[1]) == 0
    assert_same_rows(salted_df.select(unsalted_df.columns), unsalted_df)
    assert largest_task_share(unsalted_df.where(is_hub_edge)) == 1
    assert largest_task_share(salted_df.where(is_hub_edge)) < 0.4


def test_tiled_self_join_emits_each_pair_once_per_group(memberships, groups_of):
    pairs_df = tiled_self_join(memberships, ["group"], "member")
    expected = [
        (group, a, b)
        for a, b in combinations(sorted(groups_of), 2)
        for group in groups_of[a] & groups_of[b]
    ]
    assert_same_rows(pairs_df, expected)
    assert largest_task_share(pairs_df.where("group = 0")) < 0.5


def test_finds_pairs_sharing_multiple_groups(memberships, groups_of):
    overlap_counts = [
        (a, b, len(groups_of[a] & groups_of[b]))
        for a, b in combinations(sorted(groups_of), 2)
    ]
    assert_same_rows(
        find_multi_group_pairs(memberships),
        [pair for pair in overlap_counts if pair[2] >= 2],
    )


def test_blocking_key_weights_count_all_common_groups(
    memberships, groups_of, configure
):
    configure(settings.LARGE_GROUP_THRESHOLD.key, 4)
    key_rows = sorted(build_blocking_keys(memberships).collect())
    overlap_counts = Counter()
    for left, right in combinations(key_rows, 2):
        if (left.venue, left.role) == (right.venue, -right.role):
            overlap_counts[left.member, right.member] += left.weight * right.weight
    assert overlap_counts == {
        (a, b): len(groups_of[a] & groups_of[b])
        for a, b in combinations(sorted(groups_of), 2)
    }
    assert [row.member for row in key_rows].count(0) == 1


def test_lookups_for_given_pairs(spark, memberships, groups_of):
    known_pairs = [(0, 4), (3, 9), (9, 0)]
    pairs_df = spark.createDataFrame(
        [*known_pairs, (1, 99)], "member_left bigint, member_right bigint"
    )
    assert_same_rows(
        find_common_groups(pairs_df, memberships).select(*pairs_df.columns, "group"),
        [
            (a, b, group)
            for a, b in known_pairs
            for group in groups_of[a] & groups_of[b]
        ],
    )
    assert_same_rows(
        join_pair_members(pairs_df, memberships, "member").select(
            *pairs_df.columns, "group_left", "group_right"
        ),
        [
            (a, b, group_left, group_right)
            for a, b in known_pairs
            for group_left in groups_of[a]
            for group_right in groups_of[b]
        ],
    )
