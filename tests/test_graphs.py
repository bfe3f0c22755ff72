"""Check the iterative contact graph algorithms against pure Python reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from geotrail.operators import graph
from geotrail.social import queries
from tests import brute_force
from tests.compare import assert_same_rows
from tests.rows import (
    ALPHA,
    BETA,
    direct_message,
    daily_messages,
    subscription,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("low_limits")

HOME_CITY_BY_USER = {3: 2, 4: 1, 5: 2, 900: 1}
AUDIENCE = [2, 11, 901]


@pytest.fixture(scope="module")
def edges():
    """Return the edges of a random graph plus a hub, a chain, a disconnected pair and an isolated self-loop."""
    rng = random.Random(1)
    random_edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(55)]
    hub_edges = [(-(2**63), user) for user in range(0, 40, 2)]
    return [
        *random_edges,
        *random_edges[:9],
        *hub_edges,
        *pairwise([1, 105, 101, 104, 102]),
        (2**63 - 1, 200),
        (300, 300),
    ]


@pytest.fixture(scope="module")
def neighbours(edges):
    return brute_force.build_adjacency(edges)


@pytest.fixture(scope="module")
def data(spark, edges, tmp_path_factory):
    direct_messages = [
        direct_message(*edge) for edge in [*edges, (None, 400), (401, None)]
    ]
    home_messages = [
        row
        for user, city_id in HOME_CITY_BY_USER.items()
        for row in daily_messages(user, {1: ALPHA, 2: BETA}[city_id], "2022-01-01", 27)
    ]
    # Channel 8 ties with channel 7 on subscriber count; channel 6 has more rows but fewer distinct subscribers.
    users_by_channel = {7: AUDIENCE, 8: [200, 300, 1], 6: [5] * 9}
    subscriptions = [
        subscription(user, channel)
        for channel in users_by_channel
        for user in users_by_channel[channel]
    ]
    return write_tables(
        tmp_path_factory.mktemp("graph"),
        geo_events=direct_messages + home_messages + subscriptions,
    )


def add_group_sizes(group_by_user):
    sizes = Counter(group_by_user.values())
    return [(user, group, sizes[group]) for user, group in group_by_user.items()]


def test_connected_components_match_reference(spark, data, neighbours):
    assert_same_rows(
        queries.contact_components(spark, data),
        add_group_sizes(brute_force.find_connected_components(neighbours)),
    )


def test_long_chain_is_single_component(spark):
    chain_df = spark.range(3000).selectExpr("id AS source", "id + 1 AS target")
    assert_same_rows(
        graph.connected_components(chain_df), [(vertex, 0) for vertex in range(3001)]
    )


def test_communities_match_reference_label_propagation(spark, data, neighbours):
    expected = add_group_sizes(brute_force.propagate_labels(neighbours, 10))
    assert_same_rows(queries.contact_communities(spark, data), expected)


def test_label_propagation_result_survives_loss_of_cached_blocks(spark):
    edges_df = spark.createDataFrame([(1, 2), (2, 1)], "source bigint, target bigint")
    labels_df = graph.label_propagation(edges_df, iterations=2)
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert_same_rows(labels_df, [(1, 1), (2, 1)])


def test_influence_rank_matches_reference_pagerank(spark, data, edges):
    distinct_edges = {(source, target) for source, target in edges if source != target}
    out_degrees, in_degrees = (
        Counter(endpoints) for endpoints in zip(*distinct_edges, strict=True)
    )
    scores = brute_force.page_rank(distinct_edges, 20)
    expected = [
        (user, score, in_degrees[user], out_degrees[user])
        for user, score in scores.items()
    ]
    assert_same_rows(queries.contact_influence_rank(spark, data), expected)


def test_hops_from_largest_channel_match_reference(spark, data, neighbours):
    reached = brute_force.spread(neighbours, {user: user for user in AUDIENCE}, min)
    expected = [(user, hops, source) for user, (source, hops) in reached.items()]
    assert_same_rows(queries.channel_reach_hops(spark, data), expected)


def test_breadth_first_search_traverses_entire_chain(spark):
    edges_df = spark.range(20).selectExpr("id AS source", "id + 1 AS target")
    seeds_df = spark.range(1).selectExpr("id AS vertex", "7 AS value")
    reached_df = graph.spread(
        edges_df.union(edges_df.select("target", "source")), seeds_df, graph.smallest
    )
    assert_same_rows(reached_df, [(vertex, 7, vertex) for vertex in range(21)])


def test_home_cities_propagate_to_contacts(spark, data, neighbours):
    unreached_defaults = {user: (None, None) for user in neighbours if neighbours[user]}
    expected = unreached_defaults | brute_force.spread(
        neighbours, HOME_CITY_BY_USER, brute_force.commonest
    )
    assert_same_rows(
        queries.home_city_propagation(spark, data),
        [(user, *expected[user]) for user in expected],
    )
