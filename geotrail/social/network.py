"""Structural metrics and propagation algorithms for the contact graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.operators import graph
from geotrail.operators.columns import add_column_suffix
from geotrail.operators.events import USER_PAIR
from geotrail.operators.pairs import tiled_self_join
from geotrail.operators.skew import salted_join, salted_lookups
from geotrail.sources.scratch import checkpoint, stage


def count_triangles(contact_pairs: DataFrame) -> DataFrame:
    """Compute each user's degree, triangle count and local clustering coefficient.

    Each triangle is found once, from its lowest-degree vertex. This avoids pairing all neighbours of a hub
    and bounds each vertex's out-degree by the square root of twice the number of edges.
    """
    pairs = checkpoint(contact_pairs.select(USER_PAIR))
    endpoints = pairs.select(F.explode(F.array(*USER_PAIR)).alias("user_id"))
    degrees = stage(
        endpoints.groupBy("user_id").agg(F.count("*").alias("contact_count"))
    )
    left_is_lower = F.col("contact_count_left") <= F.col("contact_count_right")
    left = F.col("user_left")
    right = F.col("user_right")
    with_degrees = salted_lookups(
        pairs,
        {
            f"user_{side}": add_column_suffix(degrees, side)
            for side in ("left", "right")
        },
    )
    oriented_edges = with_degrees.select(
        F.when(left_is_lower, left).otherwise(right).alias("corner"),
        F.when(left_is_lower, right).otherwise(left).alias("user_id"),
    )
    triangles = tiled_self_join(checkpoint(oriented_edges), ["corner"], "user_id").join(
        pairs, USER_PAIR, "left_semi"
    )
    vertices = triangles.select(
        F.explode(F.array("corner", *USER_PAIR)).alias("user_id")
    )
    max_triangles = F.col("contact_count") / 2 * (F.col("contact_count") - 1)
    return (
        degrees.join(
            vertices.groupBy("user_id").agg(F.count("*").alias("triangle_count")),
            "user_id",
            "left",
        )
        .fillna(0, ["triangle_count"])
        .withColumn("clustering", F.try_divide("triangle_count", max_triangles))
    )


def find_connected_components(contact_pairs: DataFrame) -> DataFrame:
    """Return each user's connected component, identified by its smallest user id, and the component size."""
    components = graph.connected_components(
        contact_pairs.select(USER_PAIR).toDF("source", "target")
    )
    return _with_group_size(components.toDF("user_id", "component_id"), "component")


def detect_communities(contacts: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each user's community and its size, using synchronous label propagation."""
    labels = graph.label_propagation(_to_edges(contacts), iterations)
    return _with_group_size(labels.toDF("user_id", "community_id"), "community")


def compute_pagerank(personal_messages: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each user's PageRank and degrees in the directed sender-to-recipient graph."""
    non_self_messages = personal_messages.where(
        F.col("user_id") != F.col("recipient_id")
    )
    edges = non_self_messages.select(
        F.col("user_id").alias("source"), F.col("recipient_id").alias("target")
    ).distinct()
    return graph.page_rank(edges, iterations).withColumnRenamed("vertex", "user_id")


def compute_hops_from_largest_channel(
    subscriptions: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Compute each reachable user's hop count from the nearest subscriber of the largest channel.

    ``source_id`` identifies that subscriber, with ties broken by the smallest user id.
    """
    subscriptions = checkpoint(subscriptions.select("channel_id", "user_id"))
    largest_channel = (
        subscriptions.groupBy("channel_id")
        .count()
        .orderBy(F.desc("count"), "channel_id")
        .limit(1)
    )
    subscribers = subscriptions.join(
        F.broadcast(largest_channel), "channel_id", "left_semi"
    )
    seeds = subscribers.select(
        F.col("user_id").alias("vertex"), F.col("user_id").alias("value")
    )
    reachable = graph.spread(checkpoint(_to_edges(contacts)), seeds, graph.smallest)
    return reachable.select("vertex", "step", "value").toDF(
        "user_id", "hops", "source_id"
    )


def infer_home_cities(home_cities: DataFrame, contacts: DataFrame) -> DataFrame:
    """Keep known ``home_cities`` and iteratively assign other users the most frequent city among their contacts.

    Unreachable users get a null city.
    """
    edges = checkpoint(_to_edges(contacts))
    seeds = home_cities.select(
        F.col("user_id").alias("vertex"), F.col("city_id").alias("value")
    )
    vertices = edges.select(F.col("source").alias("vertex")).distinct()
    inferred = graph.spread(edges, seeds, graph.most_frequent).join(
        vertices, "vertex", "full"
    )
    return inferred.select("vertex", "value", "step").toDF(
        "user_id", "city_id", "found_round"
    )


def _to_edges(contacts: DataFrame) -> DataFrame:
    return contacts.select(
        F.col("user_id").alias("source"), F.col("contact_id").alias("target")
    )


def _with_group_size(members: DataFrame, prefix: str) -> DataFrame:
    sizes = members.groupBy(f"{prefix}_id").agg(F.count("*").alias(f"{prefix}_size"))
    return salted_join(members, sizes, [f"{prefix}_id"]).select(
        *members.columns, f"{prefix}_size"
    )
