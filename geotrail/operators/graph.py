"""Iterative graph algorithms built on joins and aggregations. Every iteration ends in a reliable checkpoint."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.operators.ranking import first_per_key
from geotrail.operators.skew import HotKeys, salted_join, salted_lookups
from geotrail.settings import SHUFFLE_PARTITIONS
from geotrail.sources.scratch import checkpoint, stage

# Takes one ``value`` per ``vertex`` and returns one message per outgoing edge, keyed by the target vertex.
MessageFunction = Callable[[DataFrame], DataFrame]

# Beyond this many levels, BFS materialises the completed ones together to keep the query plan small.
_MAX_LINEAGE_DEPTH = 16


@contextmanager
def sending_along(edges: DataFrame) -> Iterator[MessageFunction]:
    """Yield a function for repeated message passing over checkpointed ``source, target`` edges.

    The edges are repartitioned once and cached, so each iteration shuffles only the values. Edges of
    high-degree vertices are salted across several partitions.
    """
    hot_keys = HotKeys(edges, ["source"])
    join_keys = ["source", "_salt"] if hot_keys else ["source"]
    salted_df = hot_keys.scatter(edges, "_salt", "target") if hot_keys else edges
    cached_df = (
        salted_df.repartition(SHUFFLE_PARTITIONS.of(edges.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def send_messages(values_df: DataFrame) -> DataFrame:
        senders_df = values_df.select(F.col("vertex").alias("source"), "value")
        messages_df = cached_df.join(
            hot_keys.replicate(senders_df, "_salt") if hot_keys else senders_df,
            join_keys,
        )
        return messages_df.select(F.col("target").alias("vertex"), "value")

    try:
        yield send_messages
    finally:
        cached_df.unpersist()


def most_frequent(received: DataFrame) -> DataFrame:
    """Return the most frequent ``value`` received by each ``vertex``; ties go to the smallest."""
    counts_df = received.groupBy("vertex", "value").count()
    return first_per_key(counts_df, ["vertex"], [F.desc("count"), "value"]).drop(
        "count"
    )


def smallest(received: DataFrame) -> DataFrame:
    """Return the minimum ``value`` received by each ``vertex``."""
    return received.groupBy("vertex").agg(F.min("value").alias("value"))


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run PageRank on distinct directed ``source, target`` edges; return ``vertex, score, in_degree, out_degree``.

    Scores of dangling vertices (no outgoing edges) are redistributed evenly, so scores always sum to 1.
    """
    edges = checkpoint(edges)
    endpoints_df = edges.select(
        F.stack(F.lit(2), "source", F.lit(True), "target", F.lit(False)).alias(
            "vertex", "sends"
        )
    )
    degrees_df = endpoints_df.groupBy("vertex").agg(
        F.count_if(~F.col("sends")).alias("in_degree"),
        F.count_if("sends").alias("out_degree"),
    )
    vertices_df = stage(degrees_df)
    num_vertices = max(vertices_df.count(), 1)
    scores_df = vertices_df.withColumn("score", F.lit(1 / num_vertices))
    with sending_along(edges) as send_messages:
        for _ in range(iterations):
            contributions_df = scores_df.where(F.col("out_degree") > 0).withColumn(
                "value", F.col("score") / F.col("out_degree")
            )
            inflows_df = checkpoint(
                send_messages(contributions_df)
                .unionByName(
                    vertices_df.withColumn("value", F.lit(0.0)),
                    allowMissingColumns=True,
                )
                .groupBy("vertex")
                .agg(
                    *(
                        F.sum(name).alias(name)
                        for name in ("value", "in_degree", "out_degree")
                    )
                )
            )
            total_inflow = inflows_df.agg(F.sum("value")).first()[0] or 0.0
            scores_df = inflows_df.withColumn(
                "score",
                damping * F.col("value") + (1 - damping * total_inflow) / num_vertices,
            )
    return scores_df.select("vertex", "score", "in_degree", "out_degree")


def label_propagation(edges: DataFrame, iterations: int) -> DataFrame:
    """Repeatedly give each vertex the most frequent label among itself and its neighbours; return ``vertex, value``.

    ``edges`` must hold distinct ``source, target`` rows in both directions, without self-loops.
    """
    edges = checkpoint(edges)
    labels_df = edges.select(
        F.col("source").alias("vertex"), F.col("source").alias("value")
    ).distinct()
    with sending_along(edges.union(labels_df)) as send_messages:
        for _ in range(iterations):
            labels_df = checkpoint(most_frequent(send_messages(labels_df)))
    return labels_df


def spread(
    edges: DataFrame,
    seeds_df: DataFrame,
    reduce_messages: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run breadth-first search from ``vertex, value`` seeds; return ``vertex, value, step`` for all reachable vertices.

    ``edges`` must hold distinct, checkpointed ``source, target`` rows in both directions. ``reduce_messages``
    picks one of the values that a vertex receives on the step when it is first visited.
    """
    levels = [checkpoint(seeds_df.select("vertex", "value", F.lit(0).alias("step")))]
    step_counter = count(1)
    with sending_along(edges) as send_messages:
        while not levels[-1].isEmpty():
            # Edges are symmetric, so an already visited neighbour can only be in the last two levels.
            frontier_df = reduce_messages(send_messages(levels[-1])).join(
                reduce(DataFrame.union, levels[-2:]), "vertex", "left_anti"
            )
            levels.append(
                checkpoint(frontier_df.withColumn("step", F.lit(next(step_counter))))
            )
            if len(levels) > _MAX_LINEAGE_DEPTH:
                levels[:-2] = [stage(reduce(DataFrame.union, levels[:-2]))]
    return reduce(DataFrame.union, levels)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex, component`` for all vertices of ``source, target`` edges. A component's id is its minimum vertex.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex merges into the one with the
    lowest hash among itself and its neighbours. The graph shrinks by a constant factor per iteration
    regardless of topology, so even a long chain converges in O(log n) iterations.
    """
    contractions = []
    edges = stage(edges.select("source", "target"))
    for iteration in count():
        endpoints_df = edges.select(
            F.explode(F.array("source", "target")).alias("vertex"), "source", "target"
        )
        source_hash, target_hash = (
            F.xxhash64(endpoint, F.lit(iteration)) for endpoint in ("source", "target")
        )
        min_hash_endpoint = F.when(
            source_hash <= target_hash, F.col("source")
        ).otherwise(F.col("target"))
        representative = F.min_by(min_hash_endpoint, F.least(source_hash, target_hash))
        mapping_df = stage(
            endpoints_df.groupBy("vertex").agg(representative.alias("into"))
        )
        contractions.append(mapping_df)
        edges = stage(_contract_edges(edges, mapping_df))
        if edges.isEmpty():
            break

    roots_df = contractions.pop()
    for mapping_df in reversed(contractions):
        root_lookup_df = roots_df.toDF("into", "root")
        roots_df = salted_join(mapping_df, root_lookup_df, ["into"], "left").select(
            "vertex", F.coalesce("root", "into").alias("into")
        )
    roots_df = checkpoint(roots_df)
    component_ids_df = roots_df.groupBy("into").agg(F.min("vertex").alias("component"))
    return stage(
        salted_join(roots_df, component_ids_df, ["into"]).select("vertex", "component")
    )


def _contract_edges(edges: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Map each endpoint to its representative (``into``), then drop self-loops and duplicate edges."""
    remapped_df = salted_lookups(
        edges,
        {
            "source": mapping_df.toDF("source", "a"),
            "target": mapping_df.toDF("target", "b"),
        },
    )
    without_loops_df = remapped_df.where(F.col("a") != F.col("b"))
    return without_loops_df.select(
        F.least("a", "b").alias("source"), F.greatest("a", "b").alias("target")
    ).distinct()
