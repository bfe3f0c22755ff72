"""Deduplicate word sequences across documents with a prefix-partitioned suffix tree.

The full tree is never materialized. Prefixes are extended word by word until the suffixes under each fit in a task's
memory (Mansour et al., 2011), and each prefix gets its own subtree. An internal node at the window depth is a
repeat, and overlapping repeats are merged into maximal spans. See ``repeats`` for the rest of the pipeline.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.llm.batches import sizes_to_offsets, find_run_offsets, rebatch_by_key
from geotrail.llm.corpus import DOC_KEY, unnest_input_columns
from geotrail.llm.repeats import WindowConfig, remove_repeated_spans
from geotrail.llm.staging import join_lookup_table, stage_to_storage
from geotrail.operators.columns import with_column_evaluated_once
from geotrail.settings import SHUFFLE_PARTITIONS, Limit

# A prefix with more suffixes than this is extended by one word.
MAX_SUBTREE_SUFFIXES = Limit("spark.geotrail.llm.subtreeSuffixes", 100_000)

# Up to this many skewed prefixes are inlined in the query plan; larger sets are joined, one prefix length at a time.
MAX_INLINE_PREFIXES = Limit("spark.geotrail.llm.inlinePrefixes", 2000)

# Prefix counts are estimated from a sample, sized so that a prefix at the limit contributes about this many suffixes.
_EXPECTED_SAMPLES_AT_LIMIT = 100

# A subtree with this many suffixes builds too quickly to be worth splitting for load balancing.
_SMALL_SUBTREE_SIZE = 10_000

# Exploding suffixes copies each word once per window position. Subtrees are built in passes that each shuffle at most
# this many copies of the segments, which bounds disk usage.
_COPIES_PER_PASS = 7

_LEAF_SCHEMA = "doc bigint, digest bigint, starts array<int>, skip int"


class Subtrees(NamedTuple):
    """Internal nodes of path-compressed suffix trees, parents first. A parent of -1 marks the root of a subtree."""

    node_parent: np.ndarray
    node_depth: np.ndarray
    leaf_parent: np.ndarray


def remove_repeated_words(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also occurs in an earlier document.

    Words are compared without normalization, and sequences are matched against the original input; repeats within
    a document are kept. Adds ``n_words``, ``n_removed`` and the maximal ``removed`` word spans, and replaces ``text``
    with the remaining words, joined by single spaces.

    All rows are preserved, even if all their words are removed. Nothing is removed from null or empty texts, or from
    those shorter than ``min_words``. Rows with the same id and text count as one document and get the same result.
    """
    deduplicated = remove_repeated_spans(
        docs,
        WindowConfig(min_words, of_words=True),
        partial(_find_first_occurrences, window=min_words),
    )
    output_columns = {
        "text": F.col("kept").cast("string"),
        "n_words": F.col("n_units"),
        "n_removed": F.col("n_removed"),
        "removed": F.col("removed"),
    }
    return unnest_input_columns(deduplicated, output_columns)


def partition_by_prefix(segments: DataFrame, window: int) -> DataFrame:
    """Return each ``suffix`` of the segments with the hash of its shortest non-skewed ``prefix``.

    A suffix begins ``skip`` words after each of its ``starts``. Suffixes that are still skewed at the full window
    length belong to a single node, so only the leaves from the earliest document are kept.
    """
    skewed_prefixes = _find_skewed_prefixes(segments, window)
    suffixes = _explode_suffixes(segments, window)
    num_skewed, max_skewed_length = skewed_prefixes.agg(
        F.count("*"), F.coalesce(F.max("words"), F.lit(0))
    ).first()
    prefix_lengths = range(1, min(max_skewed_length + 1, window) + 1)
    if num_skewed <= MAX_INLINE_PREFIXES.of(segments.sparkSession):
        skewed_hashes = dict(
            skewed_prefixes.groupBy("words").agg(F.collect_list("prefix")).collect()
        )
        prefix_candidates = (
            F.when(
                ~_prefix_hash(length).isin(skewed_hashes.get(length, [])),
                _prefix_hash(length),
            )
            for length in prefix_lengths
        )
        assigned_dfs = [
            with_column_evaluated_once(
                suffixes, "prefix", F.coalesce(*prefix_candidates)
            ).where(F.isnotnull("prefix"))
        ]
        suffixes = suffixes.where(
            _prefix_hash(window).isin(skewed_hashes.get(window, []))
        )
    else:
        assigned_dfs = []
        for length in prefix_lengths:
            joined = join_lookup_table(
                suffixes.withColumn("prefix", _prefix_hash(length)),
                skewed_prefixes,
                ["prefix"],
            )
            assigned_dfs.append(joined.where(F.isnull("words")).drop("words"))
            suffixes = stage_to_storage(
                joined.where(F.isnotnull("words")).drop("words")
            )
    if max_skewed_length == window:
        starts = F.flatten(
            F.collect_list(F.transform("starts", lambda start: start + F.col("skip")))
        )
        leaves = suffixes.groupBy("suffix", *DOC_KEY).agg(starts.alias("starts"))
        first_occurrences = stage_to_storage(
            leaves.groupBy("suffix").agg(
                F.min(F.struct(*DOC_KEY, "starts")).alias("first")
            )
        )
        assigned_dfs.append(
            first_occurrences.select(
                "suffix",
                "first.*",
                F.lit(0).alias("skip"),
                _prefix_hash(window).alias("prefix"),
            )
        )
    return reduce(DataFrame.unionByName, assigned_dfs)


def build_subtrees(suffixes: np.ndarray, group_offsets: np.ndarray) -> Subtrees:
    """Build one tree per group of rows in a word id matrix, top-down and level by level."""
    window = suffixes.shape[1]
    leaf_parent = np.full(len(suffixes), -1)
    active_rows = np.arange(len(suffixes))
    group_sizes = np.diff(group_offsets)
    parents, depths, num_nodes = [], [], 0
    while True:
        # A single suffix is a leaf. Larger groups get a new node whose edge spans their longest common prefix.
        active_rows = active_rows[np.repeat(group_sizes > 1, group_sizes)]
        group_sizes = group_sizes[group_sizes > 1]
        group_starts = sizes_to_offsets(group_sizes)[:-1]
        node = np.repeat(np.arange(len(group_sizes)), group_sizes)
        matches = suffixes[active_rows] == suffixes[active_rows[group_starts]][node]
        depth = np.minimum.reduceat(
            np.where(matches.all(axis=1), window, matches.argmin(axis=1)), group_starts
        )
        parents.append(leaf_parent[active_rows[group_starts]])
        depths.append(depth)
        leaf_parent[active_rows] = num_nodes + node
        num_nodes += len(group_sizes)

        active_rows = active_rows[depth[node] < window]
        node = node[depth[node] < window]
        if not len(active_rows):
            return Subtrees(
                np.concatenate(parents), np.concatenate(depths), leaf_parent
            )
        branch_keys = node << 32 | suffixes[active_rows, depth[node]]
        sort_order = np.argsort(branch_keys)
        active_rows = active_rows[sort_order]
        group_sizes = np.diff(find_run_offsets(branch_keys[sort_order]))


def _explode_suffixes(segments: DataFrame, window: int) -> DataFrame:
    words = segments.select(
        *DOC_KEY, "starts", F.split(F.col("text").cast("string"), " ").alias("words")
    )
    exploded = words.withColumn(
        "skip", F.explode(F.sequence(F.lit(0), F.size("words") - window))
    )
    return exploded.withColumn(
        "suffix", F.slice("words", F.col("skip") + 1, window)
    ).drop("words")


def _prefix_hash(length: Column | int) -> Column:
    return F.xxhash64(F.slice("suffix", 1, length))


def _find_skewed_prefixes(segments: DataFrame, window: int) -> DataFrame:
    """Return ``prefix, words`` for prefixes with too many suffixes to fit in task memory or keep the load balanced.

    All prefix lengths are counted in one pass over a sample. Sampling only affects partitioning; every suffix is
    still indexed.
    """
    spark = segments.sparkSession
    load_balance_limit = max(
        2 * segments.count() // SHUFFLE_PARTITIONS.of(spark), _SMALL_SUBTREE_SIZE
    )
    limit = min(MAX_SUBTREE_SUFFIXES.of(spark), load_balance_limit)
    sample_threshold = min(limit, _EXPECTED_SAMPLES_AT_LIMIT)
    # Sample both the segments and their suffixes so that a single periodic segment is not mistaken for skew.
    fraction = (sample_threshold / limit) ** 0.5
    sample = _explode_suffixes(segments.sample(fraction, seed=1), window).sample(
        fraction, seed=1 << 20
    )
    prefixes = sample.withColumn(
        "words", F.explode(F.sequence(F.lit(1), F.lit(window)))
    )
    counts = prefixes.groupBy(
        _prefix_hash(F.col("words")).alias("prefix"), "words"
    ).count()
    return stage_to_storage(
        counts.where(F.col("count") > sample_threshold).drop("count")
    )


def _find_first_occurrences(segments: DataFrame, window: int) -> DataFrame:
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "prefix"):
            yield batch.select([*DOC_KEY, "starts", "skip"]).filter(
                ~_flag_cross_document_duplicates(batch, window)
            )

    suffixes = partition_by_prefix(segments, window).withColumn(
        "suffix", F.array_join("suffix", " ").cast("binary")
    )
    num_passes = -(-window // _COPIES_PER_PASS)
    pass_results = []
    for pass_index in range(num_passes):
        partitioned = suffixes.where(
            F.pmod("prefix", F.lit(num_passes)) == pass_index
        ).repartition("prefix")
        pass_results.append(
            stage_to_storage(
                partitioned.sortWithinPartitions("prefix").mapInArrow(
                    deduplicate_batches, _LEAF_SCHEMA
                )
            )
        )
    occurrences = reduce(DataFrame.union, pass_results).withColumn(
        "start", F.explode("starts")
    )
    start = F.col("start") + F.col("skip")
    return occurrences.select(*DOC_KEY, start.alias("start"), (start + 1).alias("stop"))


def _flag_cross_document_duplicates(batch: pa.RecordBatch, window: int) -> np.ndarray:
    """Return a mask of suffixes whose parent is at the window depth and also has a leaf from an earlier document."""
    word_ids = (
        pc.split_pattern(batch["suffix"], " ")
        .flatten()
        .dictionary_encode()
        .indices.to_numpy()
    )
    trees = build_subtrees(
        word_ids.reshape(-1, window), find_run_offsets(batch["prefix"].to_numpy())
    )
    leaves = np.flatnonzero(np.append(trees.node_depth, 0)[trees.leaf_parent] == window)
    doc, digest = (batch[name].to_numpy() for name in DOC_KEY)
    leaves = leaves[
        np.lexsort((digest[leaves], doc[leaves], trees.leaf_parent[leaves]))
    ]
    node_offsets = find_run_offsets(trees.leaf_parent[leaves])
    earliest_leaves = np.repeat(leaves[node_offsets[:-1]], np.diff(node_offsets))
    is_duplicate = np.zeros(len(batch), bool)
    is_duplicate[leaves] = (doc[leaves] != doc[earliest_leaves]) | (
        digest[leaves] != digest[earliest_leaves]
    )
    return is_duplicate
