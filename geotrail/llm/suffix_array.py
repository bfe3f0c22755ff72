"""Byte-level exact substring deduplication using a partitioned suffix array.

Suffixes are bucketed by anchor, so those that start with the same window share a bucket. Each bucket is sorted on
a window-length prefix, which makes identical windows adjacent. See ``repeats`` for the rest of the pipeline.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.batches import (
    sizes_to_offsets,
    expand_ranges,
    binary_to_numpy,
    iter_chunk_slices,
    find_run_offsets,
    rebatch_by_key,
)
from geotrail.llm.corpus import DOC_KEY, unnest_input_columns
from geotrail.llm.deep_shallow import sort_suffixes
from geotrail.llm.repeats import WindowConfig, remove_repeated_spans
from geotrail.llm.staging import join_lookup_table, stage_to_storage
from geotrail.settings import Limit

# If an anchor has more suffixes than this, they are bucketed by a hash of the full window instead.
MAX_BUCKET_SUFFIXES = Limit("spark.geotrail.llm.bucketSuffixes", 1 << 19)

_SORT_BATCH_SIZE = 1 << 16


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by document, then by start offset. Substrings may overlap, never span documents, and
    are matched against the original input. Adds ``n_bytes``, ``n_removed``, the merged ``removed`` spans and
    ``kept_bytes``. ``text`` is replaced by the remaining bytes, with U+FFFD for any partially removed character.

    All rows are preserved, even if their text is fully removed. Nothing is removed from null, empty or shorter
    text. Rows with the same id and text are treated as one document and get the same result.
    """
    deduplicated = remove_repeated_spans(
        docs,
        WindowConfig(min_bytes, of_words=False),
        partial(_find_first_occurrences, window=min_bytes),
    )
    output_cols = {
        "text": F.make_valid_utf8(F.col("kept").cast("string")),
        "n_bytes": F.col("n_units"),
        "n_removed": F.col("n_removed"),
        "removed": F.col("removed"),
        "kept_bytes": F.col("kept"),
    }
    return unnest_input_columns(deduplicated, output_cols)


def _find_first_occurrences(segments: DataFrame, window: int) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            bucket_offsets = find_run_offsets(batch["bucket"].to_numpy())
            suffix_offsets = sizes_to_offsets(
                np.diff(binary_to_numpy(batch["text"])[1]) - window + 1
            )
            for chunk in iter_chunk_slices(
                suffix_offsets[bucket_offsets], _SORT_BATCH_SIZE
            ):
                yield _find_first_occurrence_runs(
                    batch[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]],
                    window,
                )

    partitioned = (
        _assign_buckets(segments, window)
        .repartition("bucket")
        .sortWithinPartitions("bucket", *DOC_KEY, "start")
    )
    return stage_to_storage(
        partitioned.mapInArrow(
            index_partition, "doc bigint, digest bigint, start int, stop int"
        )
    )


def _assign_buckets(segments: DataFrame, window: int) -> DataFrame:
    """Return ``bucket, text, doc, digest, start``, co-locating identical windows in buckets small enough to sort."""
    bucketed = segments.select(
        F.col("anchor").alias("bucket"),
        "text",
        *DOC_KEY,
        F.array_min("starts").alias("start")
    )
    n_suffixes = F.octet_length("text") - (window - 1)
    bucket_sizes = bucketed.groupBy("bucket").agg(F.sum(n_suffixes).alias("size"))
    skewed_buckets = stage_to_storage(
        bucket_sizes.where(
            F.col("size") > MAX_BUCKET_SUFFIXES.of(bucketed.sparkSession)
        )
    )
    if skewed_buckets.isEmpty():
        return bucketed
    flagged = join_lookup_table(bucketed, skewed_buckets, ["bucket"])
    exploded = flagged.where(F.col("size").isNotNull()).withColumn(
        "skip", F.explode(F.sequence(F.lit(0), n_suffixes - 1))
    )
    position = F.struct(*DOC_KEY, (F.col("start") + F.col("skip")).alias("start"))
    window_text = F.substring("text", F.col("skip") + 1, F.lit(window))
    rebucketed = exploded.groupBy(
        F.xxhash64(window_text).alias("bucket"), window_text.alias("text")
    ).agg(F.min(position).alias("first"))
    return (
        flagged.where(F.col("size").isNull())
        .drop("size")
        .union(rebucketed.select("bucket", "text", "first.*"))
    )


def _find_first_occurrence_runs(
    segments: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    """Return the runs of windows that are first occurrences. Segments must be in corpus order within each bucket."""
    text, text_offsets = binary_to_numpy(segments["text"])
    suffix_counts = np.diff(text_offsets) - window + 1
    suffix_offsets = sizes_to_offsets(suffix_counts)
    bucket_offsets = suffix_offsets[find_run_offsets(segments["bucket"].to_numpy())]
    suffix_array, is_group_start = sort_suffixes(
        text, expand_ranges(text_offsets[:-1], suffix_counts), bucket_offsets, window
    )

    is_first = np.zeros(len(suffix_array), bool)
    is_first[np.minimum.reduceat(suffix_array, np.flatnonzero(is_group_start))] = True
    suffix_to_segment = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
    run_offsets = find_run_offsets(suffix_to_segment, is_first)
    keep_mask = is_first[run_offsets[:-1]]
    segment_indices = suffix_to_segment[run_offsets[:-1][keep_mask]]
    shift = (
        segments["start"].to_numpy()[segment_indices] - suffix_offsets[segment_indices]
    )
    start, stop = (
        (bounds[keep_mask] + shift).astype(np.int32)
        for bounds in (run_offsets[:-1], run_offsets[1:])
    )
    return pa.record_batch(
        {name: segments[name].take(segment_indices) for name in DOC_KEY}
        | {"start": start, "stop": stop}
    )
