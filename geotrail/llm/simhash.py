"""Near-duplicate detection with SimHash: documents match if their 64-bit fingerprints are close in Hamming distance.

The search is exact. The bits are split into more blocks than the radius, so matching fingerprints share a minimum
number of blocks, and each combination of that many blocks defines a bucket key. Within a bucket, fingerprints are
compared using bit planes, and each task emits only a spanning forest. Identical fingerprints are deduplicated first.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from geotrail.llm.batches import find_run_offsets, rebatch_by_key
from geotrail.llm.bit_planes import unpack_bits, find_component_roots, pack_bits
from geotrail.llm.corpus import (
    DOC_KEY,
    nest_input_columns,
    key_columns,
    text_or_empty,
    unnest_input_columns,
)
from geotrail.llm.staging import join_lookup_table, stage_to_storage
from geotrail.operators.graph import connected_components
from geotrail.operators.skew import salted_join
from geotrail.settings import SHUFFLE_PARTITIONS, Limit

# Larger buckets are split into slices of about this many fingerprints, and each pair of slices is compared in a task.
MAX_BUCKET_FINGERPRINTS = Limit("spark.geotrail.llm.bucketFingerprints", 8192)

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# Use more blocks when the expected bucket size for random fingerprints would exceed this.
_MEAN_BUCKET_SIZE = 1024


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words, matching at a Hamming distance of at most ``radius``.

    ASCII letters are lowercased, and each shingle is hashed as space-joined words. A fingerprint bit is set if it is
    set in more than half of the hashes, counting duplicates. Text with too few words forms a single shingle. Null
    text or text with no words has fingerprint zero, which is matched like any other.
    """

    shingle_words: int = 4
    radius: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius < 32:
            raise ValueError(
                "a shingle needs at least one word, and the radius must lie between 0 and 31"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, fingerprint, component_id`` for every row, including duplicates. Other columns are ignored.

        ``component_id`` is the smallest document id in the connected component, and is null only if all its ids are.
        """
        fingerprints = stage_to_storage(self._fingerprints(docs))
        canonical_docs = self._first_documents(fingerprints)
        return salted_join(fingerprints, canonical_docs, ["fingerprint"]).select(
            "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the first document of each group with all its columns, dropping duplicate rows."""
        canonical_docs = self._first_documents(
            stage_to_storage(self._fingerprints(docs))
        ).select("first.*")
        return unnest_input_columns(
            nest_input_columns(docs, *key_columns())
            .dropDuplicates(DOC_KEY)
            .join(canonical_docs.distinct(), DOC_KEY, "left_semi")
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return enough ``source, target`` edges to connect all matches in distinct, staged ``fingerprint`` values."""
        spark = fingerprints.sparkSession
        radius = self.radius
        masks = F.lit(build_block_masks(radius, fingerprints.count()))
        bucket_ids = F.transform(
            masks, lambda mask: F.xxhash64(mask, mask.bitwiseAND(F.col("fingerprint")))
        )
        bucketed = fingerprints.select(
            "fingerprint", F.explode(bucket_ids).alias("bucket")
        )

        n_slices = F.ceil(F.count("*") / MAX_BUCKET_FINGERPRINTS.of(spark)).alias(
            "slices"
        )
        skewed_buckets = stage_to_storage(
            bucketed.groupBy("bucket").agg(n_slices).where(F.col("slices") > 1)
        )
        slice_id = F.pmod(F.xxhash64("fingerprint"), "slices")
        other_slice_ids = F.array_remove(
            F.sequence(F.lit(0), F.col("slices") - 1), slice_id
        )
        tile_ids = F.transform(
            other_slice_ids,
            lambda other: F.xxhash64(
                "bucket", F.least(slice_id, other), F.greatest(slice_id, other)
            ),
        )
        tiles = join_lookup_table(bucketed, skewed_buckets, ["bucket"]).select(
            "fingerprint",
            F.explode(F.coalesce(tile_ids, F.array("bucket"))).alias("tile"),
        )

        def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "tile"):
                values = batch["fingerprint"].to_numpy()
                roots = values[
                    find_component_roots(
                        values.view(np.uint64),
                        find_run_offsets(batch["tile"].to_numpy()),
                        radius,
                    )
                ]
                yield pa.record_batch(
                    {
                        "source": values[roots != values],
                        "target": roots[roots != values],
                    }
                )

        partitioned = tiles.repartition(
            SHUFFLE_PARTITIONS.of(spark), "tile"
        ).sortWithinPartitions("tile", "fingerprint")
        return partitioned.mapInArrow(find_edges, "source bigint, target bigint")

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def fingerprint_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                fingerprints = np.fromiter(
                    (
                        compute_fingerprint(text.as_py(), shingle_words)
                        for text in batch["text"]
                    ),
                    np.uint64,
                )
                yield batch.drop_columns(["text"]).append_column(
                    "fingerprint", pa.array(fingerprints.view(np.int64))
                )

        texts = docs.select(
            *key_columns(),
            F.col("doc_id").cast("bigint"),
            text_or_empty().cast("binary").alias("text"),
        )
        return texts.mapInArrow(
            fingerprint_partition,
            "doc bigint, digest bigint, doc_id bigint, fingerprint bigint",
        )

    def _first_documents(self, fingerprints: DataFrame) -> DataFrame:
        """Map each ``fingerprint`` to ``first``, the key and id of the first document in its group."""
        distinct_fingerprints = stage_to_storage(
            fingerprints.groupBy("fingerprint").agg(
                F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
            )
        )
        components = connected_components(self.links(distinct_fingerprints)).toDF(
            "fingerprint", "component"
        )
        canonical_docs = (
            components.join(distinct_fingerprints, "fingerprint")
            .groupBy("component")
            .agg(F.min("first").alias("first"))
        )
        matched = salted_join(components, canonical_docs, ["component"]).select(
            "fingerprint", "first"
        )
        return matched.union(
            distinct_fingerprints.join(components, "fingerprint", "left_anti")
        )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash fingerprint of UTF-8 text as an unsigned integer."""
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(_SEED),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hash_batch)
    return int(pack_bits(2 * bit_counts > n_shingles)[0])


def build_block_masks(radius: int, n_fingerprints: int) -> np.ndarray:
    """Build bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Larger inputs need wider masks to keep buckets small, which in turn requires more masks.
    """
    target_bits = math.log2(max(n_fingerprints / _MEAN_BUCKET_SIZE, 2))
    blocks_per_mask = min(
        max(1, math.ceil(radius * target_bits / (64 - target_bits))), 64 - radius
    )
    blocks = [
        sum(1 << bit for bit in range(start, 64, radius + blocks_per_mask))
        for start in range(radius + blocks_per_mask)
    ]
    return np.array(
        [sum(subset) for subset in combinations(blocks, blocks_per_mask)], np.uint64
    ).view(np.int64)
