"""Document fingerprints: the k smallest hashes of a text's word shingles (a bottom-k sketch).

A sketch is an ascending ``array<bigint>``. Sketches can be merged to get the sketch of a union, or compared to
estimate the overlap between texts. Estimates are exact for sets with fewer than k shingles; beyond that their
standard error is about ``1 / sqrt(k)``. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.llm.corpus import text_or_empty
from geotrail.llm.expressions import let, map_sliding_windows, split_words

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Builds and compares sketches of ``size`` hashes over shingles of ``shingle_words`` words."""

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.size < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least two hashes, and a shingle at least one word"
            )

    def fingerprint(self, docs_df: DataFrame) -> DataFrame:
        """Add ``sketch`` and ``n_shingles``, the estimated number of distinct shingles, to every row.

        Rows are processed independently, so ties, duplicate rows and nulls in other columns have no effect.
        """
        sketches_df = docs_df.withColumn("sketch", self.of_text(text_or_empty()))
        return sketches_df.withColumn(
            "n_shingles", self.distinct_count(F.col("sketch"))
        )

    def of_text(self, text: Column) -> Column:
        """Compute the sketch of a text.

        A text shorter than one shingle is treated as a single shingle. A null or blank text has an empty sketch.
        """
        word_hashes = F.transform(
            split_words(F.coalesce(text, F.lit(""))), lambda word: F.xxhash64(word)
        )
        return self._smallest(
            let(
                word_hashes,
                lambda hashes: map_sliding_windows(
                    hashes, self.shingle_words, F.xxhash64, 1
                ),
            )
        )

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of their union.

        Merging the sketches of chunks that overlap by ``shingle_words - 1`` words gives the sketch of the full text.
        """
        return self._smallest(F.flatten(F.array_compact(F.array(*sketches))))

    def merge_groups(self, df: DataFrame, *keys: str) -> DataFrame:
        """Return the ``keys`` and merged ``sketch`` of each group. Null is a valid grouping key.

        Each task emits only its k smallest hashes per group, so groups can be arbitrarily large.
        """
        hashes_df = df.select(
            F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
        ).distinct()
        rank = F.row_number().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k_df = hashes_df.withColumn("place", rank).where(
            F.col("place") <= self.size
        )
        merged_df = bottom_k_df.groupBy("key").agg(
            F.sort_array(F.collect_list("hash")).alias("sketch")
        )
        return merged_df.select("key.*", "sketch")

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        hash_space_fraction = self._horizon(sketch).cast("double") / 2.0**64 + 0.5
        estimate = F.try_divide(F.lit(self.size - 1), hash_space_fraction)
        return F.when(F.size(sketch) < self.size, F.size(sketch)).otherwise(estimate)

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets. Return 1 if both are empty."""
        intersection_size = F.size(F.array_intersect(left, right))
        union_size = (
            self._known_to(left, right)
            + self._known_to(right, left)
            - intersection_size
        )
        return F.when(union_size == 0, 1.0).otherwise(intersection_size / union_size)

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of the shingles in ``part`` that also occur in ``whole``.

        Returns 1 if ``part`` is empty, and null if it is so much smaller than ``whole`` that none of its hashes
        fall in the range covered by that sketch.
        """
        estimate = F.try_divide(
            F.size(F.array_intersect(part, whole)), self._known_to(part, whole)
        )
        return F.when(F.size(part) == 0, 1.0).otherwise(estimate)

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.size)

    def _horizon(self, sketch: Column) -> Column:
        """Return the hash threshold up to which the sketch contains every shingle of its text."""
        return F.coalesce(F.get(sketch, self.size - 1), F.lit(_MAX_HASH))

    def _known_to(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in ``sketch`` at or below the threshold of ``other``, where membership tests are exact."""
        return let(
            self._horizon(other),
            lambda threshold: F.size(
                F.filter(sketch, lambda value: value <= threshold)
            ),
        )


def sketch_to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )
