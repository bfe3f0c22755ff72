"""Shared logic for byte- and word-level exact substring deduplication: suffix selection and span removal.

Shuffling every suffix would multiply the data volume by the window length. Instead:

1. Count only the window anchors (see ``anchors``). Windows with a unique anchor do not need to be indexed.
2. Combine consecutive windows with a repeated anchor into one *segment* of text. Identical segments are merged
   before the shuffle, so a passage with a million copies does not become a hot key.
3. Build a suffix index over all segments to find the first occurrence of each window.
4. Remove all other occurrences from their documents.

Hashes are used only to route data. Windows are compared by their text, so results are exact.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from geotrail.llm.anchors import find_anchor_runs
from geotrail.llm.batches import sizes_to_offsets, rebatch_by_bytes, binary_to_numpy
from geotrail.llm.corpus import DOC_KEY, nest_input_columns, key_columns, text_or_empty
from geotrail.llm.staging import stage_to_storage, temporarily_stored
from geotrail.operators.skew import salted_join

# Takes distinct ``anchor, text`` segments, each with the ``doc, digest`` and ``starts`` of the first document that
# contains it. Returns a staged table of the disjoint ``doc, digest, start, stop`` runs of windows to keep.
SuffixIndex = Callable[[DataFrame], DataFrame]

_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of ``length`` units: words if ``of_words`` is true, otherwise bytes."""

    length: int
    of_words: bool

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a window needs a positive length")

    def units(self, text: bytes) -> Sequence:
        return text.split() if self.of_words else text

    def spell(self, units: Sequence) -> bytes:
        return b" ".join(units) if self.of_words else units

    def runs(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Find anchor runs. At a third of the window length, anchors rarely match by chance yet cover many windows."""
        if self.of_words:
            word_hashes = [
                np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
                for text in texts.to_pylist()
            ]
            symbols = np.concatenate(word_hashes)
            offsets = sizes_to_offsets(list(map(len, word_hashes)))
        else:
            symbols, offsets = binary_to_numpy(texts)
        return find_anchor_runs(symbols, offsets, self.length, -(-self.length // 3))


def remove_repeated_spans(
    docs: DataFrame, config: WindowConfig, find_first_occurrences: SuffixIndex
) -> DataFrame:
    """Return the nested input rows with ``n_units``, ``n_removed``, merged ``removed`` spans and ``kept`` bytes."""
    texts = docs.select(*key_columns(), text_or_empty().cast("binary").alias("text"))
    candidates = _find_candidate_runs(texts, config)
    with temporarily_stored(
        _deduplicate_segments(texts.join(candidates, DOC_KEY), config)
    ) as segments:
        first_occurrences = find_first_occurrences(segments)

    # First-occurrence runs lie within candidate runs, so their sorted boundaries alternately start and end duplicates.
    candidate_bounds = candidates.select(
        *DOC_KEY, F.concat("runs.start", "runs.stop").alias("edges")
    )
    first_bounds = first_occurrences.select(
        *DOC_KEY, F.array("start", "stop").alias("edges")
    )
    bounds = (
        candidate_bounds.union(first_bounds)
        .groupBy(DOC_KEY)
        .agg(F.flatten(F.collect_list("edges")).alias("edges"))
    )
    nested_docs = nest_input_columns(
        docs, *key_columns(), text_or_empty().cast("binary").alias("text")
    )
    nested_docs = nested_docs.withColumn(
        "row", F.col("row").withField("text", F.lit(""))
    )
    return _remove_spans(
        nested_docs.join(stage_to_storage(bounds), DOC_KEY, "left").select(
            "row", "text", "edges"
        ),
        config,
    )


def _find_candidate_runs(texts: DataFrame, config: WindowConfig) -> DataFrame:
    """Per document, the ``runs`` of windows whose anchor occurs more than once in the corpus."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            runs = config.runs(batch["text"])
            doc_indices = runs.pop("text")
            yield pa.record_batch(
                {name: batch[name].take(doc_indices) for name in DOC_KEY} | runs
            )

    schema = (
        "doc bigint, digest bigint, start int, stop int, anchor bigint, occurrences int"
    )
    with temporarily_stored(texts.mapInArrow(extract_runs, schema)) as runs:
        anchor_counts = runs.groupBy("anchor").agg(F.sum("occurrences").alias("count"))
        repeated_anchors = stage_to_storage(
            anchor_counts.where(F.col("count") > 1).select("anchor")
        )
        candidates = salted_join(runs.drop("occurrences"), repeated_anchors, ["anchor"])
        return stage_to_storage(
            candidates.groupBy(DOC_KEY).agg(
                F.collect_set(F.struct("start", "stop", "anchor")).alias("runs")
            )
        )


def _deduplicate_segments(candidates: DataFrame, config: WindowConfig) -> DataFrame:
    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            doc_units = [config.units(text) for text in batch["text"].to_pylist()]
            doc_indices = np.repeat(
                np.arange(len(batch)), batch["runs"].value_lengths()
            )
            columns = [
                doc_indices,
                *(field.to_numpy() for field in batch["runs"].flatten().flatten()),
            ]
            starts: dict[tuple[int, int, bytes], list[int]] = {}
            for doc_index, start, stop, anchor in zip(
                *(column.tolist() for column in columns), strict=True
            ):
                segment = config.spell(
                    doc_units[doc_index][start : stop + config.length - 1]
                )
                starts.setdefault((doc_index, anchor, segment), []).append(start)
            doc_indices, anchors, segments = map(pa.array, zip(*starts, strict=True))
            segment_cols = {
                "anchor": anchors,
                "text": segments,
                "starts": pa.array(starts.values(), pa.list_(pa.int32())),
            }
            yield pa.record_batch(
                {name: batch[name].take(doc_indices) for name in DOC_KEY} | segment_cols
            )

    segments = candidates.mapInArrow(
        extract_segments,
        "doc bigint, digest bigint, anchor bigint, text binary, starts array<int>",
    )
    deduplicated = segments.groupBy("anchor", "text").agg(
        F.min(F.struct(*DOC_KEY, "starts")).alias("first")
    )
    return deduplicated.select("anchor", "text", "first.*")


def _remove_spans(docs: DataFrame, config: WindowConfig) -> DataFrame:
    def remove_from_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            unit_counts, spans_by_doc, cleaned_texts = [], [], []
            for text, bounds in zip(
                batch["text"].to_pylist(), batch["edges"], strict=True
            ):
                units = config.units(text)
                spans = (
                    _merge_covered_spans(bounds.values.to_numpy(), config.length)
                    if bounds.is_valid
                    else []
                )
                gaps = zip(
                    [0, *(stop for _, stop in spans)],
                    [*(start for start, _ in spans), None],
                    strict=True,
                )
                parts = [config.spell(units[start:stop]) for start, stop in gaps]
                unit_counts.append(len(units))
                spans_by_doc.append(spans)
                cleaned_texts.append(
                    (b" " if config.of_words else b"").join(filter(None, parts))
                )
            removed = pa.array(
                spans_by_doc,
                pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()})),
            )
            n_removed = [
                sum(stop - start for start, stop in spans) for spans in spans_by_doc
            ]
            yield pa.record_batch(
                [batch["row"], unit_counts, n_removed, removed, cleaned_texts],
                output_schema.names,
            )

    added_fields = "n_units bigint, n_removed bigint, removed array<struct<start: int, stop: int>>, kept binary"
    output_schema = StructType([docs.schema["row"], *StructType.fromDDL(added_fields)])
    return docs.mapInArrow(remove_from_partition, output_schema)


def _merge_covered_spans(bounds: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Pair sorted boundaries into runs of windows and return the merged spans of units they cover."""
    runs = np.sort(bounds).reshape(-1, 2)
    starts, stops = runs[runs[:, 0] < runs[:, 1]].T + [[0], [window - 1]]
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > stops[:-1]
    return list(
        zip(starts[has_gap[:-1]].tolist(), stops[has_gap[1:]].tolist(), strict=True)
    )
