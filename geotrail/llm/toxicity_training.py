"""Learn a toxicity model's insult lexicon and calibrate its scores from labelled documents."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.llm.batches import rebatch_by_bytes
from geotrail.llm.corpus import text_or_empty
from geotrail.llm.staging import stage_to_storage, temporarily_stored
from geotrail.llm.toxicity import (
    ToxicityModel,
    logistic_features,
    get_candidate_entries,
    tokenize_text,
)

_BATCH_BYTES = 1 << 20
_VOTING_PASSES = 2
# Votes are weighted by precision raised to this power, so that a precise stem outranks a shorter, less precise one.
_PRECISION_POWER = 8
# Roughly one document's vote after it is split between a word and its five stems.
_MIN_VOTES = 0.15
# Strength of the L2 regularization towards the base model's coefficients.
_PRIOR_STRENGTH = 0.5
_FITTING_STEPS = 2000


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_labelled: int = 30_000,
    max_entries: int = 5_000,
    min_precision: float = 0.7,
) -> ToxicityModel:
    """Refine a model using ``labels``: ``doc_id, toxic`` rows where 1 means toxic and 0 means non-toxic.

    At most ``max_labelled`` labelled documents are used, sampled by a hash of their id. The candidate insults are the
    ``max_entries`` most frequent words and stems in toxic documents with a precision of at least ``min_precision``.
    These two limits bound the amount of data that is broadcast and collected.

    Null labels and labels without a matching document are ignored. Identical texts are deduplicated and count as toxic
    if any copy is labelled toxic. If there are no labelled documents, the model is unchanged.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("toxic"))
    )
    sampled_labels = doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labelled)
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = texts.groupBy(F.xxhash64("text").alias("doc_id"), "text").agg(
        F.max("toxic").alias("toxic")
    )
    with temporarily_stored(examples) as sample:
        model = replace(
            base_model,
            insults=base_model.insults
            | _learn_insults(sample, max_entries, min_precision),
        )
        return _calibrate(model, sample)


def _learn_insults(
    sample: DataFrame, max_entries: int, min_precision: float
) -> frozenset[str]:
    def extract_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            word_sets = (set(tokenize_text(text)) for text in batch["text"].to_pylist())
            entries = [
                list(
                    {
                        entry
                        for word in word_set
                        for entry in get_candidate_entries(word)
                    }
                )
                for word_set in word_sets
            ]
            yield batch.drop_columns(["text"]).append_column(
                "entries", pa.array(entries, pa.list_(pa.string()))
            )

    encoded = sample.select("doc_id", "toxic", F.col("text").cast("binary"))
    doc_entries = encoded.mapInArrow(
        extract_entries, "doc_id bigint, toxic boolean, entries array<string>"
    )
    with temporarily_stored(doc_entries) as staged_entries:
        occurrences = staged_entries.select(
            "doc_id", "toxic", F.explode("entries").alias("entry")
        )
        counts = occurrences.groupBy("entry").agg(
            F.count_if("toxic").alias("in_toxic"), F.count("*").alias("in_all")
        )
        # Smooth the precision with one non-toxic pseudocount to exclude entries seen only once or twice.
        precise_entries = counts.where(
            F.col("in_toxic") >= min_precision * (F.col("in_all") + 1)
        )
        candidates = stage_to_storage(
            precise_entries.orderBy(F.desc("in_toxic"), "entry").limit(max_entries)
        )
        toxic_occurrences = (
            occurrences.where("toxic")
            .join(F.broadcast(candidates), "entry")
            .orderBy("doc_id", "entry")
            .toArrow()
        )
    return (
        _select_lexicon_entries(toxic_occurrences)
        if len(toxic_occurrences)
        else frozenset()
    )


def _select_lexicon_entries(occurrences: pa.Table) -> frozenset[str]:
    """Select the candidates that explain the toxic labels, using iterative weighted voting.

    A benign word may occur only in toxic documents, by chance or because one of them was duplicated. Each document
    therefore splits one vote among its candidates, weighted by their precision and current vote totals. Words that
    merely co-occur with real insults quickly lose their votes to those insults.
    """
    entries, entry_indices = np.unique(
        occurrences["entry"].to_numpy(), return_inverse=True
    )
    _, doc_indices = np.unique(occurrences["doc_id"].to_numpy(), return_inverse=True)
    precision = occurrences["in_toxic"].to_numpy() / (
        occurrences["in_all"].to_numpy() + 1
    )
    votes = np.ones(len(entries))
    for _ in range(_VOTING_PASSES):
        weights = votes[entry_indices] * precision**_PRECISION_POWER
        votes = np.bincount(
            entry_indices, weights / np.bincount(doc_indices, weights)[doc_indices]
        )
    return frozenset(entries[votes >= _MIN_VOTES])


def _calibrate(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Fit the logistic regression coefficients to the labelled sample."""
    scored = model.score(sample).join(sample.select("doc_id", "toxic"), "doc_id")
    examples = (
        scored.select("doc_id", "toxic", F.array(*logistic_features()).alias("inputs"))
        .toArrow()
        .sort_by("doc_id")
    )
    prior = coefficients = np.array(model.curve)
    features = (
        examples["inputs"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(coefficients))
    )
    labels = examples["toxic"].to_numpy()
    # Newton steps with a fixed upper bound on the Hessian cannot overshoot, even if the classes are perfectly separable.
    inverse_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + _PRIOR_STRENGTH * np.eye(len(coefficients))
    )
    for _ in range(_FITTING_STEPS):
        probabilities = 1 / (1 + np.exp(-(features @ coefficients)))
        coefficients = coefficients + inverse_hessian_bound @ (
            features.T @ (labels - probabilities)
            - _PRIOR_STRENGTH * (coefficients - prior)
        )
    return replace(model, curve=tuple(coefficients.tolist()))
