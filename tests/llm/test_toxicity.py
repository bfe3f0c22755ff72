"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import zlib
from collections import Counter

import pytest

from geotrail.llm import queries
from geotrail.llm.toxicity import ClauseMatcher, ToxicityModel, tokenize_text
from geotrail.llm.toxicity_training import fit_toxicity
from tests.llm.documents import (
    create_df,
    generate_edge_case_texts,
    generate_text,
    read_labels,
    add_clashing_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic bigint"


@pytest.mark.parametrize(
    ("text", "weights"),
    [
        ("What an idiot.", [1]),
        ("You are an IDIOT", [2]),
        ("You’re a complete idiot!", [3]),
        ("You are not an idiot.", [0.1]),
        ("You are not an idiot, but a moron.", [0.1, 1]),
        ("Not that anyone here cares about that moron.", [1]),
        ("She said you are an idiot. You moron.", [0.2, 2]),
        ('He wrote: "Go away. You idiot." Moron.', [0.2, 1]),
        ("I will hurt you.", [4]),
        ("I will never hurt you.", [0.2]),
        ("I will kill the process.", []),
        ("The sun can burn you.", []),
        ("", []),
    ],
)
def test_clause_weights_depend_on_context(text, weights):
    clauses = ClauseMatcher(ToxicityModel()).clauses(tokenize_text(text.encode()))
    assert [weight for _, weight in clauses] == pytest.approx(weights)


def test_scores_edge_case_rows_without_truncation(spark):
    rows = [*generate_edge_case_texts(), (50, generate_text(1, 40_000) + " You idiot.")]
    scored_rows = (
        ToxicityModel().score(add_clashing_columns(create_df(spark, rows))).collect()
    )
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 < row.score < 1 for row in scored_rows)
    assert [
        (row.doc_id, row.clauses[0].text) for row in scored_rows if row.score >= 0.5
    ] == [(50, "you idiot")]


def test_learns_toxic_stems_and_ignores_co_occurring_words(spark):
    suffixes = ["a", "en", "ish", "o", "ette", "us"]
    toxic_texts = [
        f"{generate_text(i, 30)} zzgrub{suffixes[i % 6]}" + " companion" * (i < 4)
        for i in range(30)
    ]
    rows = list(
        enumerate([*toxic_texts, *(generate_text(i, 30) for i in range(30, 130)), None])
    )
    labels = [(doc_id, int(doc_id < 30)) for doc_id, _ in rows] + [
        (0, 1),
        (None, 1),
        (40, None),
        (999, 1),
    ]
    model = fit_toxicity(
        add_clashing_columns(create_df(spark, rows + rows[:2])),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    scored_df = model.score(
        create_df(
            spark,
            [
                (1, "such a zzgrubling"),
                (2, "a good companion"),
                (3, "not a zzgrubling"),
            ],
        )
    )
    assert [row.doc_id for row in scored_df.collect() if row.score >= 0.5] == [1]


def test_fit_without_labels_returns_default_model(spark):
    assert (
        fit_toxicity(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA))
        == ToxicityModel()
    )
    assert ToxicityModel().score(create_df(spark, [])).isEmpty()


def f1_score(rows: list, labels: dict[int, int]) -> float:
    confusion_matrix = Counter((labels[row.doc_id], row.predicted) for row in rows)
    return (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
    )


@pytest.mark.parametrize(
    ("lake", "on_prose", "on_all"),
    [("small_lake", 0.85, 0.75), ("medium_lake", 0.97, 0.93)],
)
def test_held_out_f1_meets_thresholds(spark, request, lake, on_prose, on_all):
    """A third of the low-quality documents labelled toxic contain no abusive words, which limits any model's recall."""
    data_dir = request.getfixturevalue(lake)
    rows = queries.toxicity_scores(spark, data_dir).collect()
    toxicity_labels = read_labels(data_dir, "toxic")
    quality_labels = read_labels(data_dir, "quality")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [
        row for row in rows if row.held_out and row.doc_id in toxicity_labels
    ]
    assert (
        f1_score(
            [row for row in held_out_rows if quality_labels[row.doc_id]],
            toxicity_labels,
        )
        >= on_prose
    )
    assert f1_score(held_out_rows, toxicity_labels) >= on_all
