import random
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from geotrail.llm import queries
from geotrail.llm.corpus import text_or_empty
from geotrail.llm.expressions import word_count
from geotrail.llm.mixing import assign_round_robin_weights, mix_sources, explode_copies
from geotrail.llm.staging import MAX_BROADCAST_BYTES
from tests.llm.documents import (
    count_rows,
    create_df,
    generate_edge_case_texts,
    read_texts,
    add_clashing_columns,
)


def compute_expected_targets(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: Fraction
) -> dict:
    targets, remaining_budget = dict.fromkeys(sizes, 0), budget * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source)}
    while uncapped:
        targets |= {
            source: remaining_budget
            * weights[source]
            / sum(weights[name] for name in uncapped)
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        }
        if not capped:
            break
        targets, remaining_budget, uncapped = (
            targets | capped,
            remaining_budget - sum(capped.values()),
            uncapped - set(capped),
        )
    return targets


def assert_mix_matches_targets(
    rows: list, weights: dict | None, budget: Fraction, max_epochs: Fraction
) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    weights = weights or {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    sizes = {
        source: sum(row["size"] for row in docs)
        for source, docs in rows_by_source.items()
    }
    for source, target in compute_expected_targets(
        sizes, weights, budget, max_epochs
    ).items():
        docs, sizes_by_id = rows_by_source[source], defaultdict(int)
        for row in docs:
            sizes_by_id[row.doc_id] += row["size"]
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(float(target)),
            )
            assert abs(row.copies - target / (sizes[source] or 1)) < 1
        assert (
            abs(sum(row["size"] * row.copies for row in docs) - target)
            <= max(sizes_by_id.values()) / 2
        )


def test_documents_dataset_mix_matches_targets(spark, small_lake):
    rows = queries.source_mix(spark, small_lake).collect()
    sizes = {
        doc_id: len(text.encode().split()) for doc_id, text in read_texts(small_lake)
    }
    assert {row.doc_id: row["size"] for row in rows} == sizes
    assert all(row.taken == row["size"] * row.copies <= 2 * row["size"] for row in rows)
    assert_mix_matches_targets(rows, None, Fraction(3, 2), Fraction(2))


@pytest.mark.parametrize(
    ("budget", "max_epochs"),
    [(Fraction(1, 4), Fraction(1)), (Fraction(9), Fraction(5, 2))],
)
def test_skewed_source_mix_is_independent_of_partitioning(
    spark, configure, low_limits, budget, max_epochs
):
    configure(MAX_BROADCAST_BYTES.key, 1)
    rng = random.Random(0)
    weights = {"hot": 1, "small": 50, None: 2, "": 3, "zero": 0}
    sources = rng.choices([*weights, "unlisted"], [30, 1, 5, 5, 2, 2], k=40_000)
    rows = [
        (doc_id, source, rng.randint(0, 99)) for doc_id, source in enumerate(sources)
    ]
    docs_df = create_df(spark, rows, "doc_id bigint, source string, words bigint")
    weights_df = create_df(spark, list(weights.items()), "source string, weight bigint")
    baseline_rows, repartitioned_rows = (
        mix_sources(
            df, weights_df, F.col("words"), float(budget), float(max_epochs)
        ).collect()
        for df in (docs_df, docs_df.repartition(5, "words"))
    )
    assert sorted(baseline_rows) == sorted(repartitioned_rows)
    assert_mix_matches_targets(baseline_rows, weights, budget, max_epochs)


def test_mixes_and_upsamples_edge_case_rows(spark):
    sources = [None, "b", "😀", "\uffff", "B", ""]
    rows = [
        (*row, sources[index // 4 % 6])
        for index, row in enumerate(generate_edge_case_texts())
    ] + [(99, None, "wordless")]
    docs_df = add_clashing_columns(
        create_df(spark, rows, "doc_id bigint, text string, source string")
    )
    mixed_df = mix_sources(
        docs_df,
        assign_round_robin_weights(docs_df, (3, 1, 2)),
        word_count(text_or_empty()),
        1.5,
        2,
    )
    mixed_rows = mixed_df.collect()
    assert len(mixed_rows) == len(rows) and {row.draw for row in mixed_rows} == {"mine"}
    assert_mix_matches_targets(mixed_rows, None, Fraction(3, 2), Fraction(2))
    assert count_rows(explode_copies(mixed_df), "doc_id").total() == sum(
        row.copies for row in mixed_rows
    )


def test_empty_input_returns_empty_mix(spark):
    docs_df = create_df(spark, [], "doc_id bigint, text string, source string")
    assert mix_sources(
        docs_df,
        assign_round_robin_weights(docs_df, (3, 1, 2)),
        word_count(text_or_empty()),
    ).isEmpty()
