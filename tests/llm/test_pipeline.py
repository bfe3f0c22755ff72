from collections import Counter

import corpus_pipeline
from geotrail.llm.corpus import DOCUMENTS
from geotrail.llm.staging import stage_to_storage
from tests.llm.documents import (
    create_df,
    generate_edge_case_texts,
    generate_text,
    add_clashing_columns,
)
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_packing import (
    compute_expected_pieces,
    validate_and_count_extra_sequences,
)
from tests.llm.test_quality import compute_expected_metrics
from tests.llm.test_simhash import compute_expected_groups


def check_stages(spark, docs_df) -> list[list]:
    """Check each stage against a reference computed from its input. Return the raw rows and each stage's output."""
    results = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = stage_to_storage(stage(spark, add_clashing_columns(docs_df), ""))
        results.append(docs_df.collect())
    raw, filtered, cleaned, deduplicated, mixed, packed = results
    for row in (*filtered, *cleaned, *deduplicated, *mixed):
        assert list(row.asDict()) == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ] and row.n_chars == len(row.text)

    assert {row.doc_id for row in filtered} <= {
        row.doc_id for row in raw if not compute_expected_metrics(*row[:2])[-1]
    }
    expected = brute_force_line_dedup(
        [(row.doc_id, row.text, row.source) for row in filtered], 0.001, 5
    )
    assert Counter(row[:2] for row in cleaned) == Counter(
        row[:2] for row in expected.elements()
    )
    canonical_ids = {
        canonical_id
        for _, _, canonical_id in compute_expected_groups([row[:2] for row in cleaned])
    }
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        canonical_ids
    ) and set(deduplicated) <= set(cleaned)
    assert (
        set(mixed) <= set(deduplicated) and max(Counter(mixed).values(), default=0) <= 2
    )
    expected_pieces = compute_expected_pieces([row[:2] for row in mixed], 2048)
    assert Counter((*row[:4], bytes(row.ids)) for row in packed) == Counter(
        expected_pieces
    )
    return results


def test_every_stage_transforms_corpus(spark, small_lake):
    raw, filtered, cleaned, deduplicated, mixed, packed = check_stages(
        spark, DOCUMENTS.read(spark, small_lake)
    )
    assert len(raw) > len(filtered) == len(cleaned) > len(deduplicated) > 0.7 * len(raw)
    assert sum(row.n_chars for row in cleaned) < sum(row.n_chars for row in filtered)
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (deduplicated, mixed)
    )
    assert (
        1.48 < words_after / words_before < 1.52
        and validate_and_count_extra_sequences(packed, 2048) <= 2
    )
    end_to_end_rows = corpus_pipeline.run(spark, small_lake).collect()
    assert Counter(row[:4] for row in end_to_end_rows) == Counter(
        row[:4] for row in packed
    )


def test_removes_rare_boilerplate_and_keeps_one_duplicate_intact(spark):
    bodies = [generate_text(seed, 40) for seed in range(600)] + [
        generate_text(600, 40)
    ] * 200
    rows = [
        (doc_id, body + "\nA notice." * (doc_id < 5), "en", "a", None)
        for doc_id, body in enumerate(bodies)
    ]
    cleaned_df = corpus_pipeline.drop_boilerplate_lines(
        spark, create_df(spark, rows, DOCUMENTS.schema), ""
    )
    deduplicated = corpus_pipeline.drop_near_duplicates(
        spark, stage_to_storage(cleaned_df), ""
    ).collect()
    assert sorted(row[:2] for row in deduplicated) == list(enumerate(bodies[:601]))


def edge_case_documents(spark):
    rows = [
        (*row, None, [None, "a", "b"][i % 3], None)
        for i, row in enumerate(generate_edge_case_texts())
    ]
    return create_df(spark, rows, DOCUMENTS.schema)


def test_pipeline_handles_edge_case_rows(spark):
    assert check_stages(spark, edge_case_documents(spark))[-1]


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark):
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(
            spark, add_clashing_columns(edge_case_documents(spark)), ""
        ).collect()


def test_pipeline_handles_empty_input(spark):
    assert not any(check_stages(spark, create_df(spark, [], DOCUMENTS.schema)))
