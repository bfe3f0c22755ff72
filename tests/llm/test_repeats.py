import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from geotrail.llm import queries
from geotrail.llm.anchors import find_anchor_runs
from geotrail.llm.batches import sizes_to_offsets
from geotrail.llm.deep_shallow import sort_suffixes
from geotrail.llm.staging import MAX_BROADCAST_BYTES
from geotrail.llm.suffix_array import MAX_BUCKET_SUFFIXES, remove_repeated_bytes
from geotrail.llm.suffix_tree import (
    MAX_INLINE_PREFIXES,
    MAX_SUBTREE_SUFFIXES,
    build_subtrees,
    partition_by_prefix,
    remove_repeated_words,
)
from tests.llm.documents import (
    count_rows,
    create_df,
    deduplicate_and_sort,
    generate_edge_case_texts,
    generate_text,
    read_texts,
    add_clashing_columns,
)


def brute_force_span_dedup(
    rows: list[tuple], window: int, of_words: bool
) -> list[tuple]:
    """Deduplicate spans of words or bytes using a set of all previously seen windows.

    Return (doc_id, unit count, removed unit count, removed span count, retained bytes) for each row.
    """
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        units = tuple(text.encode().split()) if of_words else text.encode()
        removal_mask, doc_windows = bytearray(len(units)), set() if of_words else seen
        for start in range(len(units) - window + 1):
            if units[start : start + window] in seen:
                removal_mask[start : start + window] = b"\1" * window
            doc_windows.add(units[start : start + window])
        if of_words:
            seen |= doc_windows
        retained_units = [
            unit
            for unit, is_removed in zip(units, removal_mask, strict=True)
            if not is_removed
        ]
        n_spans = sum(is_removed for is_removed, _ in groupby(removal_mask))
        results[doc_id, text] = (
            doc_id,
            len(units),
            sum(removal_mask),
            n_spans,
            b" ".join(retained_units) if of_words else bytes(retained_units),
        )
    return [results[doc_id, text or ""] for doc_id, text in rows]


def remove(docs_df, window: int, of_words: bool) -> Counter:
    if of_words:
        rows = remove_repeated_words(docs_df, window).collect()
        return Counter(
            (
                row.doc_id,
                row.n_words,
                row.n_removed,
                len(row.removed),
                row.text.encode(),
            )
            for row in rows
        )
    rows = remove_repeated_bytes(docs_df, window).collect()
    assert all(row.text == row.kept_bytes.decode(errors="replace") for row in rows)
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            len(row.removed),
            bytes(row.kept_bytes),
        )
        for row in rows
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([b"\0", b"\xff", b"ab" * 9, b"a" * 30, b"\x80"]), max_size=30
    ),
    st.integers(1, 70),
)
def test_deep_shallow_sort_matches_builtin_sort(parts, depth):
    text = b"".join(parts) + b"a" * depth
    n_suffixes = len(text) - depth + 1
    bounds = sorted({0, n_suffixes // 3, n_suffixes})
    order, differs_from_previous = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(n_suffixes), np.array(bounds), depth
    )
    for start, stop in zip(bounds, bounds[1:], strict=False):
        prefixes = [text[offset : offset + depth] for offset in order[start:stop]]
        assert sorted(order[start:stop]) == list(
            range(start, stop)
        ) and prefixes == sorted(prefixes)
        assert differs_from_previous[start:stop].tolist() == [
            previous != current
            for previous, current in zip([None, *prefixes], prefixes, strict=False)
        ]


def test_identical_windows_share_anchors_regardless_of_context():
    texts = [
        generate_text(1, 8000).encode(),
        b"",
        b"ab" * 900,
        b"short",
        generate_text(1, 8000).encode()[777:],
        b"ba" * 60,
    ]
    runs = find_anchor_runs(
        np.frombuffer(b"".join(texts), np.uint8),
        sizes_to_offsets(list(map(len, texts))),
        100,
        34,
    )
    anchor_by_window, covered_positions = {}, []
    for text_index, start, stop, anchor, _ in zip(*runs.values(), strict=True):
        covered_positions += [(text_index, offset) for offset in range(start, stop)]
        assert all(
            anchor_by_window.setdefault(
                texts[text_index][offset : offset + 100], anchor
            )
            == anchor
            for offset in range(start, stop)
        )
    assert covered_positions == [
        (text_index, offset)
        for text_index, text in enumerate(texts)
        for offset in range(len(text) - 99)
    ]
    assert len(runs["anchor"]) < len(covered_positions) / 25


def test_subtree_branches_only_where_suffixes_differ():
    suffixes = np.array(
        [[1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 3, 5], [1, 2, 6, 6], [7, 7, 7, 7]]
    )
    trees = build_subtrees(suffixes, np.array([0, 4, 5]))
    assert [array.tolist() for array in trees] == [
        [-1, 0, 1],
        [2, 3, 4],
        [2, 2, 1, 0, -1],
    ]


def test_extends_prefixes_until_partitions_fit_size_limit(spark, configure):
    configure(MAX_SUBTREE_SUFFIXES.key, 10)
    suffixes = (
        [f"the w{i % 20} x{i}" for i in range(100)]
        + ["a b c", "a d e"]
        + ["of of of"] * 50
    )
    suffixes_df = create_df(
        spark, list(enumerate(suffixes)), "doc bigint, suffix string"
    )
    suffixes_df = suffixes_df.selectExpr(
        "doc", "suffix AS text", "0L AS digest", "array(0) AS starts"
    )
    partitioned_rows = partition_by_prefix(suffixes_df, 3).collect()
    assert (
        sorted(Counter(row.prefix for row in partitioned_rows).values())
        == [1, 2] + [5] * 20
    )
    assert [row.doc for row in partitioned_rows if row.suffix == ["of"] * 3] == [102]


@pytest.mark.parametrize(("window", "of_words"), [(100, False), (13, True)])
def test_edge_case_rows_match_brute_force(spark, window, of_words):
    docs_df = add_clashing_columns(create_df(spark, generate_edge_case_texts()))
    assert remove(docs_df, window, of_words) == Counter(
        brute_force_span_dedup(generate_edge_case_texts(), window, of_words)
    )


@pytest.mark.parametrize(("window", "of_words"), [(27, False), (3, True)])
def test_skewed_buckets_and_prefixes_match_brute_force(
    spark, configure, low_limits, window, of_words
):
    for limit, value in (
        (MAX_BUCKET_SUFFIXES, 60),
        (MAX_SUBTREE_SUFFIXES, 12),
        (MAX_INLINE_PREFIXES, 1),
        (MAX_BROADCAST_BYTES, 1),
    ):
        configure(limit.key, value)
    rng = random.Random(0)
    phrases = ["a", "b", "the same few words", "é", "and a common line of text here"]
    rows = [
        (doc_id, " ".join(rng.choices([*phrases, f"w{doc_id}"], k=12)))
        for doc_id in range(150)
    ]
    assert remove(create_df(spark, rows), window, of_words) == Counter(
        brute_force_span_dedup(rows, window, of_words)
    )


@pytest.mark.parametrize("of_words", [False, True])
def test_empty_and_duplicate_free_inputs_are_unchanged(spark, of_words):
    assert not remove(create_df(spark, []), 13, of_words)
    rows = [(1, "too short"), (2, None)]
    assert remove(create_df(spark, rows), 13, of_words) == Counter(
        brute_force_span_dedup(rows, 13, of_words)
    )


def test_corpus_span_dedup_matches_brute_force(spark, small_lake):
    rows = read_texts(small_lake)
    expected_by_bytes = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest())
        for row in brute_force_span_dedup(rows, 100, False)
    ]
    expected_by_words = [
        (*row[:3], hashlib.sha256(row[4]).hexdigest())
        for row in brute_force_span_dedup(rows, 13, True)
    ]
    assert count_rows(queries.repeated_byte_removal(spark, small_lake), "*") == Counter(
        expected_by_bytes
    )
    assert count_rows(queries.repeated_word_removal(spark, small_lake), "*") == Counter(
        expected_by_words
    )
