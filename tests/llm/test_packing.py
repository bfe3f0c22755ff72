import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from geotrail.llm import queries
from geotrail.llm.bins import best_fit_decreasing, improve_packing
from geotrail.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from geotrail.llm.tokens import tokenize, get_tokenizer_path
from tests.llm.documents import (
    create_df,
    generate_edge_case_texts,
    read_texts,
    add_clashing_columns,
)
from tests.llm.test_tokens import encode_expected_ids


def compute_expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in rows:
        ids = encode_expected_ids(queries.PACKING_TOKENIZER, text, 0)
        stops = list(range(len(ids) // 4, 0, -capacity))[::-1]
        for piece_index, (start, stop) in enumerate(
            zip([0, *stops], stops, strict=False)
        ):
            pieces.append(
                (doc_id, piece_index, start, stop - start, ids[4 * start : 4 * stop])
            )
    return pieces


def validate_and_count_extra_sequences(rows: list, capacity: int) -> int:
    """Assert that no sequence has gaps or exceeds capacity. Return the sequence count above the lower bound."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths) + sum(sequence_lengths.values()) // -capacity


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 50), max_size=60))
def test_improve_packing_preserves_items_and_never_regresses(sizes):
    initial_bins = best_fit_decreasing(sizes, 50)
    bins = improve_packing(initial_bins, sizes, 50)
    loads_before, loads_after = (
        [sum(sizes[item] for item in items) for items in packing]
        for packing in (initial_bins, bins)
    )
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert max(loads_after, default=0) <= 50 and len(loads_after) <= len(loads_before)
    assert sum(load**2 for load in loads_after) >= sum(load**2 for load in loads_before)


def test_improve_packing_uses_fewer_bins_than_best_fit():
    sizes = [5, 4, 4, 3, 2, 2]
    assert (
        len(best_fit_decreasing(sizes, 10)) == 3
        and len(improve_packing(best_fit_decreasing(sizes, 10), sizes, 10)) == 2
    )
    sizes = random.Random(0).choices(range(300, 900), k=3000)
    initial_bins = best_fit_decreasing(sizes, 2048)
    lower_bound = sum(sizes) / 2048
    assert len(improve_packing(initial_bins, sizes, 2048)) - lower_bound < 0.8 * (
        len(initial_bins) - lower_bound
    )


def test_splits_packs_and_assembles_edge_case_rows(spark):
    tokenized_df = tokenize(
        add_clashing_columns(create_df(spark, generate_edge_case_texts())),
        get_tokenizer_path(queries.PACKING_TOKENIZER),
        0,
    )
    packed_df = pack_pieces(
        add_clashing_columns(split_into_pieces(tokenized_df, 256)), 256
    )
    rows = packed_df.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == Counter(
        compute_expected_pieces(generate_edge_case_texts(), 256)
    )
    assert validate_and_count_extra_sequences(rows, 256) <= 2
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_repacks_leftover_pieces_across_small_windows(spark):
    lengths = [*random.Random(1).choices(range(1, 100), k=2000), 0, None, 100]
    rows = pack_pieces(
        create_df(spark, [(length,) for length in lengths], "length bigint"),
        capacity=100,
        window=256,
    ).collect()
    assert (
        Counter(row.length for row in rows) == Counter(lengths)
        and validate_and_count_extra_sequences(rows, 100) <= 25
    )


@pytest.mark.parametrize("short", [45, 20])
def test_packs_efficiently_when_input_is_clustered_by_length(spark, short):
    # Each long piece leaves room for a short one. Packed alone, short pieces underfill (45) or fill (20) a sequence.
    pieces_df = spark.range(0, 2048, 1, 2).selectExpr(
        "id", f"if(id < 1024, 54, {short}) as length"
    )
    rows = pack_pieces(pieces_df, capacity=100, window=256).collect()
    assert Counter(row[:2] for row in rows) == Counter(map(tuple, pieces_df.collect()))
    assert (
        validate_and_count_extra_sequences(rows, 100) >= 0
        and len({row.sequence_id for row in rows}) <= 1.02 * 1024
    )


def test_repacks_all_underfilled_sequences(spark):
    pieces_df = spark.range(0, 2048, 1, 2).selectExpr("if(id < 1024, 55, 45) as length")
    assert (
        validate_and_count_extra_sequences(
            pack_pieces(pieces_df, capacity=100, window=64).collect(), 100
        )
        == 0
    )


def test_packing_terminates_when_no_sequence_can_be_filled(spark):
    rows = pack_pieces(
        create_df(spark, [(60,)] * 100, "length bigint"), capacity=100, window=8
    ).collect()
    assert len({row.sequence_id for row in rows}) == len(rows) == 100


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(
        split_into_pieces(
            tokenize(
                create_df(spark, []), get_tokenizer_path(queries.PACKING_TOKENIZER), 0
            )
        )
    ).isEmpty()
    with pytest.raises(PythonException, match="between 0 and 100"):
        pack_pieces(create_df(spark, [(101,)], "length bigint"), capacity=100)


def test_corpus_packing_is_near_optimal(spark, small_lake):
    rows = queries.packed_pieces(spark, small_lake).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in compute_expected_pieces(read_texts(small_lake), 2048)
    ]
    assert (
        Counter(row[:5] for row in rows) == Counter(expected)
        and validate_and_count_extra_sequences(rows, 2048) <= 1
    )
