import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from geotrail.llm import queries, stream_vbyte
from geotrail.llm.batches import sizes_to_offsets
from geotrail.llm.token_files import read_tokens, write_tokens
from geotrail.llm.tokens import WordEncoder, tokenize, get_tokenizer_path
from tests.llm.documents import (
    count_rows,
    create_df,
    generate_edge_case_texts,
    read_texts,
    add_clashing_columns,
)

TOKENIZERS = [queries.PACKING_TOKENIZER, queries.FILE_TOKENIZER]
FRAGMENTS = [
    *"aZ9 \n\t.,'<|~éΣİ東😀\xa0\x85\u0301\u0338\u2028\u3000\x1c",
    " ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name: str) -> WordEncoder:
    return WordEncoder(library(name).to_str())


def encode_expected_ids(name: str, text: str | None, eos_id: int) -> bytes:
    return np.array(
        [*library(name).encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
    ).tobytes()


def encode_by_word(word_encoder: WordEncoder, texts: list[str]) -> list[list[int]]:
    utf8_texts = [text.encode() for text in texts]
    ids, offsets = word_encoder.encode(
        np.frombuffer(b"".join(utf8_texts), np.uint8),
        sizes_to_offsets(list(map(len, utf8_texts))),
    )
    return [
        ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_encoding_matches_full_text_encoding(name, texts):
    assert encode_by_word(encoder(name), texts) == [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_str(library(TOKENIZERS[0]).to_str())
    text = "Yes, it is.\nNo"
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    assert encode_by_word(WordEncoder(tokenizer.to_str()), [text]) == [
        tokenizer.encode(text).ids
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1])
        ),
        min_size=1,
    )
)
def test_stream_vbyte_round_trip(rows):
    values = np.array([value for row in rows for value in row], "<u4")
    counts = np.array(list(map(len, rows)))
    control, data = stream_vbyte.encode(values, sizes_to_offsets(counts))
    assert stream_vbyte.decode(control, data, counts)[0].tolist() == values.tolist()
    assert (
        stream_vbyte.decode(control[-1:], data[-1:], counts[-1:])[0].tolist()
        == rows[-1]
    )


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 11]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11100100, 0])] and data.to_pylist() == [
        bytes([*range(1, 12), 0, 0, 0])
    ]


def test_edge_case_rows_round_trip_through_sorted_shards(spark, tmp_path):
    name = TOKENIZERS[1]
    path = str(tmp_path / "dataset")
    tokenized_df = tokenize(
        add_clashing_columns(create_df(spark, generate_edge_case_texts())),
        get_tokenizer_path(name),
        2,
    )
    write_tokens(tokenized_df, path)
    rows = sorted(read_tokens(spark, path).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, encode_expected_ids(name, text, 2))
        for doc_id, text in generate_edge_case_texts()
    ]
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == Counter(expected)
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )

    shards = sorted(
        Path(path, "tokens").glob("shard=*/*.parquet"),
        key=lambda file: int(file.parent.name[6:]),
    )
    written_doc_ids = [
        doc_id
        for file in shards
        for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert (
        written_doc_ids
        == [row.doc_id for row in rows]
        == sorted(written_doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    )

    token_counts = Counter(
        np.frombuffer(b"".join(ids for _, ids in expected), "<u4").tolist()
    )
    ranked_token_ids = (
        pq.read_table(f"{path}/ranks").sort_by("rank")["token_id"].to_pylist()
    )
    assert len(shards) > 1 and ranked_token_ids == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    with pytest.raises(AnalysisException):
        write_tokens(tokenized_df.limit(0), path)


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_tokens(
        tokenize(create_df(spark, []), get_tokenizer_path(TOKENIZERS[1]), 2),
        str(tmp_path / "dataset"),
    )
    assert read_tokens(spark, str(tmp_path / "dataset")).isEmpty()


def test_corpus_round_trips_through_token_files(spark, small_lake):
    expected, start = [], 0
    for doc_id, text in sorted(read_texts(small_lake)):
        ids = encode_expected_ids(queries.FILE_TOKENIZER, text, 2)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert count_rows(queries.token_file_index(spark, small_lake), "*") == Counter(
        expected
    )
