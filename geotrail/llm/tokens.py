"""Encode texts as token ids with the ``tokenizers`` library.

In Spark, each row's ids are packed into a single binary value of little-endian unsigned 32-bit integers.
"""

import os
import re
import string
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geotrail.llm.batches import numpy_to_binary, rebatch_by_bytes, binary_to_numpy
from geotrail.llm.corpus import text_or_empty

ID_TYPE = "<u4"
ID_BYTES = 4

_BATCH_BYTES = 4 << 20
_MAX_CACHE_BYTES = 40 << 20
# Latin, Greek and Cyrillic letters, which normalization never combines with each other.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
# Per-word encoding is enabled only if it produces the same ids as full-text encoding for this text.
_PROBE_TEXT = "It's of the  3.14 Éclairs,\n\nend.\n New York (e.g. we'll pay 1 000$)!  \n\tΟΔΟΣ 東京 a\xa0 b é, x ."


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_count(ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.octet_length(ids) / ID_BYTES).cast("bigint")


def tokenize(docs: DataFrame, tokenizer_file: str, eos_id: int) -> DataFrame:
    """Return ``doc_id, ids`` for each row, encoding the full text without adding special tokens and appending ``eos_id``.

    A null or empty text yields only ``eos_id``. Null and duplicate document ids pass through; other columns are ignored.
    The tokenizer file is read only on the driver.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["definition"])
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            ids, offsets = state["encoder"].encode(*binary_to_numpy(batch["text"]))
            ids_with_eos = numpy_to_binary(
                np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(encode_batches, "doc_id bigint, ids binary")


class WordEncoder:
    """Tokenizer wrapper that caches the ids of each distinct word and matches the output of full-text encoding.

    BPE merges never cross pre-tokenizer boundaries, so texts can be split wherever common pre-tokenizers split them.
    A word consisting of a leading space and letters goes directly to the tokenizer's model, after a character mapping
    that reproduces normalization and pre-tokenization. Falls back to full-text encoding if a probe text shows a mismatch.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._cut_before, self._cut_between = _build_split_tables(
            [token.encode() for token in special_tokens]
        )
        self._spelling = (
            {}
            if any(token.strip().isalpha() for token in special_tokens)
            else _spelling(self._tokenizer)
        )
        letters = "".join(map(chr, self._spelling)).strip()
        self._is_plain = re.compile(f" [{letters}]+" if letters else "(?!)").fullmatch
        self._known_words = self._known_ids = pa.array([], pa.binary())

        probe_text = "  ".join([_PROBE_TEXT, *special_tokens, "end"])
        if self.encode(*binary_to_numpy(pa.array([probe_text])))[
            0
        ].tolist() != self._whole(probe_text):
            self._cut_before[:] = self._cut_between[:] = False
            self._is_plain = re.compile("(?!)").fullmatch
            self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated UTF-8 texts and return a flat array of token ids with each text's offsets into it."""
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[: len(byte_pairs)] = self._cut_before[byte_pairs]
        is_split[1 : len(byte_pairs) + 1] |= self._cut_between[byte_pairs]
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        words = numpy_to_binary(data, split_offsets).dictionary_encode()
        ids, word_offsets = binary_to_numpy(
            self._look_up(words.dictionary).take(words.indices), ID_TYPE
        )
        return ids, word_offsets[np.searchsorted(split_offsets, offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, adding misses to a cache of bounded byte size."""
        if self._known_words.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half: the words seen first tend to be the most frequent.
            half = len(self._known_words) // 2
            self._known_words, self._known_ids = (
                self._known_words[:half],
                self._known_ids[:half],
            )
        matches = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(uncached_words)
        )

        ids, offsets = array("I"), array("q", [0])
        for word in uncached_words.to_numpy(zero_copy_only=False):
            ids.extend(self._word(word.decode(errors="replace")))
            offsets.append(len(ids))
        self._known_words = pa.concat_arrays([self._known_words, uncached_words])
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                numpy_to_binary(np.array(ids, ID_TYPE), np.array(offsets)),
            ]
        )
        return self._known_ids.take(cache_indices)

    def _word(self, word: str) -> list[int]:
        if self._is_plain(word):
            return [
                token.id
                for token in self._model.tokenize(word.translate(self._spelling))
            ]
        return self._whole(word)

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _build_split_tables(special_tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Build byte-pair lookup tables for splitting before a word's leading whitespace and between a letter and punctuation."""
    # All UTF-8 leading bytes, except those that can start whitespace or a special token.
    word_start_bytes = {*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)} - {
        token[0] for token in special_tokens
    }
    split_before, split_between = np.zeros((2, 256, 256), bool)
    split_before[np.ix_(list(b" \n"), list(word_start_bytes))] = True
    split_between[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    for token in special_tokens:
        split_between[list(token[:-1]), list(token[1:])] = False
    return split_before.ravel(), split_between.ravel()


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the leading space, and each letter that does not split a word, to its normalized, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    if not tokenizer.pre_tokenizer or len(probe_pieces := pre_tokenize(" aa")) != 1:
        return {}
    space_prefix = probe_pieces[0].removesuffix("aa")
    pieces_by_letter = {letter: pre_tokenize(f" a{letter}a") for letter in _LETTERS}
    letter_mapping = {
        letter: pieces[0][len(space_prefix) + 1 : -1]
        for letter, pieces in pieces_by_letter.items()
        if len(pieces) == 1
    }
    return str.maketrans({" ": space_prefix} | letter_mapping)
