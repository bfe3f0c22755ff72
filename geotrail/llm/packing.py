"""Bin packing of tokenised documents into as few fixed-length training sequences as possible.

Packing uses only keys and lengths, which are hash-partitioned into bounded windows so that input order does not
matter. Pieces in underfilled sequences are repartitioned and repacked while that reduces the sequence count. Token
data is shuffled at most once, in the final join with the placements.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.llm.batches import sizes_to_offsets, find_run_offsets
from geotrail.llm.bins import Packing, best_fit_decreasing, improve_packing
from geotrail.llm.corpus import nest_input_columns, unnest_input_columns
from geotrail.llm.staging import stage_to_storage
from geotrail.llm.tokens import ID_BYTES, token_count

SEQUENCE_TOKENS = 2048

_MIN_WINDOW = 8


def split_into_pieces(
    tokenized: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Split ``doc_id, ids`` rows into ``doc_id, piece, start, length, ids`` rows.

    Only documents longer than ``capacity`` are split. The first piece holds the remainder, so all others are full.
    Duplicate rows count as separate documents, and rows without token ids are dropped. Other columns are ignored.
    """
    n_tokens = token_count("ids")
    first_length = (n_tokens - 1) % capacity + 1

    def build_piece(stop: Column, index: Column) -> Column:
        start = F.greatest(stop - capacity, F.lit(0))
        ids = F.substring(
            "ids",
            (start * ID_BYTES + 1).cast("int"),
            ((stop - start) * ID_BYTES).cast("int"),
        )
        return F.struct(
            index.alias("piece"),
            start.alias("start"),
            (stop - start).alias("length"),
            ids.alias("ids"),
        )

    pieces = F.transform(
        F.sequence(first_length, n_tokens, F.lit(capacity)), build_piece
    )
    return tokenized.where(n_tokens > 0).select("doc_id", F.inline(pieces))


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, window: int = 8192
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length``, packing ``window`` rows at a time.

    Pieces are contiguous from offset 0 and fit within ``capacity``. Each row, including duplicates, is placed once,
    and a null length counts as 0. A piece longer than ``capacity`` raises an error; see ``split_into_pieces``.
    """
    if window < _MIN_WINDOW:
        raise ValueError(f"a window must hold at least {_MIN_WINDOW} pieces")
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0))
    keyed_pieces = stage_to_storage(
        nest_input_columns(
            pieces, F.monotonically_increasing_id().alias("key"), length.alias("length")
        )
    )
    # A sequence's id is the key of its first piece. Initially, each piece is in its own sequence.
    is_first = F.col("key") == F.col("sequence_id")
    pending = keyed_pieces.select("key", "length", F.col("key").alias("sequence_id"))
    completed = []
    n_pending = n_sequences = pending.count()
    for iteration in count():
        n_windows = max(1, -(-n_pending // window))
        prev_n_sequences = n_sequences
        # Co-locate each sequence's pieces so a pass can build on the last one. The salt regroups sequences each pass.
        partition_key = F.xxhash64("sequence_id", F.lit(iteration))
        partitioned = (
            pending.repartition(n_windows, partition_key)
            if n_windows > 1
            else pending.repartition(1)
        )
        packed = stage_to_storage(
            _pack_pass(
                partitioned.sortWithinPartitions("sequence_id", "key"), capacity, window
            )
        )
        completed.append(packed.where("is_full"))
        pending = packed.where(~F.col("is_full"))
        n_pending, n_sequences, n_tokens = pending.agg(
            F.count("*"), F.count_if(is_first), F.sum("length")
        ).first()
        n_eliminated = prev_n_sequences - packed.where(is_first).count()
        if (
            n_windows == 1
            or not n_eliminated
            or n_sequences <= -(-(n_tokens or 0) // capacity)
        ):
            break
    placements = reduce(DataFrame.union, completed, pending).select(
        "key", "sequence_id", "offset"
    )
    return unnest_input_columns(
        keyed_pieces.join(placements, "key"),
        {name: F.col(name) for name in ("sequence_id", "offset")},
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into ``sequence_id, ids, doc_ids, lengths`` rows, keeping boundaries for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "length", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, part: F.concat(acc, part))
    metadata_cols = [
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    ]
    return sequences.select("sequence_id", ids.alias("ids"), *metadata_cols)


def _pack_pass(pieces: DataFrame, capacity: int, window: int) -> DataFrame:
    """Run one packing pass, giving each piece a sequence, an offset and that sequence's ``is_full`` flag."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _iter_windows(batches, window):
            keys = table["key"].to_numpy()
            lengths = table["length"].to_numpy()
            bins = _pack_window(table, capacity)
            order = np.fromiter(chain.from_iterable(bins), np.int64)
            counts = np.array([len(items) for items in bins])
            token_offsets = sizes_to_offsets(lengths[order])
            bin_offsets = sizes_to_offsets(counts)
            bin_totals = np.diff(token_offsets[bin_offsets])

            bin_indices = np.empty_like(order)
            piece_offsets = np.empty_like(order)
            bin_indices[order] = np.repeat(np.arange(len(bins)), counts)
            piece_offsets[order] = token_offsets[:-1] - np.repeat(
                token_offsets[bin_offsets[:-1]], counts
            )
            sequence_ids = keys[order[bin_offsets[:-1]]]
            is_full = bin_totals == capacity
            placements = {
                "sequence_id": sequence_ids[bin_indices],
                "offset": piece_offsets,
                "is_full": is_full[bin_indices],
            }
            yield from pa.table(
                {"key": keys, "length": lengths} | placements
            ).to_batches()

    output_schema = (
        "key bigint, length bigint, sequence_id bigint, offset bigint, is_full boolean"
    )
    return pieces.select("key", "length", "sequence_id").mapInArrow(
        pack_partition, output_schema
    )


def _pack_window(table: pa.Table, capacity: int) -> Packing:
    """Pack one window, starting from best-fit decreasing or the previous packing, whichever uses fewer bins."""
    sizes = table["length"].to_pylist()
    if not 0 <= min(sizes) <= max(sizes) <= capacity:
        raise ValueError(f"the lengths of pieces must lie between 0 and {capacity}")
    offsets = find_run_offsets(table["sequence_id"].to_numpy()).tolist()
    previous_bins = [
        list(range(*bounds)) for bounds in zip(offsets, offsets[1:], strict=False)
    ]
    return improve_packing(
        min(best_fit_decreasing(sizes, capacity), previous_bins, key=len),
        sizes,
        capacity,
    )


def _iter_windows(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.Table]:
    """Yield up to ``max_rows`` rows at a time without splitting sequences. Each was built in one window, so it fits."""
    buffer = None
    for batch in batches:
        buffer = (
            pa.table(batch)
            if buffer is None
            else pa.concat_tables([buffer, pa.table(batch)])
        )
        while len(buffer) > max_rows:
            stop = int(
                find_run_offsets(buffer["sequence_id"][: max_rows + 1].to_numpy())[-2]
            )
            yield buffer[:stop]
            buffer = buffer[stop:]
    if buffer:
        yield buffer
