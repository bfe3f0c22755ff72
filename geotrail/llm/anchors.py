"""Minimizers (Roberts et al., 2004): a key for each sliding window of a text, usually shared by adjacent windows.

A window's *anchor* (its minimizer) is the smallest hash among its substrings of a fixed, shorter length. Equal
windows have equal anchors, so a window whose anchor occurs only once in a corpus is guaranteed to be unique.
"""

from collections.abc import Callable

import numpy as np

from geotrail.llm.batches import find_run_offsets

# Process windows in blocks that fit in the CPU cache. An offset within a block fits in the low 32 bits of a hash.
_BLOCK_SIZE = 1 << 15
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
# Periodic text repeats the same anchor indefinitely. Its runs are merged up to about this many windows.
_JOINED_WINDOWS = 256
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def find_anchor_runs(
    symbols: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> dict[str, np.ndarray]:
    """Split the windows of the texts delimited by ``offsets`` into runs that share an anchor.

    Returns each run's ``text`` index, the ``start`` and ``stop`` of its windows within that text, its ``anchor``,
    and the number of anchor ``occurrences`` merged into it. A text's runs are independent of adjacent texts.
    """
    minimizer_starts, anchors = _find_minimizers(symbols, window, anchor_length)
    window_stops = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    splits = np.sort(np.concatenate([minimizer_starts, offsets, window_stops]))
    splits = splits[find_run_offsets(splits)[:-1]]
    text_ids = np.searchsorted(offsets, splits[:-1], "right") - 1
    in_bounds = splits[:-1] < window_stops[text_ids]
    text_ids = text_ids[in_bounds]
    starts = splits[:-1][in_bounds]
    stops = splits[1:][in_bounds]
    anchors = anchors[np.searchsorted(minimizer_starts, starts, "right") - 1]
    starts = starts - offsets[text_ids]
    stops = stops - offsets[text_ids]

    run_offsets = find_run_offsets(text_ids, anchors, starts // _JOINED_WINDOWS)
    return {
        "text": text_ids[run_offsets[:-1]],
        "start": starts[run_offsets[:-1]].astype(np.int32),
        "stop": stops[run_offsets[1:] - 1].astype(np.int32),
        "anchor": anchors[run_offsets[:-1]].view(np.int64),
        "occurrences": np.diff(run_offsets).astype(np.int32),
    }


def _find_minimizers(
    symbols: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the anchor position changes, and their anchors. Ties resolve to the leftmost."""
    block_results = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    positions = np.arange(_BLOCK_SIZE + window, dtype=np.uint64)
    for offset in range(0, len(symbols) - window + 1, _BLOCK_SIZE):
        hashes = (
            _sliding_reduce(
                symbols[offset : offset + _BLOCK_SIZE + window - 1].astype(np.uint64),
                anchor_length,
                _combine_hashes,
            )
            * _GOLDEN_RATIO
        )
        minima = _sliding_reduce(
            hashes & ~_LOW_32_BITS_MASK | positions[: len(hashes)],
            window - anchor_length + 1,
            np.minimum,
        )
        starts = find_run_offsets(minima)[:-1]
        anchor_positions = (minima[starts] & _LOW_32_BITS_MASK).astype(np.int64)
        block_results.append(
            (offset + starts, offset + anchor_positions, hashes[anchor_positions])
        )
    starts, anchor_positions, anchors = map(
        np.concatenate, zip(*block_results, strict=True)
    )
    change_indices = find_run_offsets(anchor_positions)[:-1]
    return starts[change_indices], anchors[change_indices]


def _sliding_reduce(
    values: np.ndarray,
    span: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``span`` values, doubling the covered width on each pass."""
    width = 1
    while width < span:
        step = min(width, span - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
