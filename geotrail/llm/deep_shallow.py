"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffix buckets of a single task.

Multikey quicksort is fastest when suffixes differ early and slow on long common prefixes, so it stops at a shallow
depth. Groups that are still tied are sorted with blind tries, which inspect only the bits where suffixes branch.
Each step is vectorized across all buckets, ranges and tries.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from geotrail.llm.batches import sizes_to_offsets, expand_ranges

# Quicksort compares eight bytes at a time, up to a depth of _SHALLOW_BYTES.
_KEY_BYTES = 8
_SHALLOW_BYTES = 24
_COMPARISON_BATCH_SIZE = 8192


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, offsets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, within each bucket delimited by ``offsets``.

    Returns the suffix array, as indices into ``starts``, and a mask marking each entry that differs from the
    previous one in its bucket. Every suffix must be at least ``depth`` bytes long.
    """
    shallow_depth = min(_SHALLOW_BYTES, (depth - 1) // _KEY_BYTES * _KEY_BYTES)
    order = np.arange(len(starts))
    differs_from_previous = np.ones(len(starts), bool)
    group_starts, group_sizes = _multikey_quicksort(
        text, starts, order, offsets, shallow_depth
    )
    positions = expand_ranges(group_starts, group_sizes)
    tries = _BlindTries(
        text,
        starts[order[positions]] + shallow_depth,
        group_sizes,
        depth - shallow_depth,
    )
    ranks = tries.leaf_ranks()
    rank_order = np.argsort(ranks, kind="stable")
    order[positions] = order[positions][rank_order]
    differs_from_previous[positions] = np.diff(ranks[rank_order], prepend=-1) != 0
    return order, differs_from_previous


def _multikey_quicksort(
    text: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    offsets: np.ndarray,
    max_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``order`` in place by the first ``max_depth`` bytes. Return the start and size of each tied group."""
    keys_by_offset = (
        sliding_window_view(np.pad(text, (0, _KEY_BYTES)), _KEY_BYTES)
        .view(">u8")[:, 0]
        .astype(np.uint64)
    )
    range_starts = offsets[:-1]
    sizes = np.diff(offsets)
    depths = np.zeros(len(offsets) - 1, np.int64)
    rng, tied_groups = np.random.default_rng(0), []
    while True:
        is_tied = (sizes > 1) & (depths == max_depth)
        is_active = (sizes > 1) & (depths < max_depth)
        tied_groups.append((range_starts[is_tied], sizes[is_tied]))
        range_starts = range_starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        if not len(range_starts):
            return tuple(map(np.concatenate, zip(*tied_groups, strict=True)))
        positions = expand_ranges(range_starts, sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        suffix_ids = order[positions]
        keys = keys_by_offset[starts[suffix_ids] + depths[range_ids]]
        pivots = keys[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)][range_ids]
        # Three-way partition each range around its pivot. Only the equal partition advances to the next key.
        partition_ids = 3 * range_ids + (keys >= pivots) + (keys > pivots)
        order[positions] = suffix_ids[np.argsort(partition_ids, kind="stable")]
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        range_starts = (
            range_starts[:, None] + np.cumsum(partition_sizes, axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, _KEY_BYTES, 0]).ravel()


class _BlindTries:
    """One binary blind trie per group of strings. A node stores only the index of the bit at which it branches.

    ``_links`` holds the root of each trie, followed by two children per node. A link of ``~s`` points to the leaf
    of string ``s``; a link of ``s`` points to the internal node created when string ``s`` was inserted.
    """

    def __init__(
        self, text: np.ndarray, starts: np.ndarray, group_sizes: np.ndarray, length: int
    ):
        self._text = text
        self._starts = starts
        self._length = length
        self._tries = len(group_sizes)
        self._trie_of = np.repeat(np.arange(self._tries), group_sizes)
        self._branch_bit = np.zeros(len(starts), np.int64)
        self._leaf_of = np.arange(len(starts))
        initial_leaves = sizes_to_offsets(group_sizes)[:-1]
        self._links = np.concatenate(
            [~initial_leaves, np.zeros(2 * len(starts), np.int64)]
        )
        pending = np.random.default_rng(0).permutation(
            np.delete(self._leaf_of, initial_leaves)
        )
        while len(pending):
            pending = self._insert(pending)

    def leaf_ranks(self) -> np.ndarray:
        """Return the rank of each string's leaf in a left-to-right traversal of all tries."""
        frontier = self._links[: self._tries]
        while (is_node := frontier >= 0).any():
            widths = 1 + is_node
            nodes = frontier[is_node]
            left = sizes_to_offsets(widths)[:-1][is_node]
            frontier = np.repeat(frontier, widths)
            frontier[left], frontier[left + 1] = (
                self._links[self._child(nodes, 0)],
                self._links[self._child(nodes, 1)],
            )
        ranks = np.zeros(len(self._starts), np.int64)
        ranks[~frontier] = np.arange(len(frontier))
        return ranks[self._leaf_of]

    def _insert(self, string_ids: np.ndarray) -> np.ndarray:
        """Map duplicates to their existing leaves and insert one new string per link. Return the strings to retry."""
        leaves = ~self._links[
            self._descend(string_ids, np.full(len(string_ids), 8 * self._length))
        ]
        bits = self._first_difference(string_ids, leaves)
        is_duplicate = bits < 0
        self._leaf_of[string_ids[is_duplicate]] = leaves[is_duplicate]
        string_ids = string_ids[~is_duplicate]
        bits = bits[~is_duplicate]

        slots, selected = np.unique(self._descend(string_ids, bits), return_index=True)
        new_nodes = string_ids[selected]
        side = self._bit(string_ids[selected], bits[selected])
        self._branch_bit[new_nodes] = bits[selected]
        self._links[self._child(new_nodes, side)] = ~new_nodes
        self._links[self._child(new_nodes, 1 - side)] = self._links[slots]
        self._links[slots] = new_nodes
        return np.delete(string_ids, selected)

    def _descend(self, string_ids: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return the link slot where each string reaches a leaf, or a node that branches at or after its stop bit."""
        slots = self._trie_of[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self._links[slots[active]]
            should_descend = (nodes >= 0) & (
                self._branch_bit[nodes] < stop_bits[active]
            )
            active = active[should_descend]
            nodes = nodes[should_descend]
            slots[active] = self._child(
                nodes, self._bit(string_ids[active], self._branch_bit[nodes])
            )
        return slots

    def _first_difference(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return the index of the first differing bit for each pair of strings, or -1 if they are equal."""
        windows = sliding_window_view(self._text, self._length)
        bits = np.empty(len(left_ids), np.int64)
        for offset in range(0, len(left_ids), _COMPARISON_BATCH_SIZE):
            left, right = (
                self._starts[ids[offset : offset + _COMPARISON_BATCH_SIZE]]
                for ids in (left_ids, right_ids)
            )
            byte_index = np.argmax(windows[left] != windows[right], axis=1)
            diff = self._text[left + byte_index] ^ self._text[right + byte_index]
            bits[offset : offset + len(left)] = np.where(
                diff, 8 * byte_index + 8 - np.frexp(diff.astype(float))[1], -1
            )
        return bits

    def _bit(self, string_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._text[self._starts[string_ids] + (bits >> 3)] >> 7 - (bits & 7) & 1

    def _child(self, nodes: np.ndarray, side: np.ndarray | int) -> np.ndarray:
        return self._tries + 2 * nodes + side
