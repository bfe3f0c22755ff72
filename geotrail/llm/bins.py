"""Bin packing within a single task: best-fit decreasing, refined by local search.

A packing is a list of bins, and a bin is a list of item indices. Sizes are integers from 1 to the capacity.
"""

import heapq
from collections.abc import Sequence
from itertools import combinations

Packing = list[list[int]]

# Stop the local search after this many consecutive passes that do not reduce the bin count.
_PATIENCE = 4


class _SizeIndex:
    """An index of entries keyed by small integer sizes, with a bitset of the keys for fast nearest-size lookup."""

    def __init__(self) -> None:
        self._entries: dict[int, dict[int, tuple[int, ...]]] = {}
        self._in_use = 0

    def add(self, size: int, bin_id: int, items: tuple[int, ...] = ()) -> None:
        self._entries.setdefault(size, {})[bin_id] = items
        self._in_use |= 1 << size

    def remove(self, size: int, bin_id: int) -> None:
        del self._entries[size][bin_id]
        if not self._entries[size]:
            self._in_use ^= 1 << size

    def newest(self, size: int) -> tuple[int, tuple[int, ...]]:
        return next(reversed(self._entries[size].items()))

    def at_least(self, size: int) -> int | None:
        upper_bits = self._in_use >> size
        return (
            size + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )

    def at_most(self, size: int) -> int:
        """Return the largest indexed size that is at most ``size``, or -1 if there is none."""
        return (self._in_use & (2 << size) - 1).bit_length() - 1


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Packing:
    """Pack items in descending size order, placing each in the bin with the least free space that fits it."""
    bins: Packing = []
    bins_by_free_space = _SizeIndex()
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        free_space = bins_by_free_space.at_least(sizes[item])
        if free_space is None:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            bin_id, _ = bins_by_free_space.newest(free_space)
            bins_by_free_space.remove(free_space, bin_id)
        bins[bin_id].append(item)
        bins_by_free_space.add(free_space - sizes[item], bin_id)
    return bins


def improve_packing(packing: Packing, sizes: Sequence[int], capacity: int) -> Packing:
    """Reduce the bin count by exchanging items between underfull bins, shifting load to the fuller ones.

    An exchange moves one item, swaps one for one, or swaps two for one in either direction. Each increases the sum
    of squared bin loads. The search ends when the bin count reaches its lower bound or stops improving.
    """
    bins = [list(items) for items in packing]
    min_bins = -(-sum(sizes) // capacity)
    stalled_passes = 0
    while (
        len(bins) > min_bins
        and stalled_passes < _PATIENCE
        and _exchange_pass(bins, sizes, capacity)
    ):
        non_empty_bins = [items for items in bins if items]
        bins, stalled_passes = non_empty_bins, (
            stalled_passes + 1 if len(non_empty_bins) == len(bins) else 0
        )
    return bins


def _exchange_pass(bins: Packing, sizes: Sequence[int], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, by exchanging items with emptier bins. Return whether any changed."""
    free_space = [capacity - sum(sizes[item] for item in items) for items in bins]
    heap = sorted((space, bin_id) for bin_id, space in enumerate(free_space) if space)
    singles, pairs = _SizeIndex(), _SizeIndex()
    candidates_by_bin: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def add_candidates(bin_id: int) -> None:
        candidates_by_bin[bin_id] = _get_exchange_candidates(bins[bin_id], sizes)
        for size, items in candidates_by_bin[bin_id]:
            (singles if len(items) == 1 else pairs).add(size, bin_id, items)

    def remove_candidates(bin_id: int) -> None:
        for size, items in candidates_by_bin.pop(bin_id):
            (singles if len(items) == 1 else pairs).remove(size, bin_id)

    def find_best_exchange(
        bin_id: int,
    ) -> tuple[int, tuple[int, ...], int, tuple[int, ...]] | None:
        best = None
        for size, outgoing in [(0, ()), *_get_exchange_candidates(bins[bin_id], sizes)]:
            for size_index in (singles, pairs) if len(outgoing) == 1 else (singles,):
                gain = size_index.at_most(size + free_space[bin_id]) - size
                if gain > (best[0] if best else 0):
                    best = (gain, outgoing, *size_index.newest(size + gain))
        return best

    for _, bin_id in heap:
        add_candidates(bin_id)
    changed = False
    while heap:
        space, target_bin = heapq.heappop(heap)
        if target_bin not in candidates_by_bin or space != free_space[target_bin]:
            continue
        remove_candidates(target_bin)
        while free_space[target_bin] and (exchange := find_best_exchange(target_bin)):
            gain, outgoing, source_bin, incoming = exchange
            remove_candidates(source_bin)
            bins[target_bin] = [
                item for item in bins[target_bin] if item not in outgoing
            ] + list(incoming)
            bins[source_bin] = [
                item for item in bins[source_bin] if item not in incoming
            ] + list(outgoing)
            free_space[target_bin] -= gain
            free_space[source_bin] += gain
            add_candidates(source_bin)
            heapq.heappush(heap, (free_space[source_bin], source_bin))
            changed = True
    return changed


def _get_exchange_candidates(
    items: list[int], sizes: Sequence[int]
) -> list[tuple[int, tuple[int, ...]]]:
    """Return one item per distinct size and one pair of items per distinct combined size."""
    items_by_size: dict[int, list[int]] = {}
    for item in items:
        items_by_size.setdefault(sizes[item], []).append(item)
    representatives = [item for group in items_by_size.values() for item in group[:2]]
    pairs = {
        sizes[first] + sizes[second]: (first, second)
        for first, second in combinations(representatives, 2)
    }
    return [
        *((size, (group[0],)) for size, group in items_by_size.items()),
        *pairs.items(),
    ]
