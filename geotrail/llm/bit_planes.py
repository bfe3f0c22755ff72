"""Bit-sliced search for 64-bit fingerprints within a small Hamming distance, 64 comparisons at a time.

Fingerprints are stored transposed: in each block of 64, plane ``b`` is the word holding bit ``b`` of every
fingerprint, one lane per fingerprint. Comparing a query with a block takes one XOR per plane. The 64 distances
accumulate in bit-sliced counters, and the block is pruned once all of them exceed the radius.
"""

import numpy as np

from geotrail.llm.batches import sizes_to_offsets, expand_ranges, iter_chunk_slices

_ALL_LANES_MASK = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 1 << 15


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<u8", copy=False).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words. Inverse of ``unpack_bits``."""
    return np.packbits(bits, bitorder="little").view("<u8")


def find_component_roots(
    fingerprints: np.ndarray, group_offsets: np.ndarray, radius: int
) -> np.ndarray:
    """Return the lowest index in each fingerprint's connected component.

    Two fingerprints are linked if they are in the same group and differ in at most ``radius`` bits.
    """
    count = len(fingerprints)
    planes = pack_bits(unpack_bits(np.pad(fingerprints, (0, -count % 64))).T).reshape(
        64, -1
    )
    # Compare each fingerprint only with the lanes that follow it in its group.
    starts = np.arange(1, count + 1)
    stops = np.repeat(group_offsets[1:], np.diff(group_offsets))
    block_counts = np.where(starts < stops, (stops - 1) // 64 - starts // 64 + 1, 0)
    roots = np.arange(count)
    for chunk in iter_chunk_slices(sizes_to_offsets(block_counts), _BLOCKS_PER_BATCH):
        query_ids = np.repeat(starts[chunk] - 1, block_counts[chunk])
        blocks = expand_ranges(starts[chunk] // 64, block_counts[chunk])
        lanes = _lane_masks_from(starts[query_ids] - 64 * blocks) & ~_lane_masks_from(
            stops[query_ids] - 64 * blocks
        )
        matches, matched_lanes = find_within_radius(
            planes, fingerprints[query_ids], blocks, lanes, radius
        )
        rows, lane_indices = np.nonzero(unpack_bits(matched_lanes))
        roots = _union_sets(
            roots, query_ids[matches][rows], 64 * blocks[matches][rows] + lane_indices
        )
    return roots


def find_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the given lanes of its block. Return the matching query indices and lane masks.

    The counters are initialized with a bias so that they overflow on mismatch number ``radius + 1``.
    """
    width = max(1, radius.bit_length())
    bias = (1 << width) - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES_MASK * (bias >> i & 1)) for i in range(width)
    ]
    active, signed = np.arange(len(queries)), queries.view(np.int64)
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ (signed << 63 - bit >> 63).view(np.uint64)
            for bit in (plane, plane + 1)
        )
        # Add both planes to the lowest counter bit with a carry-save adder, so only one carry has to propagate.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counter_bits[0] & partial_sum
        counter_bits[0] ^= partial_sum
        for i in range(1, width):
            counter_bits[i], carry = counter_bits[i] ^ carry, counter_bits[i] & carry
        lanes = lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(lanes)
            active, signed, blocks, lanes, *counter_bits = (
                array[remaining]
                for array in (active, signed, blocks, lanes, *counter_bits)
            )
    return active, lanes


def _lane_masks_from(start_lanes: np.ndarray) -> np.ndarray:
    """Return bitmasks selecting all lanes at or above each start lane."""
    return np.where(
        start_lanes < 64,
        _ALL_LANES_MASK << np.clip(start_lanes, 0, 63).astype(np.uint64),
        np.uint64(0),
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each pair (union-find). ``roots`` maps every element directly to the minimum of its set."""
    while len(left):
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
