import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from geotrail.llm import queries
from geotrail.llm.bit_planes import find_component_roots
from geotrail.llm.simhash import MAX_BUCKET_FINGERPRINTS, SimHash, build_block_masks
from geotrail.llm.staging import MAX_BROADCAST_BYTES
from tests.llm.documents import (
    count_rows,
    create_df,
    deduplicate_and_sort,
    generate_edge_case_texts,
    read_texts,
    add_clashing_columns,
)


def compute_expected_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def classes(nodes: list[int], edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    return components


def cluster_by_hamming_distance(
    hashes: list[int], radius: int = 4
) -> dict[int, frozenset]:
    return classes(
        hashes,
        (
            (a, b)
            for a, b in combinations(set(hashes), 2)
            if ((a ^ b) % 2**64).bit_count() <= radius
        ),
    )


def generate_clustered_hashes(count: int) -> list[int]:
    """Generate distinct hashes, each either random or within Hamming distance 6 of an earlier one."""
    rng, hashes = random.Random(0), [0, 2**64 - 1]
    while len(hashes) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        hashes.append(
            rng.choice(hashes) ^ flip_mask
            if rng.random() < 0.8
            else rng.getrandbits(64)
        )
    return list(dict.fromkeys(hashes))


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [
        (doc_id, compute_expected_fingerprint(text)) for doc_id, text in rows
    ]
    components = cluster_by_hamming_distance(
        [fingerprint for _, fingerprint in fingerprints]
    )
    canonical_ids = {}
    for doc_id, fingerprint in sorted(
        fingerprints, key=lambda row: (row[0] is None, row[0])
    ):
        canonical_ids.setdefault(components[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, canonical_ids[components[fingerprint]])
        for doc_id, fingerprint in fingerprints
    ]


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20])
def test_bit_plane_components_match_brute_force(radius):
    hashes = [*generate_clustered_hashes(400), 0]
    bounds = [0, 1, 64, 70, len(hashes)]
    roots = find_component_roots(np.array(hashes, np.uint64), np.array(bounds), radius)
    for start, stop in zip(bounds, bounds[1:], strict=False):
        components = cluster_by_hamming_distance(hashes[start:stop], radius)
        for i in range(start, stop):
            assert roots[i] == min(
                hashes.index(value, start) for value in components[hashes[i]]
            )


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**11])
def test_four_bit_flips_leave_at_least_one_blocking_key_unchanged(fingerprints):
    masks = build_block_masks(4, fingerprints).view(np.uint64).tolist()
    rng = random.Random(0)
    assert fingerprints / 2 ** min(mask.bit_count() for mask in masks) <= 2048
    for _ in range(2000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flip_mask for mask in masks)


def test_splitting_buckets_preserves_connected_components(spark, configure, low_limits):
    configure(MAX_BUCKET_FINGERPRINTS.key, 5)
    configure(MAX_BROADCAST_BYTES.key, 1)
    hashes = np.array(generate_clustered_hashes(500), np.uint64).view(np.int64).tolist()
    edges_df = SimHash().links(
        create_df(spark, [(value,) for value in hashes], "fingerprint bigint")
    )
    assert classes(hashes, edges_df.collect()) == cluster_by_hamming_distance(hashes)


def test_corpus_groups_match_brute_force(spark, small_lake):
    expected = [
        (doc_id, f"{fingerprint:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in compute_expected_groups(
            read_texts(small_lake)
        )
    ]
    assert count_rows(queries.simhash_groups(spark, small_lake), "*") == Counter(
        expected
    )
    assert sum(doc_id != canonical_id for doc_id, _, canonical_id in expected) > 50


def test_groups_and_deduplicates_edge_case_rows(spark):
    docs_df = add_clashing_columns(create_df(spark, generate_edge_case_texts()))
    actual = [
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in SimHash().groups(docs_df).collect()
    ]
    assert Counter(actual) == Counter(
        compute_expected_groups(generate_edge_case_texts())
    )

    fingerprinted_rows = [
        (row, compute_expected_fingerprint(row[1]))
        for row in deduplicate_and_sort(generate_edge_case_texts())
    ]
    components = cluster_by_hamming_distance(
        [fingerprint for _, fingerprint in fingerprinted_rows]
    )
    canonical_rows = {
        components[fingerprint]: row
        for row, fingerprint in reversed(fingerprinted_rows)
    }
    deduplicated_df = SimHash().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(
        (row.doc_id, row.text or "") for row in deduplicated_df.collect()
    ) == Counter(canonical_rows.values())


def test_empty_input_returns_no_groups(spark):
    assert SimHash().groups(create_df(spark, [])).isEmpty()
