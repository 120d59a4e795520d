"""Check SimHash against its definition and Hamming ball hashing against an all-pairs search."""

import random

import pytest
import xxhash

from contrail.llm.simhash import (
    build_hamming_ball_edges,
    compute_fingerprint,
    near_duplicates,
)
from tests.llm.texts import documents, random_text
from tests.rows import make_df, collect_sorted

UINT64_MODULUS = 2**64


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((fingerprints[a] ^ fingerprints[b]) % UINT64_MODULUS).bit_count()
        <= max_distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "a B",
        "a b c d",
        "É é\xa0x\x1cy z",
        "a " * 70_000,
        random_text(1, 500),
    ],
    ids=range(8),
)
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(
        text.encode(), 3
    ) % UINT64_MODULUS == reference_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_hamming_ball_edges_yield_same_components_as_all_pairs(spark, distance):
    rng, values = random.Random(distance), [0, -1]
    for _ in range(60):
        mutated = rng.choice(values) % UINT64_MODULUS
        for bit in rng.sample([0, 1, 63, *rng.sample(range(64), 4)], rng.randint(1, 4)):
            mutated ^= 1 << bit
        values.append(mutated - UINT64_MODULUS * (mutated >> 63))
    fingerprints = dict(enumerate(set(values)))
    fingerprints_df = make_df(
        spark, fingerprints.items(), "node long, fingerprint long"
    )
    edges = collect_sorted(build_hamming_ball_edges(fingerprints_df, distance))
    expected = find_close_pairs(fingerprints, distance)
    assert set(edges) <= set(expected)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected
    )


def test_clusters_near_duplicates_and_handles_edge_cases(spark):
    base = random_text(2, 3000)
    texts = [f"{base} {random_text(n, n)}" for n in range(25)] + [
        random_text(n, 80) for n in range(30, 40)
    ]
    rows = [
        *enumerate([*texts, base.upper(), None, "", " \t", "Same", "same"], -2),
        (-1, texts[1]),
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    cluster_ids = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )
    assert any(
        fingerprints[doc_id] != fingerprints[cluster_id]
        for doc_id, cluster_id in cluster_ids.items()
    )
    actual = collect_sorted(near_duplicates(documents(spark, [*rows, (None, base)])))
    expected = sorted(
        (doc_id, fingerprints[doc_id], cluster_ids[doc_id]) for doc_id, _ in rows
    )
    assert [
        (doc_id, value % UINT64_MODULUS, cluster_id)
        for doc_id, value, cluster_id in actual
    ] == expected


def test_empty_input(spark):
    assert collect_sorted(near_duplicates(documents(spark, []))) == []
