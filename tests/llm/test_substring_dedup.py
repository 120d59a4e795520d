"""Check suffix arrays against naive sorting and deduplication against brute-force counting."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm import substring_dedup
from contrail.llm.substring_dedup import (
    iter_anchored_chunks,
    remove_duplicate_substrings,
)
from contrail.llm.suffix_array import adjacent_common_prefixes, build_suffix_array
from tests.llm.texts import documents, random_text

LOW_ENTROPY_BYTES = st.lists(
    st.sampled_from(b"\0ab\xff"), min_size=1, max_size=120
).map(bytes)


def brute_force_duplicate_spans(rows, min_bytes):
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]
    substring_counts = Counter(
        data[i : i + min_bytes]
        for _, data in texts
        for i in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = np.zeros(len(data), bool)
        for i in range(len(data) - min_bytes + 1):
            duplicate_mask[i : i + min_bytes] |= (
                substring_counts[data[i : i + min_bytes]] > 1
            )
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        deduplicated = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), [tuple(span) for span in spans.tolist()], deduplicated


def removed(spark, rows, *options):
    results = remove_duplicate_substrings(documents(spark, rows), *options).collect()
    return sorted(
        (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
        for r in results
    )


@settings(max_examples=300, deadline=None, database=None)
@given(LOW_ENTROPY_BYTES, st.integers(1, 130))
def test_two_stage_suffix_sort_and_lcp_match_reference(data, depth):
    byte_array = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(byte_array, depth)
    prefixes = [
        data[start : start + depth].ljust(depth, b"\xff") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    if len(full_length_starts := suffix_array[suffix_array <= len(data) - depth]):
        substrings = [data[start : start + depth] for start in full_length_starts]
        expected_lcp = [
            len(os.path.commonprefix(pair)) for pair in zip(substrings, substrings[1:])
        ]
        assert (
            adjacent_common_prefixes(byte_array, full_length_starts, depth).tolist()
            == expected_lcp
        )


@settings(max_examples=200, deadline=None, database=None)
@given(LOW_ENTROPY_BYTES, st.integers(1, 6))
def test_chunks_cover_each_substring_once_and_count_duplicates_under_one_key(
    data, ngram_size
):
    keys, key_counts, starts = {}, Counter(), []
    for block in iter_anchored_chunks(data, ngram_size, 6):
        for start, end, key, count in block.T.tolist():
            key_counts[key] += count
            starts += range(start, end - 5)
            assert all(
                keys.setdefault(data[i : i + 6], key) == key
                for i in range(start, end - 5)
            )
    assert starts == list(range(len(data) - 5))
    substring_counts = Counter(data[i : i + 6] for i in starts)
    assert all(
        key_counts[keys[text]] > 1
        for text, count in substring_counts.items()
        if count > 1
    )


def test_handles_min_length_boundary_and_edge_cases(spark):
    bases = [random_text(n, 200, "abcdefgh") for n in range(8)]
    texts = [
        f"1{bases[0][:200]}2",
        f"3{bases[0][:200]}4",
        f"1{bases[1][:199]}2",
        bases[1][:199],
    ]
    texts += [
        bases[2][:150],
        bases[2][150:300],
        bases[2],
        f"{bases[3]}|{bases[4]}|{bases[3]}",
    ]
    texts += [
        "x" * 200,
        "y" * 201,
        "ab" * 40_000,
        "é" * 50 + bases[5],
        "ĩ" + bases[5],
        None,
        "",
    ]
    texts += [f"{random_text(9, 15_000)} {bases[6]}", bases[6][100:700], bases[7]]
    rows = [
        *enumerate(texts),
        (17, bases[7]),
        (None, bases[2]),
        (0, "same id, other text"),
    ]
    assert removed(spark, rows) == sorted(brute_force_duplicate_spans(rows, 200))


@pytest.mark.parametrize("min_bytes, array_bytes", [(30, 300), (12, 1)])
def test_handles_skewed_anchors_exceeding_suffix_array_limit(
    spark, min_bytes, array_bytes
):
    rng = random.Random(1)
    shared_text = random_text(1, 12)
    parts = [shared_text[rng.randrange(30) : rng.randrange(35, 70)] for _ in range(200)]
    rows = [
        (n, random_text(n, 6, "ab") + part + random_text(-n, 6, "ab"))
        for n, part in enumerate(parts)
    ]
    rows += [(n, shared_text) for n in range(200, 260)] + [
        (n, "z" * (n - 290)) for n in range(300, 330)
    ]
    assert removed(spark, rows, min_bytes, array_bytes) == sorted(
        brute_force_duplicate_spans(rows, min_bytes)
    )


@pytest.mark.parametrize("array_bytes", [10_000, 1])
def test_exact_duplicate_detection_relies_on_lcp(spark, monkeypatch, array_bytes):
    monkeypatch.setattr(
        substring_dedup,
        "adjacent_common_prefixes",
        lambda _, starts, depth: starts[1:] * 0,
    )
    rows = [(n, random_text(1, 10)) for n in range(3)]
    assert [spans for _, _, spans, _ in removed(spark, rows, 1, array_bytes)] == [
        []
    ] * 3


def test_empty_input(spark):
    assert removed(spark, []) == []
