"""Compare spelling variant detection with a brute-force search over all word pairs."""

import random
import re
from collections import Counter

import pytest

from contrail.llm import spelling
from contrail.llm.edit_filters import EditBloomFilters
from contrail.llm.queries import group_spelling_variants
from contrail.llm.spelling import count_words, find_spelling_variants
from tests.llm.texts import documents, random_text, with_conflicting_columns
from tests.rows import make_df, collect_sorted

COUNTS_SCHEMA = "word string, n long"


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter == longer[:prefix_len] + longer[prefix_len + 1 :]


def brute_force_variants(counts):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        corrections[word] = best if best and counts[best] >= 5 * counts[word] else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in sorted(counts.items())
    ]


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 64])
def test_dense_vocabulary_with_sparse_and_saturated_bloom_filters(
    spark, max_filter_bytes
):
    rng = random.Random(1)
    words = sorted(
        {"".join(rng.choices("aéｚ𝒜", k=rng.randint(3, 5))) for _ in range(700)}
    )
    counts = {word: 5 ** rng.randint(0, 6) for word in words}
    expected = brute_force_variants(counts)
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    counts_df = with_conflicting_columns(
        make_df(spark, counts.items(), COUNTS_SCHEMA), "near", "form", "root"
    )
    assert (
        collect_sorted(
            find_spelling_variants(counts_df, max_filter_bytes=max_filter_bytes)
        )
        == expected
    )


def test_handles_correction_chains_ties_long_words_and_edge_cases(spark):
    counts = {"z" * length: 5**length for length in range(1, 14)}
    counts |= {"cat": 2, "bat": 10, "hat": 10, "cut": 9, "dog": 2, "dig": 9}
    counts |= {
        "q" * 200_000: 1,
        "q" * 199_999: 5,
        "q" * 100_000 + "r" + "q" * 99_999: 1,
    }
    edge_cases = [
        (None, 5),
        ("", 5),
        ("rat", None),
        ("mat", 0),
        ("cat", 1),
        ("cat", -1),
    ]
    result_df = find_spelling_variants(
        make_df(spark, [*counts.items(), *edge_cases], COUNTS_SCHEMA)
    )
    assert collect_sorted(result_df) == brute_force_variants(counts)


def test_count_words_extracts_letter_sequences_and_lowercases_only_ascii(spark):
    rows = [
        (1, "ÉCOLES Écoles,écoles a×bcde9short"),
        (None, "STRAßE"),
        (2, None),
        (3, ""),
    ] * 2
    actual = collect_sorted(
        count_words(
            with_conflicting_columns(documents(spark, rows), "word", "n", "run"), 6, 2
        )
    )
    assert actual == [("a×bcde", 2), ("straße", 2), ("Écoles", 4), ("écoles", 2)]


def test_groups_spelling_variants_end_to_end(spark):
    rng = random.Random(2)
    words = sorted(set(random_text(1, 900, "abé").split()))
    weights = [rng.paretovariate(0.8) for _ in words]
    rows = [(n, ", ".join(rng.choices(words, weights, k=10**n))) for n in range(6)]
    counts = Counter(word for _, text in rows for word in re.findall(r"\w{6,}", text))
    expected = brute_force_variants({word: n for word, n in counts.items() if n >= 5})
    assert sum(correction is not None for _, correction, *_ in expected) > 10
    assert collect_sorted(group_spelling_variants(documents(spark, rows))) == expected
    assert collect_sorted(group_spelling_variants(documents(spark, []))) == []


def test_bloom_filters_reject_most_out_of_vocabulary_edits(spark):
    words = sorted({word * 2 for word in random_text(1, 5000).split() if len(word) > 3})
    (blocks,) = spelling.plan_passes(Counter(map(len, words)), 1 << 20)
    shards = spelling.build_filter_shards(
        make_df(spark, [(word, 1) for word in words], COUNTS_SCHEMA), blocks
    )
    filters = EditBloomFilters(shards, sorted(set(map(ord, "".join(words)))))
    assert len(list(filters.probable_edits(words))) < len(words) / 10


def test_planned_passes_respect_filter_size_limit():
    passes = spelling.plan_passes(
        {6: 10**9, 7: 1000, 8: 1000, 9: 10**4, 10**6: 1}, 64_000
    )
    assert [list(blocks) for blocks in passes] == [[6], [7, 8, 9], [10**6]]
    assert all(0 < sum(blocks.values()) <= 1000 for blocks in passes)
