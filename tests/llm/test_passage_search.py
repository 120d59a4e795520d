"""Compare benchmark contamination and license detection with exact pairwise containment."""

import random

import pytest
import regex

from contrail.llm import minhash
from contrail.llm.decontamination import find_leaked_items
from contrail.llm.license_notices import NOTICES
from contrail.llm.licenses import scan_licenses
from tests.llm.texts import documents, random_text, with_conflicting_columns
from tests.rows import make_df, collect_sorted

ITEMS_SCHEMA = "item_id long, text string"


def reference_containments(rows, passages):
    def build_shingles(text, length):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        length = length or min(5, len(words))
        return length, set(zip(*(words[offset:] for offset in range(length))))

    best_scores = {}
    shingled_passages = [
        (name, *build_shingles(text, None))
        for name, text in passages
        if name is not None
    ]
    for doc_id, text in rows:
        doc_shingles = {
            length: build_shingles(text, length)[1] for length in range(1, 6)
        }
        for name, length, shingles in shingled_passages:
            if (
                doc_id is not None
                and shingles
                and (score := len(shingles & doc_shingles[length]) / len(shingles))
                >= 0.8
            ):
                best_scores[doc_id, name] = max(
                    score, best_scores.get((doc_id, name), 0)
                )
    return sorted((*pair, score) for pair, score in best_scores.items())


def make_contaminated_corpus():
    rng = random.Random(3)
    items = [
        (n, random_text(n, size))
        for n, size in enumerate([2, 4, 5, 6, 9, 14, 20, 33, 60, 400])
    ]
    rows = []
    for _, item in items:
        words = item.split()
        half = len(words) // 2
        fragmented = [*words[: half + 4], random_text(50, 300), *words[half:]]
        edited = [*words[:half], "changed", *words[half + 1 :]]
        uppercased = [", ".join(words).upper()]
        for variant in (
            words,
            fragmented,
            edited,
            words[:-1],
            words[:half],
            uppercased,
        ):
            padding = [
                random_text(rng.random(), rng.choice([0, 1, 7, 200])) for _ in range(2)
            ]
            rows.append((len(rows), " ".join([padding[0], *variant, padding[1]])))
    rows += [
        (100, f"{random_text(7, 20_000)} {items[5][1]} {random_text(8, 20_000)}"),
        (101, None),
        (102, ""),
    ]
    rows += [rows[0], (None, items[4][1]), (103, random_text(99, 500))]
    return rows, items + [items[3], (20, None), (21, "?!"), (None, items[6][1])]


@pytest.mark.parametrize("broadcast_limit", [minhash.MAX_BROADCAST_ENTRIES, 0])
def test_finds_exact_fragmented_and_edited_items_of_varying_sizes(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(minhash, "MAX_BROADCAST_ENTRIES", broadcast_limit)
    rows, items = make_contaminated_corpus()
    expected = reference_containments(rows, items)
    assert 30 < len(expected) < 60 and any(score < 1 for *_, score in expected)
    benchmark_df = with_conflicting_columns(
        make_df(spark, items, ITEMS_SCHEMA), "doc_id", "passage_id"
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "item_id")
    assert collect_sorted(find_leaked_items(docs_df, benchmark_df)) == expected


@pytest.mark.parametrize("stem_words", [7, 40])
def test_shared_prefix_alone_generates_no_candidates(spark, stem_words):
    prefix = random_text(-1, stem_words)
    items = [(n, f"{prefix} item{n} {random_text(n + 2, 19)}") for n in range(200)]
    rows = [
        (n, f"{random_text(1000 + n, 30)} {prefix} {random_text(2000 + n, 30)}")
        for n in range(500)
    ]
    rows += [(500 + n, f"{random_text(3000 + n, 30)} {text}") for n, text in items[:5]]
    index = minhash.PassageIndex(
        make_df(spark, items, "passage_id long, text string"), 5, 0.8, 1e-6
    )
    assert index.candidates(documents(spark, rows), overlap=0).count() == 5
    assert collect_sorted(
        index.search(documents(spark, rows))
    ) == reference_containments(rows, items)


def test_finds_items_dominated_by_shared_prefix(spark):
    items = [(n, f"{random_text(1, 30)} item{n}") for n in range(12)]
    rows = [(1, random_text(1, 30)), (2, random_text(1, 26)), (3, random_text(1, 25))]
    actual = collect_sorted(
        find_leaked_items(documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA))
    )
    assert actual == reference_containments(rows, items) and len(actual) == 24


def test_index_partitions_by_log2_size_with_separate_band_counts(spark):
    items = [(n, random_text(n, 4 + 2**n)) for n in range(9)]
    index = minhash.PassageIndex(
        make_df(spark, items, "passage_id long, text string"), 5, 0.8, 1e-6
    )
    assert [partition.size_class for partition in index.partitions] == list(range(9))
    long_item_bands = [partition.bands for partition in index.partitions[4:]]
    assert long_item_bands == sorted(set(long_item_bands), reverse=True)


def test_finds_items_in_unsegmented_cjk_text(spark):
    items = [
        (1, "以下哪一项陈述是正确的"),
        (2, "𠀀𠀁𠀂𠀃𠀄𠀅"),
        (3, "这句话不在任何文件里"),
    ]
    rows = [(7, "老师问我们以下哪一项陈述是正确的然后就走了𠀆𠀀𠀁𠀂𠀃𠀄𠀅𠀇")]
    result_df = find_leaked_items(
        documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted(result_df) == [(7, 1, 1), (7, 2, 1)]


def test_empty_documents_or_items(spark):
    non_empty, empty = [(1, "a b c d e f")], []
    for rows, items in [(non_empty, empty), (empty, non_empty)]:
        assert (
            collect_sorted(
                find_leaked_items(
                    documents(spark, rows), make_df(spark, items, ITEMS_SCHEMA)
                )
            )
            == []
        )
    assert collect_sorted(scan_licenses(documents(spark, empty))) == []
    assert collect_sorted(scan_licenses(documents(spark, non_empty), {})) == []


def test_each_notice_matches_only_its_license_at_every_offset(spark):
    notices = [(name, text) for name, texts in NOTICES.items() for text in texts]
    rows = [
        (
            100 * n + offset,
            f"{random_text(n, offset)}\n# {text}.\n{random_text(offset, offset % 3 * 20)}",
        )
        for n, (_, text) in enumerate(notices)
        for offset in range(9)
    ]
    edge_cases = [
        (-1, None),
        (-2, ""),
        (None, notices[0][1]),
        rows[0],
        (-3, "the MIT has no license"),
    ]
    edge_cases.append(
        (
            -4,
            f"{random_text(1, 30_000)} ALL RIGHTS\nRESERVED; released under the MIT license",
        )
    )
    actual = collect_sorted(scan_licenses(documents(spark, rows + edge_cases)))
    expected_pairs = [(-4, "LicenseRef-All-Rights-Reserved"), (-4, "MIT")]
    expected_pairs += [(n, notices[n // 100][0]) for n, _ in rows]
    assert actual == [
        match
        for match in reference_containments(rows + edge_cases, notices)
        if match[:2] in expected_pairs
    ]
    assert [match[:2] for match in actual] == expected_pairs


@pytest.mark.parametrize("collision", [0.01, 0.2, 0.5, 0.95])
def test_band_count_is_minimal_for_target_false_negative_rate(collision):
    num_bands = minhash.compute_num_bands(collision, 1e-6)
    assert (1 - collision) ** num_bands <= 1e-6 < (1 - collision) ** (num_bands - 1)
