"""Compare radix-partitioned exact deduplication with a reference that groups by the full text."""

import re
from collections import defaultdict

from pyspark.sql.functions import col

from contrail.llm.exact_dedup import exact_duplicates
from tests.llm.texts import documents, random_text
from tests.rows import collect_sorted


def grouped(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[re.sub("[ \t-\r]", "", text or "")].append(
                (-len(text or ""), doc_id)
            )
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1])
        for group in groups.values()
        for _, doc_id in group
    )


def test_matches_reference_for_varying_common_prefix_lengths(spark):
    base = random_text(1, 30_000).replace(" ", "")
    texts = [
        base[:size] + suffix
        for size in (0, 3, 4, 5, 67, 68, 69, 1092)
        for suffix in ("", "x", "y")
    ]
    texts += [base, base + "x", base + " ", base[:-1] + "?", " ".join(base[:68])]
    texts += [None, "\t\n\v\f\r"]
    texts += ["a\xa0b", "a b", "ab", "a\0", "a", "😀 é", "😀é ", "Ab"] + ["copy"] * 300
    rows = [*enumerate(texts, -3), (0, texts[3]), (None, "copy")]
    assert collect_sorted(
        exact_duplicates(documents(spark, rows), first_digit=4)
    ) == grouped(rows)


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    rows = [(1, "ab"), (3, "a b"), (2, "ab "), (4, "other")]
    expected = [(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False), (4, 4, 1, True)]
    assert collect_sorted(exact_duplicates(documents(spark, rows))) == expected


def test_preserves_passthrough_columns_for_duplicate_ids(spark):
    docs_df = documents(spark, [(1, "a", "x"), (1, "b", "y"), (2, "b", None)])
    actual = collect_sorted(exact_duplicates(docs_df, carried=[col("lang")]))
    assert actual == [
        (1, 1, 1, True, "x"),
        (1, 1, 2, True, "y"),
        (2, 1, 2, False, None),
    ]


def test_empty_input(spark):
    assert collect_sorted(exact_duplicates(documents(spark, []))) == []
