"""Check source mixing targets against hand-computed values and sampling against its definition."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from contrail.llm.mixing import (
    cycling_weights,
    mix_sources,
    named_weights,
    with_exclusive_cumsum,
)
from tests.llm.texts import documents
from tests.rows import make_df, session_setting, collect_sorted

WEIGHTS = cycling_weights(1, 2, 3)


def make_source_rows(source, first_id, sizes):
    return [
        (first_id + n, "word " * size, None, source) for n, size in enumerate(sizes)
    ]


def test_caps_targets_and_redistributes_excess(spark):
    # Sources sort by code point as Z, a, b, é, null, with weights 1, 2, 3, 1, 2. Of 2,000 words, b is
    # capped first, null only after b's excess is redistributed, and Z and a split the remaining 1,370.
    rows = make_source_rows("Z", 0, [10] * 100) + make_source_rows(
        "a", 100, [7, 13] * 39 + [10]
    )
    rows += make_source_rows("b", 200, [4, 6]) + make_source_rows(None, 300, [20] * 10)
    rows += [
        (400, None, None, "é"),
        (401, " \t", None, "é"),
        (None, "no id", None, "Z"),
    ]
    mix = mix_sources(documents(spark, rows), WEIGHTS).collect()
    targets = {row.source: row.target for row in mix}
    assert targets == pytest.approx(
        {"Z": 1370 / 3, "a": 2740 / 3, "b": 30, "é": 0, None: 600}
    )
    sampled_words = Counter()
    copies = defaultdict(set)
    for row in mix:
        sampled_words[row.source] += row.copies * row.size
        copies[row.source].add(row.copies)
    assert len(mix) == len(rows) - 1
    assert all(
        abs(sampled_words[source] - target) <= 6.5 for source, target in targets.items()
    )
    assert copies == {"Z": {0, 1}, "a": {1, 2}, "b": {3}, "é": {0}, None: {3}}


def test_sampling_is_quality_weighted_and_deterministic(spark):
    quality = when(col("doc_id") % 3 == 0, 3.0).when(col("doc_id") % 3 == 1, 1.0)
    docs_df = spark.range(30_000).select(
        col("id").alias("doc_id"), lit("a").alias("source")
    )

    def sample_doc_ids(df):
        weights = named_weights({"a": 1})
        mix_df = mix_sources(
            df, weights, budget_share=11 / 24, size=lit(1), quality=quality
        )
        return [
            doc_id
            for doc_id, copies in collect_sorted(mix_df, "doc_id", "copies")
            if copies
        ]

    sampled_ids = sample_doc_ids(docs_df)
    assert sampled_ids == sample_doc_ids(docs_df.repartition(5))
    # Sampling keys fall below ln 2 with probabilities 7/8 and 1/2, which exactly fills this budget.
    group_counts = Counter(doc_id % 3 for doc_id in sampled_ids)
    assert group_counts == {
        0: pytest.approx(8750, rel=0.02),
        1: pytest.approx(5000, rel=0.03),
    }


def test_cumsum_handles_skewed_group_across_range_partitions(spark):
    rows = [("hot", n, n % 7) for n in range(900)] + [(None, n, 2) for n in range(5)]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        cumsum_df = with_exclusive_cumsum(
            make_df(spark, rows, "g string, n int, v long"), ["g"], ["n"], "v"
        )
        actual = {(row.g, row.n): row.before for row in cumsum_df.collect()}
    assert actual == {
        (g, n): sum(w for h, m, w in rows if h == g and m < n) for g, n, _ in rows
    }


def test_handles_duplicate_rows_long_text_and_empty_input(spark):
    rows = [
        (1, "a b", None, "s"),
        (1, "a b", None, "s"),
        (2, "w " * 200_000, None, "s"),
    ]
    mix_df = mix_sources(documents(spark, rows), WEIGHTS)
    assert collect_sorted(mix_df, "doc_id", "size", "copies") == [
        (1, 2, 1),
        (1, 2, 1),
        (2, 200_000, 1),
    ]
    assert collect_sorted(mix_sources(documents(spark, []), WEIGHTS)) == []
