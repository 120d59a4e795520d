"""Tests for temporal ordering, join and ranking operators against brute-force results."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, spark_partition_id, when

from contrail.operators.frequent import find_frequent_values
from contrail.operators.ranking import compute_exact_quantiles
from contrail.operators.runs import RunSpec, label_runs
from contrail.operators.skew import (
    MIN_HOT_ROWS_SETTING,
    deduplicate_and_sort,
    apply_with_skew_split,
)
from contrail.operators.timeline import (
    with_time_blocks,
    merge_spans,
    prefilter_by_time,
    summarize_intervals,
)
from tests.comparison import assert_same_rows
from tests.rows import make_df, session_setting, collect_sorted


def make_skewed_rows(rng, size):
    """Generate rows of which half share the same key and time. Some keys are null."""
    return [
        (
            ("hot", 5, n)
            if n % 2
            else (rng.choice(["hot", None, f"k{n % 90}"]), rng.randrange(300), n)
        )
        for n in range(size)
    ]


def brute_force_runs(rows, max_gap):
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] or "", row[1:]))
    for _, key_rows in groupby(sorted_rows, key=lambda row: row[0]):
        previous_time = None
        for key, time, number in key_rows:
            if previous_time is None or time - previous_time > max_gap:
                head, step, previous_time = number, 0, None
            yield key, time, number, previous_time, head, step
            previous_time, step = time, step + 1


@pytest.mark.parametrize("gap", [-1, 1, 1000])
@pytest.mark.parametrize("sliced", [False, True])
def test_label_runs_matches_brute_force(spark, request, gap, sliced):
    if sliced:
        request.getfixturevalue("hot_keys")
    rows = make_skewed_rows(random.Random(gap), 1200)
    rows += rows[:200]
    spec = RunSpec(
        keys=["key"],
        order=["time", "number"],
        look_back=["time"],
        linked=col("time") - col("previous.time") <= gap,
        head=["number"],
    )
    labelled_df = label_runs(
        make_df(spark, rows, "key string, time long, number int"), spec
    )
    actual_df = labelled_df.select(
        "key", "time", "number", "previous.time", "head.number", "step"
    )
    assert_same_rows(actual_df.collect(), brute_force_runs(rows, gap))


def test_hot_key_is_distributed_across_partitions(spark, hot_keys):
    df = spark.range(40_000).select(lit("hot").alias("key"), lit(5).alias("time"), "id")
    spec = RunSpec(["key"], ["time", "id"], ["time"], lit(True), ["id"])
    partition_stats_df = (
        label_runs(df, spec)
        .groupBy(spark_partition_id())
        .agg(count("*"), F.max("step"))
    )
    assert max(row[1] for row in partition_stats_df.collect()) < 20_000
    assert max(row[2] for row in partition_stats_df.collect()) == 39_999


@pytest.mark.parametrize("size", [20_000, 80_000])
def test_rows_per_task_stay_bounded_as_table_grows(spark, size):
    # The hot key is smaller than an average shuffle partition but exceeds the target rows per task.
    key = when(col("id") % 20 == 0, -1).otherwise(col("id") % (size // 4)).alias("key")
    spec = RunSpec(["key"], ["id"], ["id"], lit(True), ["id"])
    with session_setting(spark, "spark.contrail.taskRows", "1000"):
        with session_setting(spark, MIN_HOT_ROWS_SETTING, "1"):
            labelled_df = label_runs(spark.range(size).select(key, "id"), spec)
    partition_stats_df = labelled_df.groupBy(spark_partition_id()).agg(
        count("*"), F.max("step")
    )
    _, row_counts, max_steps = zip(*partition_stats_df.collect())
    assert sum(row_counts) == size and max(max_steps) == size // 20 - 1
    assert max(row_counts) < 1500


def test_skew_split_applies_hot_plan_only_to_hot_keys(spark, hot_keys):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    plans = [
        lambda df, is_hot=is_hot: df.withColumn("hot", lit(is_hot))
        for is_hot in (False, True)
    ]
    result_df = apply_with_skew_split(spark.range(3000).select(key), ["key"], *plans)
    assert collect_sorted(result_df.groupBy("hot", col("key") == -1).count()) == [
        (False, False, 2000),
        (True, True, 1000),
    ]


def test_deduplicates_hot_key_rows(spark, hot_keys):
    df = spark.range(3000).select(greatest("id", lit(2000)).alias("key"), lit(-0.0))
    deduplicated_rows = collect_sorted(deduplicate_and_sort(df, ["key"]))
    assert [key for key, _ in deduplicated_rows] == list(range(2000, 3000))
    assert {str(value) for _, value in deduplicated_rows} == {"-0.0"}


def test_time_blocks_include_all_rows_within_lookback_and_lookahead(spark):
    times = range(-25, 25)
    blocks_df = with_time_blocks(
        make_df(spark, [(t,) for t in times], "t long"), "t", 10, back=3, ahead=2
    )
    assignments = collect_sorted(blocks_df, "t", "block", "at_home")
    assert [(t, block) for t, block, is_primary in assignments if is_primary] == [
        (t, t // 10) for t in times
    ]
    required_pairs = {
        (other, t // 10) for t in times for other in times if -3 <= other - t <= 2
    }
    assert required_pairs <= {(t, block) for t, block, _ in assignments}


def test_time_prefilter_keeps_all_rows_within_window(spark):
    df = spark.range(-500, 500).select(lit("a").alias("key"), col("id").alias("t"))
    filtered_df = prefilter_by_time(df, df.where("t in (-101, 0, 209)"), "key", "t", 10)
    times = {t for (t,) in collect_sorted(filtered_df, "t")}
    assert {start + offset for start in (-101, 0, 209) for offset in range(11)} <= times
    assert len(times) <= 60


def test_merges_contained_and_adjacent_spans(spark):
    spans = [("a", 0, 100, 1), ("a", 5, 6, 2), ("a", 110, 120, 4), ("a", 131, 131, 8)]
    spans += [("b", 0, 0, 1)]
    df = make_df(spark, spans, "key string, start_time long, end_time long, n long")
    expected = [("a", 0, 120, 7), ("a", 131, 131, 8), ("b", 0, 0, 1)]
    assert collect_sorted(merge_spans(df, ["key"], 10, ["n"])) == expected


@pytest.mark.parametrize("longest", [9000, 10**7, 10**10])
def test_summarizes_intervals_of_any_length(spark, hot_keys, longest):
    rng = random.Random(longest)
    boundaries = [0, 4096, -4096, 4096**2, 3 * 4096**2, -(4096**2), 10**9]
    timestamps = [
        boundary + offset
        for boundary in boundaries
        for offset in (-4097, -2, -1, 0, 1, 77, 4095)
    ]
    events = [(rng.choice("aab"), rng.choice(timestamps), n) for n in range(400)]
    spans = [(a, b) for a in timestamps for b in timestamps if -1 <= b - a < longest]
    intervals = [(n, rng.choice("abc"), *span) for n, span in enumerate(spans)]

    summary_df = summarize_intervals(
        make_df(spark, intervals, "id int, key string, first long, last long"),
        make_df(spark, events + events[:50], "key string, time long, number int"),
        "key",
        longest,
        partial=[F.sum("number").alias("total")],
        final=[F.sum("total").alias("total")],
    )
    values_by_interval = {
        id_: [n for k, time, n in events if k == key and start <= time <= end]
        for id_, key, start, end in intervals
    }
    assert dict(collect_sorted(summary_df, "id", "total")) == {
        i: sum(ns) for i, ns in values_by_interval.items() if ns
    }


def test_exact_quantiles(spark):
    rng = random.Random(3)
    sizes = {"one": 1, "two": 2, "many": 401}
    groups = {
        key: [rng.randrange(-9, 40) / 4 for _ in range(n)] for key, n in sizes.items()
    }
    df = make_df(
        spark, [(k, x) for k, xs in groups.items() for x in xs], "key string, x double"
    )
    quantiles = {"least": 0.0, "low": 0.05, "median": 0.5, "most": 1.0}
    expected = [
        (key, *np.quantile(xs, [*quantiles.values()]).tolist())
        for key, xs in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(df, ["key"], "x", quantiles).collect(), expected
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(4)
    values = [f"rare {n}" for n in range(20_000)] + [None] * 5000
    values += [f"common {size}" for size in (90, 230, 400, 2000) for _ in range(size)]
    rng.shuffle(values)
    counts = Counter(filter(None, values))
    df = make_df(spark, [(value,) for value in values], "x string").repartition(7)
    frequent_rows = find_frequent_values(df, col("x"), 0.01).collect()
    assert {row.value for row in frequent_rows} == {
        "common 230",
        "common 400",
        "common 2000",
    }
    for value, estimate, total in frequent_rows:
        assert total == counts.total()
        assert abs(estimate - counts[value]) <= total / 200
