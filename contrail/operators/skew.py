"""Handle data skew by using separate plans for regular keys and hot keys.

Per-key work is cheapest after a single shuffle on that key. But one key can hold a third of a
table, as the placeholder transponder address does. A sketch detects such hot keys in one narrow
pass, and only their rows go through a plan with more shuffles.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from contrail.operators.frequent import find_frequent_values

# Minimum row count for a key to be considered hot. The session config can override it.
MIN_HOT_ROWS_SETTING = "spark.contrail.minHotRows"
MIN_HOT_ROWS = 50_000

# The sample fraction is chosen to yield about this many rows for a key at that minimum.
_SAMPLED_HOT_ROWS = 500

# Target row count for a task that holds its rows in memory. The session config can override it.
TASK_ROWS_SETTING = "spark.contrail.taskRows"
TASK_ROWS = 250_000

# A key is hot if it exceeds the average fraction of rows per task, clamped to these bounds.
_MIN_HOT_FRACTION = 1 / 20_000
_MAX_HOT_FRACTION = 1 / 16

Transform = Callable[[DataFrame], DataFrame]


def estimate_task_count(df: DataFrame) -> int | None:
    """Return a task count that uses every core and bounds the number of rows per task.

    Spark sizes tasks by compressed bytes and caps their number at the shuffle partition count.
    That is harmless if all rows fit in one task, in which case this returns None.
    """
    spark = df.sparkSession
    required_tasks = math.ceil(
        df.count() / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    )
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else None
    )


def _estimate_hot_values(df: DataFrame, value: Column, tasks: int | None) -> list:
    """Estimate the hot values from a sample, returning at most 2 / _MIN_HOT_FRACTION of them."""
    conf = df.sparkSession.conf
    fraction_per_task = 1 / max(
        int(conf.get("spark.sql.shuffle.partitions")), tasks or 1
    )
    hot_fraction = min(max(fraction_per_task, _MIN_HOT_FRACTION), _MAX_HOT_FRACTION)
    min_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS)))
    min_sampled_rows = min(min_rows, _SAMPLED_HOT_ROWS)
    frequent = find_frequent_values(
        df.sample(min_sampled_rows / min_rows, seed=0), value, hot_fraction
    )
    return [
        row.value
        for row in frequent.where(col("rows_estimate") >= min_sampled_rows).collect()
    ]


def apply_with_skew_split(
    df: DataFrame,
    keys: Sequence[str],
    regular_fn: Transform,
    hot_fn: Transform,
    tasks: int | None = None,
) -> DataFrame:
    """Apply `regular_fn` to rows with regular keys and `hot_fn` to rows with hot keys.

    The two must be logically equivalent, so that the hot-key estimate never affects the result.
    If `regular_fn` sets its own number of `tasks`, a key that would fill one is also hot.
    """
    key_hash = xxhash64(*keys)
    hot_hashes = _estimate_hot_values(df, key_hash, tasks)
    if not hot_hashes:
        return regular_fn(df)
    is_hot = key_hash.isin(hot_hashes)
    return regular_fn(df.where(~is_hot)).unionByName(hot_fn(df.where(is_hot)))


def apply_within_keys(
    df: DataFrame, keys: Sequence[str], transform: Transform
) -> DataFrame:
    """Apply a transform whose groupings all include `keys` and are themselves safe from skew.

    Regular keys are repartitioned once, and every step reuses that shuffle. For hot keys, each step
    partially aggregates before its own shuffle, which distributes them by its finer grouping keys.
    """
    return apply_with_skew_split(
        df, keys, lambda regular_df: transform(regular_df.repartition(*keys)), transform
    )


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, with its values unchanged. Each task deduplicates before the shuffle.

    This is faster than `dropDuplicates` on wide rows, and `distinct` would turn -0.0 into 0.0.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn("copy", row_number).where(col("copy") == 1).drop("copy")


def deduplicate_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate and range-partition by key, so the result can be written as few, sorted files."""
    return apply_with_skew_split(
        df,
        keys,
        lambda regular_df: deduplicate_by_key(
            regular_df.repartitionByRange(*keys), keys
        ),
        lambda hot_df: deduplicate_by_key(hot_df, keys),
    )
