"""Rankings and exact order statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc_nulls_last,
    floor,
    monotonically_increasing_id,
    shiftright,
    when,
)

from contrail.sources.scratch import materialize


def top_k(df: DataFrame, measure: str, tie_break: str, k: int) -> DataFrame:
    """Return the top `k` rows by `measure`, in order. NaN ranks highest and null lowest."""
    return df.orderBy(desc_nulls_last(measure), tie_break).limit(k)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *extra_aggs: Column
) -> DataFrame:
    """Compute linearly interpolated quantiles of `value_col` per key, one column per quantile.

    Spark's `percentile` holds each group in memory. Here equal values are counted before the
    shuffle and ranked by a running sum, so the cost per key depends on its number of distinct
    values, which is small for a rounded measure regardless of row count. `extra_aggs` are
    evaluated over those distinct values, with the frequency of each in the `copies` column.
    """
    key_window = Window.partitionBy(*keys)
    count_below = F.sum("copies").over(key_window.orderBy(value_col)) - col("copies")
    ranked = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("copies"))
        .withColumns({"below": count_below, "size": F.sum("copies").over(key_window)})
    )

    def interpolate_quantile(quantile: float) -> Column:
        rank = quantile * (col("size") - 1)
        low, high = (
            F.max(when(col("below") <= bound, col(value_col)))
            for bound in (floor(rank), ceil(rank))
        )
        return when(low == high, low).otherwise(
            low + (high - low) * F.max(rank - floor(rank))
        )

    return ranked.groupBy(*keys).agg(
        *extra_aggs,
        *(
            interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        )
    )


def with_sequential_ids(df: DataFrame, id_col: str, start: int) -> DataFrame:
    """Materialize the rows and assign consecutive ids from `start`, in no particular order.

    Rows are numbered within each partition and offset by the row count of the preceding
    partitions. The input rows are neither shuffled nor sorted.
    """
    indexed = materialize(df.withColumn(id_col, monotonically_increasing_id()))
    partition_id = shiftright(id_col, 33)
    row_index = col(id_col).bitwiseAND(2**33 - 1)
    rows_before = F.sum("count").over(Window.orderBy("task")) - col("count")
    offsets = (
        indexed.groupBy(partition_id.alias("task"))
        .count()
        .select("task", rows_before.alias("offset"))
    )
    with_offsets = indexed.join(offsets, partition_id == offsets.task)
    return with_offsets.withColumn(
        id_col, start + offsets["offset"] + row_index
    ).select(indexed.columns)
