"""Find frequent values (heavy hitters) in a single pass with bounded memory."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

# The sketch's count error is at most about 3.5 * row count / sketch size, so this many
# counters per possible frequent value keep the error below half the threshold.
_COUNTERS_PER_VALUE = 10

# Pre-merge the partition sketches in this many groups so that no single task receives them all.
_MERGE_GROUPS = 128


def find_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Find every non-null `value` with at least `min_share` of the rows, and none below half that.

    Returns `value`, `rows_estimate` and the exact `total_rows`, for at most 2 / `min_share` values.
    """
    max_values = math.ceil(1 / min_share)
    num_counters = lit(_COUNTERS_PER_VALUE * max_values)
    sketch = call_function("approx_top_k_accumulate", col("value"), num_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), num_counters)
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(2 * max_values))
    return (
        df.select(value.alias("value"))
        .where(isnotnull("value"))
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy(lit(True).alias("has_rows"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(inline(top_k).alias("value", "rows_estimate"), "total_rows")
        .where(col("rows_estimate") * max_values >= col("total_rows"))
    )
