"""Column-level and file-level profiling of stored data."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    isnan,
    lit,
    size,
    trim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    NumericType,
    StringType,
)

from contrail.functions.bits import bit_mask, word_index
from contrail.functions.numbers import nan_to_null, sum_or_zero
from contrail.naming import RAW_PREFIX, SUFFIX
from contrail.sources.literals import create_string_df
from contrail.sources.scratch import checkpoint


def _is_empty_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, FractionalType):
        return isnan(value)
    if isinstance(data_type, StringType):
        return trim(value) == ""
    if isinstance(data_type, ArrayType):
        return size(value) == 0
    return lit(False)


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the null count, empty count, exact distinct count and numeric range of each column.

    Empty values (`hollow_rows`) are NaN, blank strings and empty arrays. Columns of the same type
    are unpivoted together, so each is read once and only its distinct values are shuffled.
    """
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[df.schema[name].dataType].append(name)

    def summarize_values(data_type: DataType, names: list[str]) -> DataFrame:
        value, frequency = col("value"), col("count")
        numeric_value = value if isinstance(data_type, NumericType) else lit(None)
        by_value = df.unpivot([], names, "column_name", "value").groupBy(
            "column_name", "value"
        )
        return by_value.count().select(
            "column_name",
            when(value.isNull(), frequency).alias("nulls"),
            when(_is_empty_value(value, data_type), frequency).alias("hollows"),
            value.isNotNull().alias("is_value"),
            nan_to_null(numeric_value.cast("double")).alias("number"),
        )

    # Ensures every column appears in the result even when the input is empty.
    column_names_df = create_string_df(df.sparkSession, "column_name", columns)
    summaries = [
        summarize_values(data_type, names)
        for data_type, names in columns_by_type.items()
    ]
    return (
        reduce(DataFrame.unionByName, summaries)
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero("nulls").alias("null_rows"),
            sum_or_zero("hollows").alias("hollow_rows"),
            count_if("is_value").alias("distinct_values"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )


def catalog_files(file_rows: DataFrame) -> DataFrame:
    """Return one row per `file_name` in a raw folder, identifying snapshot files by name only."""
    file_name = col("file_name")
    bitmaps = file_rows.groupBy(file_name, word_index("state_pos")).agg(
        count("*").alias("rows"),
        bit_or(bit_mask("state_pos")).alias("seen"),
        F.min("last_contact").alias("first"),
        F.max("last_contact").alias("last"),
    )
    file_stats = checkpoint(
        bitmaps.groupBy(file_name).agg(
            (file_name.startswith(RAW_PREFIX) & file_name.endswith(SUFFIX)).alias(
                "is_snapshot"
            ),
            F.sum("rows").alias("row_count"),
            F.sum(bit_count("seen")).alias("distinct_rows"),
            F.min("first").alias("first_contact"),
            F.max("last").alias("last_contact"),
        )
    )
    latest_file = file_stats.where("is_snapshot").agg(F.max("file_name")).first()[0]
    return file_stats.withColumn("is_latest", file_name.eqNullSafe(lit(latest_file)))
