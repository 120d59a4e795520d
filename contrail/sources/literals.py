"""Small DataFrames built in the JVM, since passing rows to `createDataFrame` starts Python workers."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, lit
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune joins against it."""
    return spark.createDataFrame([], schema).limit(0)


def create_string_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a small list of strings."""
    values_array = from_json(lit(json.dumps(list(values))), "array<string>")
    return spark.range(1, numPartitions=1).select(explode(values_array).alias(column))
