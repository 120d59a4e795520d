"""Hive-style partitioned tables (`<column>=<value>`) that read back exactly as they were written.

Spark infers partition column types from folder names, so the squawk 0100 comes back as the number
100, and it moves partition columns to the end. It also writes empty strings as null. This module
stores the schema alongside the data, and rejects values that a folder name can't represent.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, raise_error, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StringType,
    StructType,
)

from contrail.sources.files import FileSystem, join, escape_glob
from contrail.sources.parts import NULL_PARTITION

_LAYOUT_FILE = "_layout.json"
# Types whose values have a single string representation, regardless of the session time zone.
_PARTITION_COLUMN_TYPES = StringType, IntegralType, BooleanType, DateType


class PartitionedTable:
    """A write-once Parquet table, optionally partitioned."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._fs = FileSystem(spark, folder)

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write the table to a new folder. Unpartitioned writes need no shuffle.

        Partitioned writes are rebalanced to avoid small files and split large partitions across tasks.
        """
        if not partition_by:
            return df.write.parquet(self._folder)
        _validate_partition_columns(df.schema, partition_by)
        string_cols = [
            name
            for name, dtype in df.dtypes
            if name in partition_by and dtype == "string"
        ]
        validated_df = df.withColumns(
            {name: _validate_partition_value(name) for name in string_cols}
        )
        rebalanced_df = validated_df.hint("rebalance", *partition_by)
        rebalanced_df.write.parquet(self._folder, partitionBy=list(partition_by))
        layout = {
            "schema": df.schema.toNullable().jsonValue(),
            "partitions": list(partition_by),
        }
        self._fs.create_json(self._folder, _LAYOUT_FILE, layout)

    def read(self) -> DataFrame:
        """Read the table. Filters on partition columns benefit from partition pruning."""
        if not (layout := self._layout()):
            return self._spark.read.parquet(escape_glob(self._folder))
        schema = StructType.fromJson(layout["schema"])
        return (
            self._spark.read.schema(schema)
            .parquet(escape_glob(self._folder))
            .to(schema)
        )

    def partition_columns(self) -> list[str]:
        """Return the partition columns, outermost first."""
        return self._layout().get("partitions", [])

    def _layout(self) -> dict:
        layout_path = join(self._folder, _LAYOUT_FILE)
        return self._fs.read_json(layout_path) if self._fs.exists(layout_path) else {}


def _validate_partition_columns(
    schema: StructType, partition_by: Sequence[str]
) -> None:
    for name in partition_by:
        if name not in schema.names:
            raise ValueError(f"no column {name} to partition by")
        dtype = schema[name].dataType
        if not (
            re.fullmatch(r"[A-Za-z]\w*", name)
            and isinstance(dtype, _PARTITION_COLUMN_TYPES)
        ):
            raise ValueError(
                f"the {dtype.simpleString()} column {name} can't name folders"
            )
    if not len(partition_by) == len(set(partition_by)) < len(schema):
        raise ValueError(
            "partition columns have to differ, and leave a column for the files"
        )


def _validate_partition_value(column: str) -> Column:
    error_message = format_string(
        f"a folder for {column} = '%s' would read as null", column
    )
    return when(
        col(column).isin("", NULL_PARTITION), raise_error(error_message)
    ).otherwise(col(column))
