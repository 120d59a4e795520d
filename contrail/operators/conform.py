"""Conform data with per-file inferred types to the declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    IntegralType,
    StructType,
)

from contrail.functions.times import extract_snapshot_id
from contrail.naming import RAW_PREFIX
from contrail.schemas import RAW_STATES


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(target_type, ArrayType) and not isinstance(source_type, ArrayType):
        # An all-null array column was written with a non-array type.
        return lit(None).cast(target_type)
    if isinstance(target_type, IntegralType) and isinstance(
        source_type, FractionalType
    ):
        # try_cast alone would clamp 2**63 to the maximum bigint instead of returning null.
        return when(value < 2.0**63, value.try_cast(target_type))
    return value.try_cast(target_type)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` and cast them to its types.

    Integer casts truncate fractions, and values that cannot be cast become null.
    Raises ValueError if a column is missing.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    missing = [name for name in schema.fieldNames() if name not in source_types]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    cast_exprs = {
        field.name: _cast_value(
            col(field.name), source_types[field.name], field.dataType
        )
        for field in schema
    }
    return df.withColumns(cast_exprs).select(schema.fieldNames())


def conform_legacy(legacy_df: DataFrame) -> DataFrame:
    """Conform legacy rows to `RAW_STATES`, dropping those with no snapshot id in `file_name`."""
    snapshot_df = legacy_df.withColumn(
        "snapshot_id", extract_snapshot_id("file_name", RAW_PREFIX)
    )
    return conform_to_schema(snapshot_df.where(isnotnull("snapshot_id")), RAW_STATES)
