"""Compare table contents by checksum, without shuffling the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    lit,
    map_keys,
    map_values,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    VariantType,
)


def find_mismatched_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the `keys` whose rows differ between two tables with the same column types.

    Duplicate counts matter. Each side is aggregated to a row count and a sum of 64-bit row hashes,
    so a difference is missed only if the sums collide. Without keys, returns at most one row.
    """

    def with_signed_checksum(df: DataFrame, sign: int) -> DataFrame:
        return _hashed(df, keys).withColumns(
            {"sign": lit(sign), "checksum": col("checksum") * sign}
        )

    combined = with_signed_checksum(left, 1).union(with_signed_checksum(right, -1))
    diffs = combined.groupBy(*keys).agg(
        F.sum("sign").alias("rows"), F.sum("checksum").alias("sums")
    )
    return diffs.where("rows != 0 or sums != 0").select(*keys)


def signatures(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute a `signature` per key from the row count and the sum of the row hashes."""
    signature = concat_ws(":", count("*"), F.sum("checksum")).alias("signature")
    return _hashed(df, keys).groupBy(*keys).agg(signature)


def _hashed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    checksum = xxhash64(*_hash_inputs(col("row"), df.schema)).cast("decimal(28)")
    return df.select(*keys, struct("*").alias("row")).select(
        *keys, checksum.alias("checksum")
    )


def _hash_inputs(value: Column, data_type: DataType) -> list[Column]:
    """Expand a value into hash inputs, as Spark's hash ignores nulls, nesting and signed zeros."""
    if isinstance(data_type, StructType):
        field_inputs = (
            _hash_inputs(value[field.name], field.dataType) for field in data_type
        )
        return [value.isNull(), *(expr for exprs in field_inputs for expr in exprs)]
    if isinstance(data_type, MapType):
        key_inputs = _hash_inputs(map_keys(value), ArrayType(data_type.keyType))
        return key_inputs + _hash_inputs(
            map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        hashes = transform(
            value, lambda item: xxhash64(*_hash_inputs(item, data_type.elementType))
        )
        return [value.isNull(), array_size(value), hashes]
    if isinstance(data_type, FloatType | DoubleType):
        return [value.isNull(), value, when(value == 0, value.cast("string"))]
    return [
        value.isNull(),
        to_json(value) if isinstance(data_type, VariantType) else value,
    ]
