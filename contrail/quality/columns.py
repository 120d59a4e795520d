"""Detect schema drift across a dataset's part files and report how publishing would resolve it."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when
from pyspark.sql.types import DataType

from contrail.operators.widening import (
    column_named,
    resolve_column_types,
    loses_precision,
)
from contrail.sources.parts import find_part_files

KEPT = "kept"
CONVERTED = "converted"
ABSENT = "absent"
CONFLICT = "conflict"


def detect_schema_drift(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Return one row per `column_name` and `stored_type` in a Parquet file or directory.

    `published_type` is the widened type that fits all of the column's values, or null if none
    exists. In that case `fate` is `conflict`; otherwise it is `kept` or `converted`. Part files
    missing the column get a row with a null stored type and a `fate` of `absent`. For the matching
    part files, each row reports `row_count`, `filled_rows` (non-null values), `rounded_rows`
    (integers that lose precision as doubles) and `first_file` (the first by name with a value).

    Unlike reading the dataset, this continues past type conflicts, so one run reports them all.
    Each task emits a single row of counts. Raises DamagedParts if a part file is corrupt.
    """
    scans = find_part_files(spark, dataset_path).scans()
    published_types = resolve_column_types(scans)
    counts = reduce(
        DataFrame.union, (_compute_column_counts(df, published_types) for df in scans)
    )
    return counts.groupBy("column_name", "stored_type", "published_type", "fate").agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "filled_rows", "rounded_rows")
        ),
        F.min("first_file").alias("first_file"),
    )


def _compute_column_counts(
    df: DataFrame, published_types: dict[str, DataType | None]
) -> DataFrame:
    """Compute per-column counts in a single aggregation over part files that share a schema."""
    fields = {field.name.lower(): field for field in df.schema}

    def build_column_stats(name: str, published_type: DataType | None) -> Column:
        field = fields.get(name.lower())
        value, stored_type = (
            (column_named(field.name), field.dataType) if field else (lit(None), None)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(_type_name(stored_type)).cast("string").alias("stored_type"),
            lit(_type_name(published_type)).cast("string").alias("published_type"),
            lit(_conversion_status(stored_type, published_type)).alias("fate"),
            count("*").alias("row_count"),
            count(value).alias("filled_rows"),
            count_if(loses_precision(value, stored_type, published_type)).alias(
                "rounded_rows"
            ),
            F.min(when(value.isNotNull(), col("_metadata.file_path"))).alias(
                "first_file"
            ),
        )

    column_stats = array(
        *(
            build_column_stats(name, data_type)
            for name, data_type in published_types.items()
        )
    )
    return df.agg(column_stats.alias("columns")).select(inline("columns"))


def _type_name(data_type: DataType | None) -> str | None:
    return None if data_type is None else data_type.simpleString()


def _conversion_status(
    stored_type: DataType | None, published_type: DataType | None
) -> str:
    if stored_type is None:
        return ABSENT
    if published_type is None:
        return CONFLICT
    return KEPT if _type_name(stored_type) == _type_name(published_type) else CONVERTED
