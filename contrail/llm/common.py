"""Shared helpers for text columns, materializing intermediate results, and Arrow batching."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, xxhash64

from contrail.operators.marks import filter_by_bitmap
from contrail.sources.scratch import materialize

T = TypeVar("T")

# The six ASCII whitespace characters, for use inside a regex character class.
ASCII_WHITESPACE = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_empty(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_id_and_text(rows: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Select the id and `text` of rows with a non-null id. Null text becomes an empty string."""
    return rows.where(isnotnull(id_column)).select(
        id_column, null_to_empty("text").alias("text")
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup for each table written within this context.

    Once a table is written, nothing is recomputed from its shuffle files. They would otherwise stay
    on the executors' disks until the next garbage collection, one copy of the corpus per step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result in shared storage and clean up its shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows)


def join_with_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Inner, left or anti join wide rows with a materialized table that matches few of them.

    A fixed-size bitmap selects the candidate rows, and only those are shuffled. `lookup_df` grows
    with the corpus, so it is never broadcast, and the query plan is the same at any scale.
    """
    key_hash = xxhash64(*keys)
    candidates_df, unmatched_df = (
        filter_by_bitmap(rows, key_hash, lookup_df.select(key_hash), is_match)
        for is_match in (True, False)
    )
    joined_df = candidates_df.join(lookup_df.hint("merge"), keys, how)
    if how == "inner":
        return joined_df
    return unmatched_df.unionByName(joined_df, allowMissingColumns=how == "left")


def values_of(column: pa.Array, step: int = 256) -> Iterator:
    """Yield the values of an Arrow column, converting only `step` to Python objects at a time."""
    for start in range(0, len(column), step):
        yield from column.slice(start, step).to_pylist()


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(*map(values_of, batch.columns))


def packed(
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Group consecutive items into batches, yielding each once its total size reaches `limit`."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a non-empty list of tuples to an Arrow record batch."""
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), schema)
    ]
    return pa.record_batch(columns, schema=schema)
