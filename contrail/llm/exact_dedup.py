"""Exact deduplication by most-significant-digit (MSD) radix partitioning.

All documents start in one group. Each pass splits the groups by their next bytes (the radix digit),
and a document is resolved once it is unique or its group has reached the end of the text. Raw bytes
are compared rather than digests, so a hash collision cannot merge two different texts.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
)

from contrail.llm.common import (
    ASCII_WHITESPACE,
    join_with_bloom_filter,
    null_to_empty,
    store,
)

# Most texts differ within their first bytes, and those with a long common prefix are mostly
# duplicates. The digit width therefore grows quickly, so even long texts need only a few passes.
_RADIX_GROWTH_FACTOR = 16
_MAX_RADIX_DIGIT_WIDTH = 1 << 20


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    return regexp_replace(text, f"[{ASCII_WHITESPACE}]+", "")


def exact_duplicates(
    documents: DataFrame, first_digit: int = 64, carried: Sequence[Column] = ()
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `carried` columns for each row.

    Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and
    blank texts form one group. Each group keeps the document with the most code points, breaking
    ties by lowest id. Repeated input rows are counted and returned individually. Rows with a null
    id are dropped. The first pass compares `first_digit` bytes, and texts of any length are
    compared in full. Other columns are ignored unless passed through as `carried` expressions.

    Large groups are counted by partial aggregation and joined to their single summary row. Both
    sides of that join are materialized, so Spark can split skewed partitions.
    """
    if first_digit < 1:
        raise ValueError("a digit has at least one byte")
    pending = documents.where(isnotnull("doc_id")).select(
        struct("doc_id", *carried).alias("row"),
        (-length(null_to_empty("text"))).alias("shortness"),
        lit(0).cast("long").alias("group"),
        remove_whitespace(null_to_empty("text")).cast("binary").alias("rest"),
    )
    resolved_dfs, width = [], first_digit
    while not (resolved_dfs and pending.isEmpty()):
        unique, grouped = _split(pending, width)
        resolved_dfs += [unique, grouped.where(isnull("rest")).select(unique.columns)]
        pending = grouped.where(isnotnull("rest")).drop("keep_id", "group_size")
        width = min(width * _RADIX_GROWTH_FACTOR, _MAX_RADIX_DIGIT_WIDTH)
    rows = reduce(DataFrame.union, resolved_dfs)
    doc_id, *extra_cols = (
        col("row")[name].alias(name) for name in rows.select("row.*").columns
    )
    is_kept = (col("row.doc_id") == col("keep_id")).alias("kept")
    return rows.select(doc_id, "keep_id", "group_size", is_kept, *extra_cols)


def _split(pending: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Run one radix pass, returning results for unique texts and new groups for the other rows.

    Unique texts are identified from the digit counts, so their full text is never shuffled. For
    the other rows, `rest` is the suffix after the digit, or null if the group's text is exhausted.
    """
    digits = pending.withColumn("digit", substring("rest", 1, width))
    best_row = F.min(struct("shortness", "row"))["row"].alias("best")
    groups = digits.groupBy("group", "digit").agg(
        best_row, count("*").alias("group_size")
    )
    is_shared = col("group_size") > 1
    key_cols = {
        "digit": when(is_shared, col("digit")),
        "part": monotonically_increasing_id(),
    }
    groups = store(groups.withColumns(key_cols)).withColumn(
        "keep_id", col("best.doc_id")
    )

    unique = groups.where(~is_shared).selectExpr("best as row", "keep_id", "group_size")
    suffix = when(length("digit") == width, substr("rest", lit(width + 1))).alias(
        "rest"
    )
    grouped = join_with_bloom_filter(
        digits, groups.where(is_shared), ["group", "digit"]
    ).select(
        "row", "shortness", col("part").alias("group"), suffix, "keep_id", "group_size"
    )
    return unique, store(grouped)
