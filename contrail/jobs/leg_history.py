"""SCD Type 2 history of flight legs, with validity intervals for point-in-time queries."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    isnull,
    lead,
    least,
    lit,
    max_by,
    struct,
    when,
)

from contrail.functions.numbers import floor_div
from contrail.operators.legs import leg_bucket
from contrail.operators.skew import apply_with_skew_split, deduplicate_by_key
from contrail.schemas import FLIGHT_LEGS
from contrail.sources.merge_table import MergeTable

_KEY_COLUMNS = ["leg_id", "revision"]
_ATTRIBUTE_COLUMNS = [
    name
    for name in FLIGHT_LEGS.fieldNames()
    if name not in (*_KEY_COLUMNS, "updated_at")
]

# Skewed legs are processed in blocks of this many revisions.
_REVISIONS_PER_BLOCK = 2**16


def merge_leg_history(revisions: DataFrame, table: MergeTable) -> None:
    """Merge a load's revisions into the history and recompute the affected legs' intervals.

    Loads may arrive out of order or be replayed. An interrupted load leaves the history unchanged.
    """

    def merge_versions(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        leg_ids = updates_df.select("leg_id").distinct()
        affected_df, unaffected_df = (
            existing_df.join(leg_ids, "leg_id", how) for how in ("semi", "anti")
        )
        return unaffected_df.unionByName(
            with_validity_intervals(affected_df.unionByName(updates_df))
        )

    derived_col_types = {
        "valid_to": "timestamp",
        "is_current": "boolean",
        "changed": "string",
    }
    new_versions = revisions.select(
        *_KEY_COLUMNS,
        col("updated_at").alias("valid_from"),
        *(
            lit(None).cast(dtype).alias(name)
            for name, dtype in derived_col_types.items()
        ),
        *_ATTRIBUTE_COLUMNS,
    )
    table.merge(
        new_versions, merge_versions, "revisions", table.version(), leg_bucket()
    )


def get_legs_as_of(table: MergeTable, as_of: datetime) -> DataFrame:
    """Return the version of each leg that was valid at `as_of`, with the revision columns."""
    is_expired = coalesce(col("valid_to") <= as_of, lit(False))
    valid_df = table.read().where((col("valid_from") <= as_of) & ~is_expired)
    return valid_df.select(
        *_KEY_COLUMNS, col("valid_from").alias("updated_at"), *_ATTRIBUTE_COLUMNS
    )


def with_validity_intervals(versions: DataFrame) -> DataFrame:
    """Deduplicate versions by leg and revision, and derive validity intervals from `valid_from`.

    `valid_to` is the earliest `valid_from` among the leg's higher revisions, so a version that was
    superseded before it started is never valid. `changed` lists the columns that differ from the
    nearest lower revision, and is null for the lowest.
    """
    attributes = struct(*_ATTRIBUTE_COLUMNS)

    def add_intervals(
        df: DataFrame,
        keys: list[str],
        prev_block_attrs: Column,
        later_blocks_start: Column,
    ) -> DataFrame:
        revision_window = Window.partitionBy(keys).orderBy(desc("revision"))
        higher_revisions = revision_window.rowsBetween(Window.unboundedPreceding, -1)
        previous = col("previous")
        changed_cols = (
            when(~previous[name].eqNullSafe(col(name)), name)
            for name in _ATTRIBUTE_COLUMNS
        )
        return df.withColumns(
            {
                "valid_to": least(
                    F.min("valid_from").over(higher_revisions), later_blocks_start
                ),
                "previous": coalesce(
                    lead(attributes).over(revision_window), prev_block_attrs
                ),
            }
        ).select(
            *_KEY_COLUMNS,
            "valid_from",
            "valid_to",
            isnull("valid_to").alias("is_current"),
            when(previous.isNotNull(), concat_ws(",", *changed_cols)).alias("changed"),
            *_ATTRIBUTE_COLUMNS,
        )

    def process_regular_keys(df: DataFrame) -> DataFrame:
        deduplicated_df = deduplicate_by_key(df.repartition("leg_id"), _KEY_COLUMNS)
        return add_intervals(deduplicated_df, ["leg_id"], lit(None), lit(None))

    def process_skewed_keys(df: DataFrame) -> DataFrame:
        block_keys = ["leg_id", "block"]
        df = deduplicate_by_key(df, _KEY_COLUMNS)
        df = df.withColumn("block", floor_div("revision", _REVISIONS_PER_BLOCK))
        block_window = Window.partitionBy("leg_id").orderBy(desc("block"))
        later_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
        block_boundaries = df.groupBy(block_keys).agg(
            lead(max_by(attributes, "revision")).over(block_window).alias("before"),
            F.min(F.min("valid_from")).over(later_blocks).alias("after"),
        )
        return add_intervals(
            df.join(block_boundaries, block_keys),
            block_keys,
            col("before"),
            col("after"),
        )

    return apply_with_skew_split(
        versions.select(*_KEY_COLUMNS, "valid_from", *_ATTRIBUTE_COLUMNS),
        ["leg_id"],
        process_regular_keys,
        process_skewed_keys,
    )
