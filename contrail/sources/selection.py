"""The set of snapshots a job processes, represented as a table.

A daily run touches a few snapshots, while a backfill covers the full history. Jobs pass tables to
each other in both cases. A small table is collected to the driver, so that only its directories are
listed. A large table prunes partitions through a join, and only its key statistics are collected.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, isnotnull

from contrail.functions.times import is_in_snapshots
from contrail.naming import checked_snapshot_id, snapshot_id_glob
from contrail.sources.files import FileSystem, GlobMatches, join, escape_glob
from contrail.sources.literals import create_string_df
from contrail.sources.scratch import materialize, create_scratch_folder

# A table counts as small up to this many rows, unless the session config overrides the limit.
SMALL_TABLE_SETTING = "spark.contrail.shortTableRows"
SMALL_TABLE_ROWS = 500

# Use a broadcast join for up to this many keys, and a shuffle join above that.
_MAX_BROADCAST_KEYS = 1_000_000
_MAX_DISPLAYED_IDS = 5


def get_small_table_limit(spark: SparkSession) -> int:
    """Return the maximum row count of a small table."""
    return int(spark.conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_ROWS)))


def collect_if_small(table: DataFrame) -> list[Row] | None:
    """Collect all rows if the table is small, otherwise return None."""
    limit = get_small_table_limit(table.sparkSession)
    rows = table.take(limit + 1)
    return rows if len(rows) <= limit else None


def inline_if_small(stored_df: DataFrame) -> DataFrame:
    """Inline a stored table as a local relation if it is small, so that reading it starts no job."""
    spark = stored_df.sparkSession
    limit = get_small_table_limit(stored_df.sparkSession)
    rows = stored_df._jdf.coalesce(1).takeAsList(limit + 1)
    if rows.size() > limit:
        return stored_df
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows, stored_df._jdf.schema()), spark
    )


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize a result with one row per snapshot or file for reuse, inlining it if small."""
    return inline_if_small(materialize(df))


def iter_rows(table: DataFrame) -> Iterator[Row]:
    """Iterate over rows on the driver, e.g. for file system calls or printing.

    Large tables are fetched one partition at a time.
    """
    rows = collect_if_small(table)
    return table.toLocalIterator() if rows is None else iter(rows)


def create_locations_df(spark: SparkSession, matches: GlobMatches) -> DataFrame:
    """Create a DataFrame with the `location` of each glob match."""
    if len(matches) <= get_small_table_limit(spark):
        return create_string_df(spark, "location", matches.locations())
    listing_path = join(create_scratch_folder(spark, "listing"), "locations")
    with FileSystem(spark, listing_path).creating(listing_path) as stream:
        matches.write_to(stream)
    return spark.read.text(escape_glob(listing_path), lineSep="\0").toDF("location")


def get_key_stats(keys_df: DataFrame) -> Row:
    """Return the count (`size`), min (`least`) and max (`greatest`) of a one-column DataFrame."""
    (key,) = keys_df.columns
    stats_df = keys_df.agg(count("*"), F.min(key), F.max(key))
    return stats_df.toDF("size", "least", "greatest").first()


def prune_by_keys(df: DataFrame, keys_df: DataFrame, key_stats: Row) -> DataFrame:
    """Semi-join `df` with `keys_df`. If the key is a partition column, skip all other partitions.

    The range filter prunes partitions at planning time and triggers dynamic partition pruning.
    """
    (key,) = keys_df.columns
    keys_df = keys_df.where(col(key).between(key_stats.least, key_stats.greatest))
    return df.join(
        broadcast(keys_df) if key_stats.size <= _MAX_BROADCAST_KEYS else keys_df,
        key,
        "semi",
    )


class Selection:
    """A set of snapshots, backed by a table that is unique on `snapshot_id` and cheap to reread."""

    def __init__(self, table: DataFrame):
        self.spark = table.sparkSession
        self.table = table.select("snapshot_id").where(isnotnull("snapshot_id"))

    @classmethod
    def of(cls, spark: SparkSession, snapshots: "Chosen") -> "Selection":
        """Create a selection from a list or table of snapshot ids, removing duplicates."""
        if isinstance(snapshots, Selection):
            return snapshots
        if isinstance(snapshots, DataFrame):
            return cls(materialize_result(snapshots.select("snapshot_id").distinct()))
        ids = sorted(set(map(checked_snapshot_id, snapshots)))
        if len(ids) > get_small_table_limit(spark):
            return cls(create_string_df(spark, "snapshot_id", ids))
        return _ExplicitSelection(spark, ids)

    @cached_property
    def few(self) -> list[str] | None:
        """The sorted ids if the table is small, otherwise None."""
        rows = collect_if_small(self.table)
        return (
            None
            if rows is None
            else sorted(checked_snapshot_id(id_) for (id_,) in rows)
        )

    @cached_property
    def _extent(self) -> Row:
        return get_key_stats(self.table)

    def __len__(self) -> int:
        return self._extent.size if self.few is None else len(self.few)

    def __bool__(self) -> bool:
        return self.few != []

    def __iter__(self) -> Iterator[str]:
        if self.few is not None:
            return iter(self.few)
        return (id_ for (id_,) in self.table.orderBy("snapshot_id").toLocalIterator())

    def __str__(self) -> str:
        first_ids = self.few or [
            id_ for (id_,) in self.table.orderBy("snapshot_id").take(_MAX_DISPLAYED_IDS)
        ]
        num_omitted = len(self) - _MAX_DISPLAYED_IDS
        return ", ".join(first_ids[:_MAX_DISPLAYED_IDS]) + (
            f" and {num_omitted} more" if num_omitted > 0 else ""
        )

    def __and__(self, other: "Selection") -> "Selection":
        return self and other and self._combined(other, set.intersection, "semi")

    def __or__(self, other: "Selection") -> "Selection":
        return (
            self._combined(other, set.union, "full")
            if self and other
            else self or other
        )

    def __sub__(self, other: "Selection") -> "Selection":
        return self._combined(other, set.difference, "anti") if self and other else self

    def where(self, condition: Column) -> "Selection":
        """Filter the selection by a condition on `snapshot_id`."""
        return Selection(self.table.where(condition))

    def latest(self) -> str | None:
        """Return the latest snapshot id, or None if the selection is empty."""
        return (
            self._extent.greatest if self.few is None else max(self.few, default=None)
        )

    def glob(self) -> str:
        """Return a glob for these ids. For a large table it matches all with their date prefix."""
        if self.few is not None:
            return "{" + ",".join(self.few) + "}"
        bounds = map(checked_snapshot_id, (self._extent.least, self._extent.greatest))
        return snapshot_id_glob(os.path.commonprefix([id_[:8] for id_ in bounds]))

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the selected snapshots."""
        if self.few is not None:
            return df.where(is_in_snapshots(self.few))
        return prune_by_keys(df, self.table, self._extent).select(df.columns)

    def _combined(
        self, other: "Selection", set_op: Callable, join_type: str
    ) -> "Selection":
        if self.few is None or other.few is None:
            return Selection(
                materialize_result(
                    self.table.join(other.table, "snapshot_id", join_type)
                )
            )
        return Selection.of(self.spark, set_op(set(self.few), other.few))


class _ExplicitSelection(Selection):
    """A small selection of known ids. Its table is created lazily, only when a join needs it."""

    def __init__(self, spark: SparkSession, ids: list[str]):
        self.spark = spark
        self.few = ids

    @cached_property
    def table(self) -> DataFrame:
        return create_string_df(self.spark, "snapshot_id", self.few)


SelectionLike = Selection | DataFrame | Iterable[str]
