"""Erasure job: delete all rows of given aircraft from the zones and the lake, including old copies.

A column-pruned scan finds the files that contain matching rows. Only those files are rewritten,
preserving their names, columns and the order of the remaining rows. The erasure list is broadcast
to avoid shuffling the data. The plan is persisted first, so the next run can resume an interrupted
one and the erasure log counts each row exactly once.

No other job may write to the stores concurrently, and a read that overlaps a rewrite may need to
be retried. Rejected responses and tables derived from the stores are not covered.
"""

import logging
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    lit,
    nullif,
    regexp_extract,
    rlike,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import StructType

from contrail.jobs.locations import Locations
from contrail.naming import RAW_PREFIX, SNAPSHOT_ID_PATTERN, SUFFIX
from contrail.schemas import ERASURES
from contrail.sources import files
from contrail.sources.files import (
    STAGING_PREFIX,
    SUPERSEDED_FOLDER,
    FileSystem,
    join,
    escape_glob,
)
from contrail.sources.lake import Lake, PublishedSnapshots
from contrail.sources.layered_table import LayeredTable
from contrail.sources.literals import create_empty_df
from contrail.sources.parts import PartFiles, read_part_files
from contrail.sources.scratch import materialize
from contrail.sources.selection import Selection, iter_rows, materialize_result
from contrail.sources.tuning import small_scan_partitions
from contrail.sources.versions import CURRENT, extract_copy_label
from contrail.sources.zones import Zone, open_processed_zone, open_raw_zone

log = logging.getLogger(__name__)

# Directories that readers skip: archived files and leftovers from interrupted writes.
_HIDDEN_DIR_PATTERNS = (
    SUPERSEDED_FOLDER,
    "_temporary",
    f"{STAGING_PREFIX}*",
    f"{STAGING_PREFIX}*/_temporary",
    ".spark-staging-*",
    ".spark-staging-*/_temporary",
)
# Matches the prefix before the snapshot ID in a file path.
_SNAPSHOT_ID_PREFIX_PATTERN = f"(?:/snapshot_id=|{RAW_PREFIX})"
# Maximum number of files rewritten per job, which bounds the extra storage used for staging.
_FILE_BATCH_SIZE = 5000
# Broadcast up to this many addresses; longer lists use a shuffle join.
_MAX_BROADCAST_ADDRESSES = 1_000_000

# Total row count and number of rows to erase, per file and snapshot.
_FILE_STATS_SCHEMA = (
    "store string, scan int, file string, snapshot_id string, is_current boolean,"
    " rows long, listed_rows long"
)


@dataclass(frozen=True)
class _SnapshotStore:
    """A named snapshot store, with the glob pattern that matches its entries in its folder."""

    name: str
    snapshots: Zone | PublishedSnapshots
    entries: str = ""

    def scans(self) -> list[tuple[DataFrame, bool]]:
        """Return `(df, is_hidden)` pairs for all files with `icao24`, grouped by schema."""
        spark = self.snapshots.spark
        folder = self.snapshots.folder
        fs, scans = FileSystem(spark, folder), []
        for names, is_hidden in [([self.entries], False), (_HIDDEN_DIR_PATTERNS, True)]:
            patterns = [join(escape_glob(folder), name) for name in names]
            patterns = [pattern for pattern in patterns if fs.matching(pattern)]
            if patterns and (parts := PartFiles(spark, patterns)):
                scans += [
                    (df, is_hidden) for df in parts.scans() if _has_column(df, "icao24")
                ]
        return scans

    def census(
        self, scans: list[tuple[DataFrame, bool]], addresses: DataFrame
    ) -> DataFrame:
        """Compute per-file row counts, reading only `icao24` and, if present, `snapshot_id`."""
        stats_dfs = [create_empty_df(addresses.sparkSession, _FILE_STATS_SCHEMA)]
        path_id = regexp_extract(
            "file", f".*{_SNAPSHOT_ID_PREFIX_PATTERN}({SNAPSHOT_ID_PATTERN})", 1
        )
        snapshot_id = coalesce("id", nullif(path_id, lit("")))
        for scan_index, (df, is_hidden) in enumerate(scans):
            id_col = col("snapshot_id") if _has_column(df, "snapshot_id") else lit(None)
            pruned_df = df.select(
                _file_path().alias("file"), id_col.cast("string").alias("id"), "icao24"
            )
            counts = (
                pruned_df.join(addresses, _matches_erasure_list(addresses), "left")
                .groupBy("file", "id")
                .agg(count("*").alias("rows"), count("address").alias("listed_rows"))
            )
            file_cols = (
                lit(self.name),
                lit(scan_index),
                "file",
                snapshot_id,
                lit(not is_hidden),
            )
            stats_dfs.append(counts.select(*file_cols, "rows", "listed_rows"))
        return self._by_manifest(reduce(DataFrame.union, stats_dfs))

    def rewrite(
        self,
        affected_files: list[Row],
        schema: StructType,
        addresses: DataFrame,
        gather: bool,
    ) -> None:
        """Rewrite files that share a schema without the listed aircraft, using one task per file.

        With `gather`, rows are repartitioned by source file, which requires a shuffle. Otherwise
        the task that reads a file also writes it, and only files whose row groups were split
        across tasks are retried with `gather`.
        """
        spark = self.snapshots.spark
        folder = self.snapshots.folder
        fs, split_files = FileSystem(spark, folder), []
        df = read_part_files(
            spark, (escape_glob(unquote(uri)) for uri, _ in affected_files), schema
        )
        lineage_cols = {
            "_source": sha2(_file_path(), 256),
            "_place": col("_metadata.row_index"),
        }
        if isinstance(self.snapshots, Zone) and not _has_column(df, "state_pos"):
            # Legacy files derive `state_pos` from the row index, which the rewrite will change.
            lineage_cols["state_pos"] = lineage_cols["_place"].cast("int")
        retained_df = df.withColumns(lineage_cols).join(
            addresses, _matches_erasure_list(addresses), "anti"
        )
        retained_df = retained_df.repartition("_source") if gather else retained_df
        retained_df = retained_df.sortWithinPartitions("_source", "_place").drop(
            "_place"
        )
        with small_scan_partitions(spark), fs.temporary_folder(
            folder, STAGING_PREFIX
        ) as staging:
            writer = retained_df.write.option("maxRecordsPerFile", 0)
            writer.parquet(join(staging, "kept"), partitionBy="_source")
            if not all(rows_left for _, rows_left in affected_files):
                retained_df.drop("_source").limit(0).write.parquet(
                    join(staging, "none")
                )

            def replace_file(file: Row) -> None:
                uri, rows_left = file
                partition_dir = f"_source={sha256(uri.encode()).hexdigest()}"
                if rows_left:
                    parts = _list_part_files(fs, join(staging, "kept", partition_dir))
                    if len(parts) > 1 and not gather:
                        split_files.append(file)
                        return
                    (part,) = parts
                else:
                    (empty_part,) = _list_part_files(fs, join(staging, "none"))
                    fs.copy(empty_part, part := join(staging, partition_dir))
                fs.move(part, _get_staging_path(unquote(uri)))
                fs.update_file(unquote(uri), _get_staging_path(unquote(uri)))

            files.run_concurrently(replace_file, affected_files)
        if split_files:
            self.rewrite(split_files, schema, addresses, gather=True)

    def finish_updates(self, affected_files: Iterable[Row]) -> None:
        """Complete any updates to these files that an interrupted run left pending."""
        fs = FileSystem(self.snapshots.spark, self.snapshots.folder)

        def finish_update(path: str) -> None:
            if fs.exists(_get_staging_path(path)):
                fs.update_file(path, _get_staging_path(path))

        files.run_concurrently(
            finish_update, (unquote(uri) for uri, _ in affected_files)
        )

    def _by_manifest(self, file_stats: DataFrame) -> DataFrame:
        if isinstance(self.snapshots, Zone):
            return file_stats
        version_states = self.snapshots.entries.versions().select("copy", "state")
        joined_df = file_stats.join(
            version_states, extract_copy_label("file") == col("copy"), "left"
        )
        is_current = col("is_current") & col("state").eqNullSafe(CURRENT)
        return joined_df.withColumn("is_current", is_current).select(file_stats.columns)


def read_erasure_log(spark: SparkSession, locations: Locations) -> DataFrame:
    """Return the number of rows deleted by each completed erasure, per store and snapshot."""
    return _record(spark, locations).read(ERASURES)


def run_erasure(aircraft_df: DataFrame, locations: Locations) -> DataFrame:
    """Erase the aircraft listed in the `icao24` column and return the new erasure log entries.

    The stores are `raw`, `processed`, `lake_raw` and `lake_processed`, which includes published
    datasets. Addresses must match exactly, nulls are ignored, and the list itself is not retained.
    A snapshot that loses all its rows is withdrawn. If there is nothing to erase, nothing is written.
    """
    spark = aircraft_df.sparkSession
    lake = Lake(spark, locations.lake, locations.container)
    stores = [
        _SnapshotStore("raw", open_raw_zone(spark, locations.raw)),
        _SnapshotStore("processed", open_processed_zone(spark, locations.processed)),
        _SnapshotStore("lake_raw", lake.raw, f"{RAW_PREFIX}*"),
        _SnapshotStore("lake_processed", lake.processed),
    ]
    addresses = aircraft_df.select(col("icao24").cast("string").alias("address"))
    addresses, erasure_log = materialize(addresses.dropna().distinct()), _record(
        spark, locations
    )
    needs_shuffle = addresses.count() > _MAX_BROADCAST_ADDRESSES
    addresses = addresses if needs_shuffle else broadcast(addresses)

    pending_plan = _read_pending_plan(erasure_log)
    for store in stores:
        store.finish_updates(
            _iter_store_files(store, _get_files_to_rewrite(pending_plan))
        )
    scans = {store.name: store.scans() for store in stores}
    file_stats = (store.census(scans[store.name], addresses) for store in stores)
    file_stats = materialize(reduce(DataFrame.union, file_stats))

    # A file already rewritten by an interrupted run has fewer rows than that run's plan recorded.
    current_counts = file_stats.select(
        struct("file", "snapshot_id", "rows").alias("again")
    )
    is_unchanged = struct("file", "snapshot_id", "rows") == col("again")
    plan = file_stats.where("listed_rows > 0").union(
        pending_plan.join(current_counts, is_unchanged, "anti")
    )
    if plan.isEmpty():
        return create_empty_df(spark, ERASURES)
    plan = _commit_plan(erasure_log, plan)

    files_to_rewrite = materialize(_get_files_to_rewrite(file_stats))
    for store in stores:
        for scan_index, (df, _) in enumerate(scans[store.name]):
            affected_files = _iter_store_files(
                store, files_to_rewrite.where(col("scan") == scan_index)
            )
            for batch in files.in_batches(affected_files, _FILE_BATCH_SIZE):
                store.rewrite(batch, df.schema, addresses, gather=needs_shuffle)
    emptied_snapshots = _find_emptied_snapshots(plan, file_stats)
    for store in stores:
        store.snapshots.withdraw(
            Selection(emptied_snapshots.where(col("store") == store.name))
        )
    return _commit_counts(erasure_log, plan)


def _record(spark: SparkSession, locations: Locations) -> LayeredTable:
    return LayeredTable(spark, join(locations.state, "erasures"), lambda df: df)


def _read_pending_plan(erasure_log: LayeredTable) -> DataFrame:
    if (plan_name := erasure_log.notes.get("plan")) is None:
        return create_empty_df(erasure_log.spark, _FILE_STATS_SCHEMA)
    return erasure_log.spark.read.schema(_FILE_STATS_SCHEMA).parquet(
        escape_glob(join(erasure_log.folder, plan_name))
    )


def _commit_plan(erasure_log: LayeredTable, plan: DataFrame) -> DataFrame:
    plan_name = f"plan-{uuid.uuid4().hex[:12]}"
    plan.write.parquet(join(erasure_log.folder, plan_name))
    erasure_log.append(None, plan=plan_name)
    return _read_pending_plan(erasure_log)


def _commit_counts(erasure_log: LayeredTable, plan: DataFrame) -> DataFrame:
    def sum_erased_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("listed_rows")).otherwise(0))

    erasure_id = erasure_log.notes.get("finished", 0) + 1
    counts = plan.groupBy("store", "snapshot_id").agg(
        sum_erased_rows(col("is_current")).alias("erased_rows"),
        sum_erased_rows(~col("is_current")).alias("erased_from_old_copies"),
    )
    counts = counts.withColumns(
        {"erasure": lit(erasure_id), "finished_at": current_timestamp()}
    )
    counts = materialize(counts.to(ERASURES))
    erasure_log.append(counts, plan=None, finished=erasure_id)
    log.info("erasure %d has finished", erasure_id)
    return counts


def _get_files_to_rewrite(file_stats: DataFrame) -> DataFrame:
    """Return `store`, `scan`, `file` and `rows_left` for each file that has rows to erase."""
    totals = file_stats.groupBy("store", "scan", "file")
    totals = totals.agg(
        F.sum("rows").alias("rows"), F.sum("listed_rows").alias("listed_rows")
    )
    rows_left = (col("rows") - col("listed_rows")).alias("rows_left")
    return totals.where("listed_rows > 0").select("store", "scan", "file", rows_left)


def _iter_store_files(
    store: _SnapshotStore, files_to_rewrite: DataFrame
) -> Iterable[Row]:
    """Iterate over the URI and remaining row count of each file to rewrite in the given store."""
    return iter_rows(
        files_to_rewrite.where(col("store") == store.name).select("file", "rows_left")
    )


def _find_emptied_snapshots(plan: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Return `store` and `snapshot_id` for snapshots whose own entry was emptied by the erasure."""
    # In the lake, a `snapshot_id=<id>` folder is a dataset partition rather than a snapshot entry.
    id_prefix = when(col("store").startswith("lake"), RAW_PREFIX).otherwise(
        _SNAPSHOT_ID_PREFIX_PATTERN
    )
    entry_pattern = concat(id_prefix, "snapshot_id")
    is_valid_id = col("snapshot_id").rlike(rf"\A{SNAPSHOT_ID_PATTERN}\z")
    is_current_entry = col("is_current") & when(
        is_valid_id, rlike("file", entry_pattern)
    )
    non_empty_df = file_stats.where(
        is_current_entry & (col("rows") > col("listed_rows"))
    )
    join_keys = ["store", "snapshot_id"]
    return materialize_result(
        plan.where(is_current_entry)
        .select(join_keys)
        .distinct()
        .join(non_empty_df, join_keys, "anti")
    )


def _has_column(rows: DataFrame, column: str) -> bool:
    return column in map(str.lower, rows.columns)


def _matches_erasure_list(addresses: DataFrame) -> Column:
    return col("icao24").cast("string") == addresses.address


def _file_path() -> Column:
    return col("_metadata.file_path")


def _list_part_files(fs: FileSystem, folder: str) -> list[str]:
    return fs.matching(join(escape_glob(folder), f"*{SUFFIX}")).locations()


def _get_staging_path(path: str) -> str:
    """Return the sibling path, hidden from readers, where a file's new contents are staged."""
    folder, name = path.rsplit("/", 1)
    return join(folder, f".{name}.next")
