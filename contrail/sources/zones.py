"""Storage zones: Parquet snapshot tables partitioned by snapshot ID."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from contrail import naming, schemas
from contrail.operators.checksums import signatures
from contrail.sources.files import FileSystem
from contrail.sources.literals import create_empty_df
from contrail.sources.named import NamedSnapshots
from contrail.sources.parts import find_part_files
from contrail.sources.scratch import releasing_steps
from contrail.sources.selection import SelectionLike, Selection


def by_snapshot(rows: DataFrame) -> DataFrame:
    """Rebalance rows by snapshot ID to avoid writing many small files.

    Spark splits snapshots that are too large for one task and coalesces small ones.
    """
    return rows.hint("rebalance", "snapshot_id")


def _require_snapshot_id(snapshot_id: str | None, location: str) -> str:
    if snapshot_id is None:
        raise FileNotFoundError(f"no snapshot in {location}")
    return snapshot_id


class Zone:
    """A directory with one `snapshot_id=<id>` partition per snapshot.

    If `prefix` is set, the zone also reads legacy entries (snapshots stored under their own name),
    so it can use a directory written by older tools. A partition shadows the matching legacy entry.

    Select snapshots with a list, DataFrame or `Selection`, which may be empty. `None` selects all.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        prefix: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._partitions = NamedSnapshots(spark, folder, "snapshot_id=")
        self._named = (
            NamedSnapshots(spark, folder, prefix, naming.SUFFIX) if prefix else None
        )

    def stored(self, snapshots: SelectionLike | None = None) -> Selection:
        """Return the selected snapshots that exist in the zone, including empty ones."""
        selection = self._selection(snapshots)
        partitioned = self._partitions.stored(selection)
        return (
            partitioned | self._named.stored(selection) if self._named else partitioned
        )

    def entries(self, snapshots: SelectionLike | None = None) -> Selection:
        """Return the selected snapshots that can be discovered without reading any rows."""
        return self.stored(snapshots)

    def signatures(self, snapshots: SelectionLike) -> DataFrame:
        """Hash file names, sizes and mtimes into a `signature` per selected snapshot with files."""
        selection = Selection.of(self.spark, snapshots)
        return selection.rows_of(signatures(self._files(selection), ["snapshot_id"]))

    def last_changes(self, selection: Selection) -> DataFrame:
        """Return the latest file mtime as `changed_at` for each selected snapshot with files."""
        last_modified = F.max("changed_at").alias("changed_at")
        return selection.rows_of(
            self._files(selection).groupBy("snapshot_id").agg(last_modified)
        )

    def latest_id(self) -> str:
        """Return the latest snapshot ID. Raise FileNotFoundError for a missing or empty zone."""
        return _require_snapshot_id(self.stored().latest(), self.folder)

    def read(self, snapshots: SelectionLike | None = None) -> DataFrame:
        """Read the selected snapshots without opening the files of any others."""
        selection, scans = self._selection(snapshots), []
        if self._partitions.may_hold(selection):
            reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
            scan = reader.parquet(self._partitions.pattern(selection))
            scan = (
                scan if selection is None or selection.few else selection.rows_of(scan)
            )
            scans.append(scan.select(self.schema.fieldNames()))
        if legacy := self._inherited(selection):
            scans.append(self._named.read_conformed(legacy, self.schema))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self.spark, self.schema)
        )

    def grouped(self, rows: DataFrame) -> DataFrame:
        """Return `rows` unchanged, since rows read from a zone are already grouped by snapshot."""
        return rows

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the snapshot partitions present in `rows`, leaving all others unchanged."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save()

    def withdraw(self, snapshots: SelectionLike) -> None:
        """Remove snapshots from the zone without reading rows. `replace` cannot remove them."""
        if selection := self._selection(snapshots):
            if self._named:
                self._named.withdraw(selection)
            self._partitions.withdraw(selection)

    def adopt(self, snapshots: SelectionLike | None = None) -> Selection:
        """Migrate the selected legacy entries to partitions and return the migrated snapshots.

        Reads return the same rows afterwards, but in a single scan with no footer inspection. Each
        partition is committed atomically and shadows its legacy entry, which is left in place, so
        the next run completes an interrupted migration. Empty entries produce no partition.
        """
        if not (legacy := self._inherited(self._selection(snapshots))):
            return legacy
        self.replace(by_snapshot(self._named.read_conformed(legacy, self.schema)))
        return self._partitions.stored(legacy)

    def add_missing(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose key does not yet exist in their snapshot.

        Only the key columns of the affected snapshots are read. The operation is idempotent, even
        after a partial write. Legacy entries are migrated first, because the new partition would
        otherwise shadow their existing rows.
        """
        with releasing_steps(self.spark):
            if self._partitions.may_hold() or (self._named and self._named.may_hold()):
                self.adopt(affected := Selection.of(self.spark, rows))
                existing_keys = self.read(affected).select(
                    struct(*key).alias("stored_key")
                )
                rows = rows.join(
                    existing_keys, struct(*key) == col("stored_key"), "left_anti"
                )
            self._writer(by_snapshot(rows)).mode("append").save()

    def _inherited(self, selection: Selection | None) -> Selection:
        """Return the selected snapshots that have a legacy entry but no partition."""
        if self._named and (legacy := self._named.stored(selection)):
            return legacy - self._partitions.stored(legacy)
        return Selection.of(self.spark, [])

    def _files(self, selection: Selection) -> DataFrame:
        files = self._partitions.files(selection)
        return files.union(self._named.files(selection)) if self._named else files

    def _selection(self, snapshots: SelectionLike | None) -> Selection | None:
        return None if snapshots is None else Selection.of(self.spark, snapshots)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.to(self.schema).write.format("parquet")
        return writer.partitionBy("snapshot_id").option("path", self.folder)


class FlatTable:
    """An unpartitioned Parquet table of snapshots with the same read interface as `Zone`."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        if not FileSystem(spark, location).exists(location):
            raise FileNotFoundError(f"no snapshot in {location}")
        self.spark = spark
        self.folder = location
        self._rows = spark.read.schema(schema).parquet(location)

    def stored(self, snapshots: SelectionLike | None = None) -> Selection:
        """Return the selected snapshots that have rows in the table."""
        return Selection.of(self.spark, self.read(snapshots))

    def entries(self, snapshots: SelectionLike | None = None) -> Selection:
        """Return an empty selection, since a flat table has no per-snapshot directory entries."""
        return Selection.of(self.spark, [])

    def signatures(self, snapshots: SelectionLike) -> DataFrame:
        """Compute each selected snapshot's `signature` from its rows, since files are shared."""
        return signatures(self.read(snapshots), ["snapshot_id"])

    def last_changes(self, selection: Selection) -> DataFrame:
        """Return the latest file mtime as `changed_at`, since any file may hold any snapshot."""
        files = find_part_files(self.spark, self.folder).files
        (mtime_micros,) = files.agg(unix_micros(F.max("modificationTime"))).first()
        return selection.table.withColumn(
            "changed_at", timestamp_micros(lit(mtime_micros))
        )

    def latest_id(self) -> str:
        """Return the latest snapshot ID. Raise FileNotFoundError if the table is empty."""
        return _require_snapshot_id(
            self._rows.agg(F.max("snapshot_id")).first()[0], self.folder
        )

    def read(self, snapshots: SelectionLike | None = None) -> DataFrame:
        """Read the selected snapshots."""
        if snapshots is None:
            return self._rows
        return Selection.of(self.spark, snapshots).rows_of(self._rows)

    def grouped(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows read from this table by snapshot ID, which requires a shuffle."""
        return by_snapshot(rows)


SnapshotStore = Zone | FlatTable


def open_raw_zone(spark: SparkSession, folder: str) -> Zone:
    """Open the raw zone, which stores snapshots as extracted."""
    return Zone(spark, folder, schemas.RAW_ZONE, naming.RAW_PREFIX)


def open_processed_zone(spark: SparkSession, folder: str) -> Zone:
    """Open the processed zone, which stores cleaned snapshots."""
    return Zone(spark, folder, schemas.PROCESSED_ZONE, naming.PROCESSED_PREFIX)


def open_rejects_zone(spark: SparkSession, folder: str) -> Zone:
    """Open the rejects zone, which stores each rejected response's body and rejection reason."""
    return Zone(spark, folder, schemas.REJECTS)


def open_raw(spark: SparkSession, location: str) -> SnapshotStore:
    """Open raw snapshots for reading: a `FlatTable` for a `.parquet` location, else a `Zone`."""
    if location.rstrip("/").endswith(naming.SUFFIX):
        return FlatTable(spark, location, schemas.RAW_ZONE)
    return open_raw_zone(spark, location)
