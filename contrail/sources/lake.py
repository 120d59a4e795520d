"""The data lake, where validated snapshots are published for consumers."""

import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from contrail import naming, schemas
from contrail.functions.times import snapshot_day, utc_date
from contrail.operators.checksums import find_mismatched_keys
from contrail.operators.declarations import NO_OVERRIDES, Declarations
from contrail.sources.files import FileSystem, join
from contrail.sources.literals import create_string_df
from contrail.sources.named import NamedSnapshots
from contrail.sources.partitioned import PartitionedTable
from contrail.sources.parts import read_dataset
from contrail.sources.selection import SelectionLike, Selection, materialize_result
from contrail.sources.versions import (
    CURRENT,
    EXPIRED,
    VersionedFolder,
    VersionUnavailableError,
    require_version_available,
    require_unexpired,
)

CONTAINER_ENV_VAR = "CONTRAIL_LAKE_CONTAINER"
DEFAULT_CONTAINER = "raw"
PROCESSED_FOLDER = "processed"
MANIFESTS_FOLDER = "_manifests"

_READ_ERRORS = PySparkException, Py4JJavaError
# `copy` is reserved for the lake's own folders, and erasure only finds ICAO addresses inside files.
_DISALLOWED_PARTITION_COLUMNS = {"copy", "icao24"}

log = logging.getLogger(__name__)


class PublishedSnapshots:
    """The versioned `<prefix><snapshot id>.parquet` entries in one lake folder."""

    def __init__(self, entries: VersionedFolder, prefix: str, schema: StructType):
        self.spark = entries.spark
        self.entries = entries
        self.folder = entries.folder
        self.prefix = prefix
        self.schema = schema

    def versions(self, snapshots: SelectionLike | None = None) -> DataFrame:
        """List each version of the given snapshots (default: all) with `snapshot_id` and `state`."""
        return self._of_snapshots(self.entries.versions(), snapshots)

    def stored(self, snapshots: SelectionLike | None = None) -> Selection:
        """Return the given snapshots (default: all) that have a current version."""
        return Selection(self._current(snapshots))

    def intact(self) -> Selection:
        """Return the snapshots whose current copy in the manifest still exists in storage."""
        return Selection(
            materialize_result(self.entries.in_storage(self._current(None)))
        )

    def read(
        self, snapshots: SelectionLike | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given snapshots (default: all) at `version`, or else at their current version.

        Raises VersionUnavailableError if `version` is given and any of them doesn't have it.
        """
        selection = None if snapshots is None else Selection.of(self.spark, snapshots)
        if version is None:
            return self._read(self._current(selection), selection).drop("copy")
        versions = self.versions(selection)
        names = (
            versions.select("name").distinct()
            if selection is None
            else self._names(selection)
        )
        copies = versions.where(col("version") == version)
        require_version_available(names, copies, version)
        return self._read(copies, selection).drop("copy")

    def read_versions(self, requested_df: DataFrame) -> DataFrame:
        """Read each `snapshot_id` at its requested `version`, or raise VersionUnavailableError."""
        copies = requested_df.join(self.versions(), ["snapshot_id", "version"], "left")
        if missing := copies.where(coalesce("state", lit(EXPIRED)) == EXPIRED).first():
            raise VersionUnavailableError(
                f"version {missing.version} of {missing.snapshot_id} is not stored"
            )
        return self._read(copies, Selection(requested_df)).drop("copy")

    def read_as_of(
        self, timestamp: datetime, snapshots: SelectionLike | None = None
    ) -> DataFrame:
        """Read the snapshots as of a timestamp, excluding any rows erased since then.

        Raises VersionUnavailableError if a required copy has expired.
        """
        selection = None if snapshots is None else Selection.of(self.spark, snapshots)
        copies = self._of_snapshots(self.entries.current_at(timestamp), selection)
        require_unexpired(copies)
        return self._read(copies, selection).drop("copy")

    def read_history(self) -> DataFrame:
        """Read the rows of every unexpired copy, with a `version` column."""
        copies = self.versions().where(col("state") != EXPIRED)
        return (
            self._read(copies, None)
            .join(copies.select("copy", "version"), "copy")
            .drop("copy")
        )

    def write(
        self,
        df: DataFrame,
        snapshots: SelectionLike,
        repartition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> Selection:
        """Publish `df` as the current rows of the given snapshots, and return those that changed.

        Snapshots whose current copy has the same rows are skipped. Every other one gets a new
        version, which is empty if `df` has no rows for it. After `repartition_fn` co-locates each
        snapshot's rows, a single job writes them all and a single commit makes them current.
        """
        df = df.to(self.schema)
        changed = self._changed(df, Selection.of(self.spark, snapshots))
        if not changed:
            return changed
        with self.entries.staging() as (staging_dir, token):
            copy_id = concat(lit(f"{token}-"), "snapshot_id")
            partition_cols = {"entry": col("snapshot_id"), "copy": copy_id}
            staged_df = repartition_fn(changed.rows_of(df)).withColumns(partition_cols)
            staged_df.write.parquet(
                staging_dir, mode="append", partitionBy=list(partition_cols)
            )
            if (
                empty_snapshots := changed
                - NamedSnapshots(self.spark, staging_dir, "entry=").stored()
            ):
                self._stage_empty_copies(empty_snapshots, staging_dir, token)
            self.entries.place(
                (join(staging_dir, f"entry={id_}"), self._name(id_), f"{token}-{id_}")
                for id_ in changed
            )
        self.entries.publish(
            changed.table.select(self._name_of_id(), copy_id.alias("copy"))
        )
        return changed

    def withdraw(self, snapshots: SelectionLike) -> None:
        """Hide these snapshots from readers, if they are published. This can be rolled back."""
        if selection := Selection.of(self.spark, snapshots):
            self.entries.withdraw(self._names(selection))

    def roll_back(self, snapshots: SelectionLike, version: int | None = None) -> None:
        """Roll these snapshots back to a retained `version` (default: the previous one)."""
        if selection := Selection.of(self.spark, snapshots):
            self.entries.roll_back(self._names(selection), version)

    def expire(self, before: date) -> DataFrame:
        """Expire the retained copies in this folder that are dated before the cutoff.

        A snapshot is dated by its id, and a copy of any other dataset by when it was replaced.
        Returns the `location` of each expired copy that its owner has yet to delete.
        """
        copy_date = coalesce(snapshot_day(self._id_in_name()), utc_date("changed_at"))
        return self.entries.expire(copy_date < before.isoformat())

    def _of_snapshots(
        self, versions: DataFrame, snapshots: SelectionLike | None
    ) -> DataFrame:
        df = versions.withColumn("snapshot_id", self._id_in_name())
        df = df.where(isnotnull("snapshot_id"))
        return (
            df if snapshots is None else Selection.of(self.spark, snapshots).rows_of(df)
        )

    def _current(self, snapshots: SelectionLike | None) -> DataFrame:
        return self.versions(snapshots).where(col("state") == CURRENT)

    def _read(self, copies: DataFrame, selection: Selection | None) -> DataFrame:
        id_glob = naming.snapshot_id_glob() if selection is None else selection.glob()
        return self.entries.read(
            copies, self.schema, f"{self.prefix}{id_glob}{naming.SUFFIX}"
        )

    def _changed(self, df: DataFrame, selection: Selection) -> Selection:
        if not selection or not (
            existing := Selection(copies := self._current(selection))
        ):
            return selection
        try:
            published_df = self._read(copies, existing).drop("copy")
            mismatched = Selection(
                materialize_result(
                    find_mismatched_keys(
                        existing.rows_of(df), published_df, ["snapshot_id"]
                    )
                )
            )
        except _READ_ERRORS:
            log.warning(
                "could not compare with the copies in %s; writing all anew", self.folder
            )
            return selection
        return selection - (existing - mismatched)

    def _stage_empty_copies(
        self, snapshots: Selection, staging_dir: str, token: str
    ) -> None:
        template_dir = join(staging_dir, "empty")
        fs = FileSystem(self.spark, staging_dir)
        self.spark.range(0).to(self.schema).write.parquet(template_dir)
        for id_ in snapshots:
            fs.copy(
                template_dir, join(staging_dir, f"entry={id_}", f"copy={token}-{id_}")
            )

    def _name(self, snapshot_id: str) -> str:
        return naming.snapshot_name(self.prefix, snapshot_id)

    def _name_of_id(self) -> Column:
        return concat(lit(self.prefix), "snapshot_id", lit(naming.SUFFIX)).alias("name")

    def _names(self, selection: Selection) -> DataFrame:
        return selection.table.select(self._name_of_id())

    def _id_in_name(self) -> Column:
        pattern = rf"\A{naming.snapshot_name_pattern(self.prefix)}\z"
        return when(col("name").rlike(pattern), regexp_extract("name", pattern, 1))


class Lake:
    """One lake container, with raw snapshots at its root and processed ones under `processed/`.

    The container name comes from the argument, then the environment, and defaults to `raw`. It
    replaces `{container}` in the location, as in `abfss://{container}@account.example`, or is
    appended as a subfolder if there is no placeholder.
    Credentials come from the cluster's Hadoop configuration.
    """

    def __init__(
        self, spark: SparkSession, location: str | None, container: str | None = None
    ):
        if not location:
            raise ValueError("no lake location is set")
        self.spark = spark
        self.container = (
            container or os.environ.get(CONTAINER_ENV_VAR) or DEFAULT_CONTAINER
        )
        if "{container}" in location:
            self.root = location.replace("{container}", self.container)
        else:
            self.root = join(location, self.container)
        raw_folder = VersionedFolder(
            spark, self.root, join(self.root, MANIFESTS_FOLDER, "raw")
        )
        self._datasets = VersionedFolder(
            spark,
            join(self.root, PROCESSED_FOLDER),
            join(self.root, MANIFESTS_FOLDER, PROCESSED_FOLDER),
        )
        self.folders = raw_folder, self._datasets
        self.raw = PublishedSnapshots(raw_folder, naming.RAW_PREFIX, schemas.RAW_ZONE)
        self.processed = PublishedSnapshots(
            self._datasets, naming.PROCESSED_PREFIX, schemas.PROCESSED_ZONE
        )

    def versions(self) -> DataFrame:
        """List every version of every snapshot and dataset, with its `state` and `location`."""
        return self.raw.entries.versions().union(self._datasets.versions())

    def commits(self) -> DataFrame:
        """List each `commit` to the raw or processed `folder`, with its `operation` and time."""
        raw, processed = (entries.commits() for entries in self.folders)
        return raw.withColumn("folder", lit("raw")).union(
            processed.withColumn("folder", lit(PROCESSED_FOLDER))
        )

    def current_at(self, timestamp: datetime) -> DataFrame:
        """List the `versions` that were current at a timestamp, with their present `state`."""
        return self.raw.entries.current_at(timestamp).union(
            self._datasets.current_at(timestamp)
        )

    def restore(self, timestamp: datetime) -> None:
        """Undo all publications, withdrawals and rollbacks since a timestamp, without moving data.

        Later versions are retained, so a restore can be undone by another restore. If a required
        copy has expired, VersionUnavailableError is raised and nothing changes. The raw and
        processed folders are each restored atomically; if interrupted between the two, call again.
        """
        require_unexpired(self.current_at(timestamp))
        for entries in self.folders:
            entries.restore(timestamp)

    def publish_dataset(
        self,
        dataset: str,
        round_large_integers: bool = False,
        schema_overrides: Declarations = NO_OVERRIDES,
        partition_by: Sequence[str] = (),
    ) -> str:
        """Publish a Parquet file or folder as `processed/<its name>`, and return the copy's path.

        Part files may have different schemas; see `read_dataset`. Rows are preserved, but file
        names are not. If the current copy has the same rows, nothing is written. If the dataset
        can't be fully read or written, an error is raised and the current copy is unchanged.

        `partition_by` partitions the copy by the given columns, so that readers who filter on them
        get partition pruning. Changing the partitioning creates a new version of the same rows.
        """
        if reserved := _DISALLOWED_PARTITION_COLUMNS.intersection(
            map(str.lower, partition_by)
        ):
            raise ValueError(
                f"a dataset in the lake can't be partitioned by {min(reserved)}"
            )
        name = FileSystem(self.spark, dataset).real_name(dataset)
        if name.startswith(("_", ".")):
            raise ValueError(f"readers would skip a dataset called {name}")
        df = read_dataset(self.spark, dataset, round_large_integers, schema_overrides)
        if not self._is_published(name, df, partition_by):
            with self._datasets.staging() as (staging_dir, token):
                table = PartitionedTable(
                    self.spark, join(staging_dir, "entry", f"copy={token}")
                )
                table.write(df, partition_by)
                self._datasets.place([(join(staging_dir, "entry"), name, token)])
            self._datasets.publish(self._named(name).withColumn("copy", lit(token)))
        return self._copy_of(name, None)

    def read_dataset(self, name: str, version: int | None = None) -> DataFrame:
        """Read the current copy of a published dataset, or a retained `version` of it."""
        return PartitionedTable(self.spark, self._copy_of(name, version)).read()

    def roll_back_dataset(self, name: str, version: int | None = None) -> None:
        """Roll a dataset back to a retained `version` (default: the previous one)."""
        self._datasets.roll_back(self._named(name), version)

    def _named(self, name: str) -> DataFrame:
        return create_string_df(self.spark, "name", [name])

    def _copy_of(self, name: str, version: int | None) -> str:
        version_filter = (
            col("state") == CURRENT if version is None else col("version") == version
        )
        copies = self._datasets.versions().where((col("name") == name) & version_filter)
        if version is not None:
            require_version_available(self._named(name), copies, version)
        if (copy := copies.first()) is None:
            raise FileNotFoundError(
                f"{name} is not published in {self._datasets.folder}"
            )
        return copy.location

    def _is_published(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> bool:
        try:
            table = PartitionedTable(self.spark, self._copy_of(name, None))
            if table.partition_columns() != list(partition_by):
                return False
            current_df = table.read()
            return (
                current_df.dtypes == df.dtypes
                and find_mismatched_keys(df, current_df).isEmpty()
            )
        except (FileNotFoundError, *_READ_ERRORS):
            return False
