"""A directory of versioned entries, with a manifest that tracks the current version of each.

Each version is a copy stored in `<folder>/<name>/copy=<label>`. A copy is moved into place before
the manifest references it, and never moves again. Publish, withdraw, rollback, restore and expire
each make one atomic manifest commit, regardless of the number of entries. Readers therefore see
either all old copies or all new ones, even if a writer crashes, and a later publish does not affect
reads in progress. Earlier manifest versions remain readable for point-in-time queries.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    isnotnull,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.types import StructType

from contrail.naming import snapshot_id_glob
from contrail.schemas import MANIFEST
from contrail.sources.commits import retry_on_conflict
from contrail.sources.files import (
    STAGING_PREFIX,
    FileSystem,
    run_concurrently,
    join,
    escape_glob,
    new_write_token,
)
from contrail.sources.layered_table import LayeredTable, keep_latest_by
from contrail.sources.literals import create_empty_df
from contrail.sources.selection import (
    inline_if_small,
    iter_rows,
    get_key_stats,
    create_locations_df,
    prune_by_keys,
    collect_if_small,
    materialize_result,
)

CURRENT = "current"
RETAINED = "retained"
EXPIRED = "expired"

_COPY_PREFIX = "copy="
_MANIFEST_KEY = ["name", "version"]


class VersionUnavailableError(ValueError):
    """Raised when a requested version never existed or has expired."""


def extract_copy_label(path: Column | str) -> Column:
    """Extract the copy label from a path, or return an empty string if it has none."""
    return regexp_extract(path, f".*/{_COPY_PREFIX}([^/]+)", 1)


class VersionedFolder:
    """A directory of versioned entries and its manifest, which has one row per name and version."""

    def __init__(self, spark: SparkSession, folder: str, manifest_folder: str):
        self.spark = spark
        self.folder = folder
        self._manifest_folder = manifest_folder
        self._fs = FileSystem(spark, folder)

    def versions(self) -> DataFrame:
        """Return the latest manifest row and the `location` of every copy ever published."""
        base_path = lit(join(self.folder, ""))
        location = concat(base_path, "name", lit(f"/{_COPY_PREFIX}"), "copy")
        return (
            self._rows(self._manifest()).drop("commit").withColumn("location", location)
        )

    def commits(self) -> DataFrame:
        """Return the manifest's history: each `commit` number, its timestamp and its `operation`."""
        return (
            self._manifest()
            .commits("operation string")
            .withColumnRenamed("version", "commit")
        )

    def current_at(self, as_of: datetime) -> DataFrame:
        """Return the `versions` that were current at `as_of`, with their latest `state`."""
        return self.versions().join(self._keys_at(as_of), _MANIFEST_KEY, "semi")

    def read(
        self, versions_df: DataFrame, schema: StructType, name_glob: str = "*"
    ) -> DataFrame:
        """Read the data of the given `versions`, adding each one's label as a `copy` column.

        `name_glob` must match at least their entry names. Other entries are not listed.
        """
        read_schema = StructType(list(schema)).add("copy", "string")
        reader = self.spark.read.schema(read_schema)
        reader = reader.options(basePath=self.folder, ignoreInvalidPartitionPaths=True)
        if (location_rows := collect_if_small(versions_df.select("location"))) is None:
            all_copies_df = reader.parquet(
                join(escape_glob(self.folder), name_glob, f"{_COPY_PREFIX}*")
            )
            labels_df = versions_df.select("copy")
            return prune_by_keys(
                all_copies_df, labels_df, get_key_stats(labels_df)
            ).select(read_schema.fieldNames())
        locations = [escape_glob(location) for (location,) in location_rows]
        return (
            reader.parquet(*locations)
            if location_rows
            else create_empty_df(self.spark, read_schema)
        )

    @contextmanager
    def staging(self) -> Iterator[tuple[str, str]]:
        """Yield a staging directory for new copies and a write token that must prefix their labels."""
        with self._fs.temporary_folder(self.folder, STAGING_PREFIX) as staging_dir:
            yield staging_dir, new_write_token()

    def place(self, staged_copies: Iterable[tuple[str, str, str]]) -> None:
        """Move each staged `<folder>/copy=<label>` to its entry. It is not visible until published.

        Each copy is a tuple of staging directory, entry name and label. An existing entry that
        contains no copies was written by another tool, and is moved aside.
        """

        def move_copy(staged_copy: tuple[str, str, str]) -> None:
            staged_dir, name, label = staged_copy
            entry_dir = join(self.folder, name)
            if not self._fs.exists(entry_dir):
                self._fs.move(staged_dir, entry_dir)
            elif self._fs.matching(join(escape_glob(entry_dir), f"{_COPY_PREFIX}*")):
                self._fs.move(
                    join(staged_dir, _COPY_PREFIX + label),
                    join(entry_dir, _COPY_PREFIX + label),
                )
            else:
                self._fs.set_aside(self.folder, [name])
                self._fs.move(staged_dir, entry_dir)

        run_concurrently(move_copy, staged_copies)

    def publish(self, placed_df: DataFrame) -> None:
        """Commit each placed `copy` as the next version of its `name` and mark it current."""

        def build_updates(manifest_df: DataFrame) -> DataFrame:
            latest_df = manifest_df.groupBy("name").agg(
                F.max("version").alias("version")
            )
            new_versions_df = placed_df.join(latest_df, "name", "left").withColumns(
                {
                    "version": coalesce("version", lit(0)) + 1,
                    "state": lit(CURRENT),
                    "published_at": current_timestamp(),
                }
            )
            return _mark_retained(manifest_df, placed_df).unionByName(
                new_versions_df, allowMissingColumns=True
            )

        self._commit("publish", build_updates, may_be_empty=False)

    def withdraw(self, names_df: DataFrame) -> None:
        """Unpublish the current version of each `name`, retaining its copy."""
        self._commit(
            "withdraw", lambda manifest_df: _mark_retained(manifest_df, names_df)
        )

    def roll_back(self, names_df: DataFrame, version: int | None = None) -> None:
        """Make a retained version of each `name` current again. This is a metadata-only operation.

        `version` defaults to the one before the current version, or the last one for a withdrawn
        entry. Raises VersionUnavailableError, and changes nothing, if any entry lacks that version.
        """

        def build_updates(manifest_df: DataFrame) -> DataFrame:
            window = Window.partitionBy("name")
            is_current = col("state") == CURRENT
            previous_version = F.max(when(is_current, col("version") - 1)).over(window)
            target_version = coalesce(
                lit(version), previous_version, F.max("version").over(window)
            )
            versions_df = manifest_df.join(names_df, "name", "semi")
            versions_df = materialize_result(
                versions_df.withColumn("is_wanted", col("version") == target_version)
            )
            require_version_available(names_df, versions_df.where("is_wanted"), version)
            new_state = when(col("is_wanted"), CURRENT).otherwise(RETAINED)
            return versions_df.where(col("is_wanted") != is_current).withColumn(
                "state", new_state
            )

        self._commit("rollback", build_updates)

    def restore(self, as_of: datetime) -> None:
        """Restore exactly the versions that were current at `as_of`, changing only metadata.

        Raises VersionUnavailableError, and changes nothing, if any of them has expired.
        """
        target_df = self._keys_at(as_of).withColumn("is_wanted", lit(True))

        def build_updates(manifest_df: DataFrame) -> DataFrame:
            joined_df = manifest_df.join(target_df, _MANIFEST_KEY, "left")
            is_target = isnotnull("is_wanted")
            changed_df = materialize_result(
                joined_df.where(is_target != (col("state") == CURRENT))
            )
            require_unexpired(changed_df)
            return changed_df.withColumn(
                "state", when(is_target, CURRENT).otherwise(RETAINED)
            )

        self._commit("restore", build_updates)

    def expire(self, should_expire: Column) -> DataFrame:
        """Expire matching retained copies, and return the `location` of undeleted expired copies.

        An expired copy can't be read or rolled back to. Copies written by this application are
        deleted after the manifest marks them expired. The library never deletes data from earlier
        runs, so the owner must delete those copies, and they are returned on each call until then.
        """

        def build_updates(manifest_df: DataFrame) -> DataFrame:
            expiring_df = manifest_df.where((col("state") == RETAINED) & should_expire)
            return expiring_df.withColumn("state", lit(EXPIRED))

        self._commit("expire", build_updates)
        expired_df = self.versions().where(col("state") == EXPIRED)
        expired_locations = (
            row.location for row in iter_rows(self.in_storage(expired_df))
        )
        run_concurrently(self._fs.remove_if_own, expired_locations)
        return self.in_storage(expired_df).select("location")

    def in_storage(self, versions_df: DataFrame) -> DataFrame:
        """Filter the given `versions` to those whose directories exist."""
        return versions_df.join(self._copy_folders(), "copy", "semi")

    def abandoned(self, before: date) -> DataFrame:
        """The `location` of each copy that was begun before a day, and placed but not published."""
        old_copies_df = self._copy_folders().where(col("copy") < f"{before:%Y%m%d}")
        return old_copies_df.join(self.versions(), "copy", "anti").select("location")

    def _copy_folders(self) -> DataFrame:
        # A label begins with the start time of its write, formatted as a snapshot id.
        pattern = join(
            escape_glob(self.folder), "*", f"{_COPY_PREFIX}{snapshot_id_glob()}-*"
        )
        matches = self._fs.matching(pattern)
        return create_locations_df(self.spark, matches).withColumn(
            "copy", extract_copy_label("location")
        )

    def _manifest(self, as_of: datetime | None = None) -> LayeredTable:
        return LayeredTable(
            self.spark,
            self._manifest_folder,
            keep_latest_by(_MANIFEST_KEY, "commit"),
            as_of,
        )

    def _keys_at(self, as_of: datetime) -> DataFrame:
        return (
            self._rows(self._manifest(as_of))
            .where(col("state") == CURRENT)
            .select(_MANIFEST_KEY)
        )

    def _rows(self, manifest: LayeredTable) -> DataFrame:
        return (
            inline_if_small(manifest.read())
            if manifest.version
            else manifest.read(MANIFEST)
        )

    def _commit(
        self,
        operation: str,
        build_updates: Callable[[DataFrame], DataFrame],
        may_be_empty: bool = True,
    ) -> None:
        def try_commit() -> None:
            manifest = self._manifest()
            updates_df = build_updates(self._rows(manifest)).withColumns(
                {"changed_at": current_timestamp(), "commit": lit(manifest.version + 1)}
            )
            if not (may_be_empty and updates_df.isEmpty()):
                manifest.append(
                    updates_df.to(MANIFEST).hint("rebalance"), operation=operation
                )

        retry_on_conflict(try_commit)


def require_version_available(
    names_df: DataFrame, versions_df: DataFrame, version: int | None
) -> None:
    """Raise VersionUnavailableError unless each `name` has an unexpired copy in `versions_df`."""
    states_df = names_df.join(versions_df.select("name", "state"), "name", "left")
    unavailable = (
        states_df.where(coalesce("state", lit(EXPIRED)) == EXPIRED)
        .orderBy("name")
        .first()
    )
    if unavailable:
        requested = "the earlier version" if version is None else f"version {version}"
        reason = "has expired" if unavailable.state else "does not exist"
        raise VersionUnavailableError(f"{requested} of {unavailable.name} {reason}")


def require_unexpired(versions_df: DataFrame) -> None:
    """Raise VersionUnavailableError if any of the given versions has expired."""
    if expired := versions_df.where(col("state") == EXPIRED).orderBy("name").first():
        raise VersionUnavailableError(
            f"version {expired.version} of {expired.name} has expired"
        )


def _mark_retained(manifest_df: DataFrame, names_df: DataFrame) -> DataFrame:
    current_df = manifest_df.where(col("state") == CURRENT).join(
        names_df, "name", "semi"
    )
    return current_df.withColumn("state", lit(RETAINED))
