"""Retention job: expire superseded snapshot copies on demand."""

from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index

from contrail.jobs.locations import Locations
from contrail.naming import snapshot_id_glob
from contrail.sources.files import SUPERSEDED_FOLDER, FileSystem, join, escape_glob
from contrail.sources.lake import Lake
from contrail.sources.selection import create_locations_df

# Copies newer than this may belong to a publish that is still in progress.
_MAX_PUBLISH_DURATION_DAYS = 7


def expire_lake(
    spark: SparkSession,
    lake: str | None,
    keep_days: int,
    today: date | None = None,
    container: str | None = None,
) -> DataFrame:
    """Expire non-current copies older than the retention window of `keep_days` ending `today`.

    Current copies are never touched, and nothing expires unless this is called. The call is
    idempotent, even after an interruption. Returns the `location` of every expired copy that is
    left for its owner to delete; see `VersionedFolder.expire`.
    """
    published = Lake(spark, lake, container)
    cutoff = _get_retention_cutoff(keep_days, today)
    return published.raw.expire(cutoff).union(published.processed.expire(cutoff))


def run_expiry(
    spark: SparkSession, locations: Locations, keep_days: int, today: date | None = None
) -> DataFrame:
    """Run `expire_lake` and return its result plus other unused folders older than the cutoff.

    Those folders hold snapshots withdrawn from a zone, other tools' lake objects displaced by name
    conflicts, and orphaned copies from interrupted publishes. All are safe for their owner to delete.
    """
    lake = Lake(spark, locations.lake, locations.container)
    cutoff = _get_retention_cutoff(keep_days, today)
    orphan_cutoff = min(cutoff, _get_retention_cutoff(_MAX_PUBLISH_DURATION_DAYS, None))
    zones = (locations.raw, locations.rejects, locations.processed)
    lake_folders = lake.folders
    deletable_dfs = [
        expire_lake(spark, locations.lake, keep_days, today, locations.container),
        *(lake_folder.abandoned(orphan_cutoff) for lake_folder in lake_folders),
        *(
            _list_archived_folders(spark, lake_folder.folder, cutoff)
            for lake_folder in lake_folders
        ),
        *(_list_archived_folders(spark, folder, cutoff) for folder in zones),
    ]
    return reduce(DataFrame.union, deletable_dfs)


def _get_retention_cutoff(keep_days: int, today: date | None) -> date:
    if keep_days < 0:
        raise ValueError(f"can't keep copies for {keep_days} days")
    return (today or datetime.now(timezone.utc).date()) - timedelta(days=keep_days - 1)


def _list_archived_folders(spark: SparkSession, folder: str, cutoff: date) -> DataFrame:
    pattern = join(escape_glob(folder), SUPERSEDED_FOLDER, f"{snapshot_id_glob()}-*")
    archived_df = create_locations_df(
        spark, FileSystem(spark, folder).matching(pattern)
    )
    return archived_df.where(substring_index("location", "/", -1) < f"{cutoff:%Y%m%d}")
