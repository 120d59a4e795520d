"""Versioned commit log. A table change becomes visible when its commit file is created."""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from contextlib import suppress
from datetime import datetime, timedelta, timezone
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_micros

from contrail.sources.files import FileSystem, join, escape_glob
from contrail.sources.literals import create_empty_df

_MAX_COMMIT_ATTEMPTS = 5
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def retry_on_conflict(transaction: Callable[[], None]) -> None:
    """Run a transaction, retrying from the start if a concurrent writer commits first."""
    for _ in range(_MAX_COMMIT_ATTEMPTS - 1):
        with suppress(FileExistsError):
            return transaction()
    return transaction()


class CommitLog:
    """A folder of JSON commit files, numbered by `version` from 1. Only `table` lists the folder.

    Each commit has a `committed_at` in epoch microseconds, which is strictly increasing even with
    clock skew between writers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._fs = FileSystem(spark, folder)

    def last(self) -> dict:
        """Return the latest commit, found by exponential search, or version 0 for an empty log."""

        def is_missing(version: int) -> bool:
            return not self._fs.exists(join(self._folder, _name(version)))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        first_missing = bisect_left(
            range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
        )
        return self._read(first_missing - 1)

    def as_of(self, timestamp: datetime) -> dict:
        """Return the latest commit as of `timestamp`. Naive datetimes are treated as UTC.

        Raises ValueError if the lookup resolves to a legacy commit written without a timestamp.
        """

        def get_commit_time(version: int) -> float:
            return self._read(version).get("committed_at", -float("inf"))

        versions = range(1, self.last()["version"] + 1)
        commit = self._read(
            bisect_right(versions, _to_epoch_micros(timestamp), key=get_commit_time)
        )
        if commit["version"] and "committed_at" not in commit:
            raise ValueError(
                f"the commits in {self._folder} have no times as early as {timestamp}"
            )
        return commit

    def table(self, columns_ddl: str) -> DataFrame:
        """Return each commit's `version`, `committed_at` and the columns in `columns_ddl`."""
        schema = f"version long, committed_at long, {columns_ddl}"
        if self._fs.exists(join(self._folder, _name(1))):
            df = self._spark.read.json(
                join(escape_glob(self._folder), "[0-9]*.json"), schema
            )
        else:
            df = create_empty_df(self._spark, schema)
        return df.withColumn("committed_at", timestamp_micros("committed_at"))

    def add(self, previous: dict, payload: dict) -> dict:
        """Commit the version after `previous`. Raises FileExistsError on a write conflict."""
        committed_at = max(
            _to_epoch_micros(datetime.now(timezone.utc)),
            previous.get("committed_at", 0) + 1,
        )
        commit = payload | {
            "version": previous["version"] + 1,
            "committed_at": committed_at,
        }
        self._fs.create_json(self._folder, _name(commit["version"]), commit)
        return commit

    def _read(self, version: int) -> dict:
        return (
            self._fs.read_json(join(self._folder, _name(version)))
            if version
            else {"version": 0}
        )


def _to_epoch_micros(timestamp: datetime) -> int:
    tz_aware = timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    return (tz_aware - _EPOCH) // timedelta(microseconds=1)


def _name(version: int) -> str:
    return f"{version:012d}.json"
