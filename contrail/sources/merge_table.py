"""Upserts on plain Parquet.

The table is partitioned into buckets, each with two slots. A merge writes the affected buckets to
their inactive slots, then commits a small file that lists the active slots. An interrupted merge
leaves the previous version readable, and storage stays within twice the table's size.
Concurrent writers are not supported.

A commit records only its own batch, and each earlier batch has a separate receipt file. This keeps
commits at a fixed size, and avoids ever listing commits or receipts.
"""

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod
from pyspark.sql.types import StructType

from contrail.sources.commits import CommitLog
from contrail.sources.files import FileSystem, join
from contrail.sources.literals import create_empty_df
from contrail.sources.scratch import materialized

MAX_BUCKETS = 512

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


class MergeTable:
    """A Parquet table into which each batch is merged exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._commits = CommitLog(spark, join(folder, "_commits"))
        self._receipts = join(folder, "_receipts")
        self._fs = FileSystem(spark, folder)

    def version(self) -> int:
        """Return the number of batches merged so far."""
        return self._last_commit()["version"]

    def read(self) -> DataFrame:
        """Read the table as of the latest commit. Raises FileNotFoundError if there is none."""
        commit = self._last_commit()
        if not commit["version"]:
            raise FileNotFoundError(f"nothing has been merged into {self.folder}")
        return self._read(
            commit, commit["slots"], StructType.fromJson(commit["schema"])
        )

    def merge(
        self,
        changes: DataFrame,
        combine: CombineFn,
        source: str,
        sequence: int = 0,
        bucket: Column | int = 0,
    ) -> bool:
        """Upsert one batch. Return True if it was applied, or False if it was already merged.

        `combine(existing, changes)` returns the new contents of the affected buckets. It may insert
        and update rows, but must not leave any of those buckets empty.
        A batch's idempotency key is its `source` and its `sequence` number within that source.
        `bucket` is an integer derived from the table's key. A time-based bucket lets a merge skip
        the older parts of the table.
        """
        commit = self._last_commit()
        receipt = f"{hashlib.sha256(source.encode()).hexdigest()}-{sequence}.json"
        if commit["receipt"] and not self._fs.exists(
            join(self._receipts, commit["receipt"])
        ):
            self._fs.create_json(self._receipts, commit["receipt"], commit["version"])
        if self._fs.exists(join(self._receipts, receipt)):
            return False
        bucket = coalesce(pmod(lit(bucket), lit(MAX_BUCKETS)).cast("int"), lit(0))
        bucket = bucket.cast("string")
        with materialized(changes) as batch_df:
            affected_buckets = [
                row[0] for row in batch_df.select(bucket).distinct().collect()
            ]
            target_slots = {
                name: 1 - commit["slots"].get(name, 1) for name in affected_buckets
            }
            if affected_buckets:
                self._write(
                    combine(
                        self._read(commit, affected_buckets, batch_df.schema), batch_df
                    ),
                    bucket,
                    target_slots,
                )
        schema = changes.schema.jsonValue()
        slots = commit["slots"] | target_slots
        self._commits.add(
            commit, {"schema": schema, "slots": slots, "receipt": receipt}
        )
        return True

    def _last_commit(self) -> dict:
        return {"slots": {}, "receipt": None} | self._commits.last()

    def _read(
        self, commit: dict, buckets: Iterable[str], schema: StructType
    ) -> DataFrame:
        slots = commit["slots"]
        paths = [
            join(self.folder, f"bucket={name}", f"slot={slots[name]}")
            for name in buckets
            if name in slots
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, bucket: Column, slots: dict[str, int]) -> None:
        second_slot_buckets = [name for name, slot in slots.items() if slot]
        bucketed_df = df.withColumn("bucket", bucket).hint("rebalance", "bucket")
        bucketed_df = bucketed_df.withColumn(
            "slot", col("bucket").isin(second_slot_buckets).cast("int")
        )
        bucketed_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder, mode="overwrite", partitionBy=["bucket", "slot"]
        )
