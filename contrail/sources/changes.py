"""Change data feed of rows inserted into or deleted from the lake, for downstream replicas.

A correction, rollback or withdrawal changes snapshots that a consumer has already read. The feed
tracks the last exported version of each snapshot and joins that table with the manifest, so only
changed snapshots are read, regardless of history length or the number of intervening changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import StructType

from contrail.schemas import EXPORTED_VERSIONS
from contrail.sources.files import FileSystem, join, escape_glob
from contrail.sources.lake import PublishedSnapshots
from contrail.sources.layered_table import LayeredTable, keep_latest_by
from contrail.sources.literals import create_empty_df
from contrail.sources.scratch import releasing_steps
from contrail.sources.selection import materialize_result
from contrail.sources.versions import CURRENT


def compute_net_changes(weighted_df: DataFrame) -> DataFrame:
    """Sum `weight` for each distinct row and drop rows whose net weight is 0.

    Rows are compared on all values rather than a hash. Null equals null, NaN equals NaN and -0.0
    equals 0.0. Duplicates are pre-aggregated before the shuffle, so no row or snapshot causes skew.
    """
    value_cols = [name for name in weighted_df.columns if name != "weight"]
    return (
        weighted_df.groupBy(value_cols)
        .agg(F.sum("weight").alias("weight"))
        .where("weight != 0")
    )


class ChangeFeed:
    """Numbered change batches stored in `<folder>/batch=<n>`. Supports one exporter at a time.

    A change is a row with a `weight`: the number of copies inserted, or deleted if negative.
    Summing the weights across all batches reproduces the lake as of the last export. Erasures
    create no new versions and do not propagate to batches, so consumers must start a new feed
    after an erasure.
    """

    def __init__(self, published: PublishedSnapshots, folder: str):
        self._spark = published.spark
        self._published = published
        self._folder = folder

    def export(self) -> int | None:
        """Write the changes since the last export as the next batch and return its number.

        The first batch contains all current rows. If no snapshot version has changed, nothing is
        written and None is returned. A batch is visible only once committed to the export log, so
        an interrupted batch is rewritten. Raises VersionUnavailable if a version that must be
        retracted has expired, in which case the consumer must start a new feed.
        """
        export_log = self._record()
        batch = export_log.version + 1
        with releasing_steps(self._spark):
            changed_snapshots = materialize_result(self._moves(export_log))
            if changed_snapshots.isEmpty():
                return None
            self._changes(changed_snapshots).write.parquet(
                self._location(batch), mode="overwrite"
            )
            exported = changed_snapshots.select(
                "snapshot_id", "version", lit(batch).alias("batch")
            )
            export_log.append(exported.hint("rebalance"), source=self._source())
        return batch

    def read(self, after: int = 0) -> DataFrame:
        """Read the committed batches numbered above `after`, with a `batch` column."""
        last_batch = self._record().version
        schema = StructType(list(self._published.schema))
        schema = schema.add("weight", "long").add("batch", "integer")
        if last_batch <= after:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder)
        batches = range(max(after, 0) + 1, last_batch + 1)
        return reader.parquet(
            *(escape_glob(self._location(batch)) for batch in batches)
        )

    def _moves(self, export_log: LayeredTable) -> DataFrame:
        """Return snapshots whose current `version` differs from `exported`. Either may be null."""
        exported = export_log.read(EXPORTED_VERSIONS).selectExpr(
            "snapshot_id", "version as exported"
        )
        current = self._published.versions().where(col("state") == CURRENT)
        joined = current.select("snapshot_id", "version").join(
            exported, "snapshot_id", "full"
        )
        return joined.where(~col("version").eqNullSafe(col("exported")))

    def _changes(self, changed_snapshots: DataFrame) -> DataFrame:
        """Compute row-level changes for the given snapshots.

        Only replaced snapshots are shuffled, since new and withdrawn ones have no rows to net out.
        """
        is_replaced = isnotnull("version") & isnotnull("exported")
        net_changes = compute_net_changes(
            self._signed_rows(changed_snapshots.where(is_replaced))
        )
        return self._signed_rows(changed_snapshots.where(~is_replaced)).unionByName(
            net_changes
        )

    def _signed_rows(self, changed_snapshots: DataFrame) -> DataFrame:
        def read_weighted_rows(version_col: str, weight: int) -> DataFrame:
            versions = changed_snapshots.select(
                "snapshot_id", col(version_col).alias("version")
            ).dropna()
            df = self._published.read_versions(versions)
            return df.withColumn("weight", lit(weight).cast("long"))

        return read_weighted_rows("version", 1).union(
            read_weighted_rows("exported", -1)
        )

    def _record(self) -> LayeredTable:
        merge_fn = keep_latest_by(["snapshot_id"], "batch")
        export_log = LayeredTable(
            self._spark, join(self._folder, "_exported"), merge_fn
        )
        if export_log.version and export_log.notes["source"] != self._source():
            raise ValueError(
                f"{self._folder} is the feed of {export_log.notes['source']}"
            )
        return export_log

    def _source(self) -> str:
        folder = self._published.folder
        return FileSystem(self._spark, folder).qualified(folder)

    def _location(self, batch: int) -> str:
        return join(self._folder, f"batch={batch}")
