"""Resumable end-to-end ETL job: extract, transform, run quality checks and publish.

Each run keeps a table with one row per snapshot, from which every stage selects its input. A
backfill over years of polls therefore needs no more driver memory than a daily run.
"""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from contrail.jobs.extract import run_extract
from contrail.jobs.load import load_raw
from contrail.jobs.locations import Locations
from contrail.jobs.transform import process_snapshots, publish_processed
from contrail.quality.checks import DEFAULT_THRESHOLDS, FAIL, Thresholds
from contrail.sources.files import FileSystem, join, escape_glob
from contrail.sources.lake import Lake
from contrail.sources.selection import Selection, inline_if_small
from contrail.sources.zones import open_processed_zone

log = logging.getLogger(__name__)

# Status of a poll that returned no states.
EMPTY = "EMPTY"

Stage = Callable[[], DataFrame | None]


class Journal:
    """Persistent checkpoints of a run's completed stages and their output tables."""

    def __init__(
        self, spark: SparkSession, locations: Locations, run_id: str, retries: int = 1
    ):
        self._spark = spark
        self._folder = join(locations.state, "runs", run_id)
        self._fs = FileSystem(spark, self._folder)
        self._retries = retries

    def once(self, stage: str, stage_fn: Stage) -> DataFrame | None:
        """Run a stage unless it has already completed, and return its output table, if any."""
        if self._fs.exists(join(self._folder, f"{stage}.json")):
            log.info("%s has already finished", stage)
        else:
            self.record(
                stage, self._attempt(stage, lambda: self._store(stage, stage_fn()))
            )
        return self.table(stage)

    def table(self, stage: str) -> DataFrame | None:
        """Read the output table of a completed stage, if it has one."""
        entry = self._fs.read_json(join(self._folder, f"{stage}.json"))
        if entry is None:
            return None
        reader = self._spark.read.schema(StructType.fromJson(entry["schema"]))
        return inline_if_small(
            reader.parquet(escape_glob(join(self._folder, entry["table"])))
        )

    def record(self, stage: str, entry: dict | None) -> None:
        """Mark a stage as completed with a fixed-size marker that references its output table."""
        self._fs.create_json(self._folder, f"{stage}.json", entry)

    def _store(self, stage: str, table: DataFrame | None) -> dict | None:
        if table is None:
            return None
        table_name = f"{stage}-{uuid.uuid4().hex[:12]}"
        table.write.parquet(join(self._folder, table_name))
        return {"table": table_name, "schema": table.schema.jsonValue()}

    def _attempt(self, stage: str, stage_fn: Callable[[], dict | None]) -> dict | None:
        for _ in range(self._retries):
            try:
                return stage_fn()
            except Exception:
                log.warning("%s failed and is tried again", stage, exc_info=True)
        return stage_fn()


def run_etl(
    responses: DataFrame,
    locations: Locations,
    journal: Journal | None = None,
    limit: int | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Process landed responses, publish them to the lake and return the run summary.

    The summary has each poll's `snapshot_id`, `rejects`, `raw_rows`, `processed_rows` and `status`.

    If a snapshot is empty or fails its quality checks, neither its raw nor its processed data is
    published and any previously published copies are withdrawn. Other snapshots are unaffected.
    Pass the journal of an interrupted run to skip its completed stages. An interrupted stage is
    rerun, which is safe because each stage overwrites its own output.
    """
    spark = responses.sparkSession
    journal = journal or Journal(spark, locations, uuid.uuid4().hex)
    lake_args = locations.lake, locations.container

    def extract() -> DataFrame:
        return run_extract(responses, locations.raw, locations.rejects, limit)

    def transform() -> DataFrame:
        extracted = Selection(poll_counts.where("states > 0"))
        quality_results = process_snapshots(
            spark, locations, extracted, thresholds
        ).grades
        processed_rows = col("row_count").alias("processed_rows")
        status_df = (
            poll_counts.join(quality_results, "snapshot_id", "left")
            .fillna(0)
            .fillna(EMPTY, "status")
        )
        return status_df.select(
            "snapshot_id", "rejects", "raw_rows", processed_rows, "status"
        )

    def withdraw() -> None:
        open_processed_zone(spark, locations.processed).withdraw(
            Selection(poll_counts.where("states = 0"))
        )
        lake = Lake(spark, *lake_args)
        lake.raw.withdraw(blocked)
        lake.processed.withdraw(blocked)

    def publish_raw() -> None:
        load_raw(spark, locations.raw, *lake_args, publishable)

    poll_counts = journal.once("extract", extract)
    run_summary = journal.once("transform", transform)
    is_blocked = col("status").isin(FAIL, EMPTY)
    blocked = Selection(run_summary.where(is_blocked))
    publishable = Selection(run_summary.where(~is_blocked))
    journal.once("withdraw", withdraw)
    journal.once("load_raw", publish_raw)
    journal.once(
        "load_processed", lambda: publish_processed(spark, locations, publishable)
    )
    return run_summary
