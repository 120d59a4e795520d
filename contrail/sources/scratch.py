"""Shared scratch storage for intermediate results that must survive executor loss.

Data is stored under the directory configured in `spark.checkpoint.dir`.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from contrail.sources.files import FileSystem

_steps_folder: ContextVar[str | None] = ContextVar("steps_folder", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="contrail-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory, scoped to the application or a `releasing_steps` block."""
    if steps_dir := _steps_folder.get():
        return FileSystem(spark, steps_dir).fresh_folder(steps_dir, f"{purpose}-")
    checkpoint_dir = get_checkpoint_folder(spark)
    return FileSystem(spark, checkpoint_dir).new_folder(checkpoint_dir, f"{purpose}-")


@contextmanager
def releasing_steps(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch tables created in the block on exit. Write out any result before then."""
    checkpoint_dir = get_checkpoint_folder(spark)
    with FileSystem(spark, checkpoint_dir).temporary_folder(
        checkpoint_dir, "steps-"
    ) as steps_dir:
        token = _steps_folder.set(steps_dir)
        try:
            yield
        finally:
            _steps_folder.reset(token)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a small or iteratively computed DataFrame to truncate its lineage."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a large DataFrame once and store it as Parquet.

    Unlike a checkpoint, this allows column pruning and gives Spark size statistics to plan joins.
    """
    return _stored(rows, create_scratch_folder(rows.sparkSession, "table"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but clean up on exit so that a long-running job doesn't fill the disk."""
    checkpoint_dir = get_checkpoint_folder(rows.sparkSession)
    with FileSystem(rows.sparkSession, checkpoint_dir).temporary_folder(
        checkpoint_dir, "table-"
    ) as temp_dir:
        yield _stored(rows, temp_dir)


def _stored(rows: DataFrame, empty_folder: str) -> DataFrame:
    rows.write.parquet(empty_folder, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(empty_folder)
