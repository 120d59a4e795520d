"""Temporary Spark config overrides that tune individual steps. They never affect results."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_LISTING_TASKS_PER_CORE = 4


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager:
    """Use smaller input partitions for a scan that feeds a partitioned write without a shuffle.

    A partitioned write sorts each task's rows, which take about ten times their on-disk size in
    memory. At Spark's default of 128 MB per task they would spill, using as much disk as a shuffle.
    """
    return _with_default_setting(spark, "spark.sql.files.maxPartitionBytes", "32m")


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """Limit file listing tasks when reading many paths. By default Spark starts one per path."""
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return _with_default_setting(spark, config_key, str(num_tasks))


@contextmanager
def _with_default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config for the duration of the block, unless the session already sets it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
