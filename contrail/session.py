"""SparkSession setup for the CLI. Library functions use the session passed to them."""

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Unspecified settings fall back to the cluster configuration."""
    builder = SparkSession.builder.appName("contrail")
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_local_settings(cores: int) -> dict[str, str]:
    """Return Spark settings for small local workloads, where scheduling overhead dominates."""
    return {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        # Keep small shuffles spread across cores so that zone files are written in parallel.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # Listing local files on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Capturing the Python call site of every expression triples query construction time.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
