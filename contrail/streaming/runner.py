"""Helpers for reading file streams and processing micro-batches with `foreachBatch`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, substring_index
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from contrail.schemas import RAW_ZONE
from contrail.sources.files import FileSystem
from contrail.sources.merge_table import CombineFn, MergeTable


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files at or below `location` using an explicit schema."""
    if FileSystem(spark, location).is_file(location):
        # The file source requires a directory or glob, so convert the file name to a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark ignores files with a timestamp over a week older than the newest file's.
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(location)


def read_raw_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw states from a raw zone or from files with a `snapshot_id` column.

    A partition's snapshot ID is parsed from the file path, because Spark infers partition columns
    only at stream startup, when the zone may still be empty.
    """
    path_suffix = substring_index(col("_metadata.file_path"), "/snapshot_id=", -1)
    snapshot_id = coalesce("snapshot_id", substring_index(path_suffix, "/", 1))
    states = read_stream(spark, location, RAW_ZONE, files_per_batch)
    return states.withColumn("snapshot_id", snapshot_id)


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its batch ID."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def start_merge_stream(
    stream: DataFrame,
    table: MergeTable,
    checkpoint: str,
    every: str | None,
    combine: CombineFn,
    bucket: Column | int = 0,
    reduce_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Pre-aggregate each micro-batch with `reduce_batch` and merge it into `table` exactly once."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(reduce_batch(batch), combine, checkpoint, batch_id, bucket)

    return start_foreach_batch(stream, merge_batch, checkpoint, every)
