"""Jobs for tables organized by day: compacted history, leg delays, tracks and aircraft sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hll_union_agg, lit
from pyspark.sql.types import StructType

from contrail.analytics.estimates import build_daily_aircraft_sketches
from contrail.analytics.tracks import resample_tracks
from contrail.functions.times import snapshot_day, seconds_to_timestamp, utc_date
from contrail.operators.cleaning import get_state_key
from contrail.operators.conform import conform_to_schema, conform_legacy
from contrail.operators.legs import build_delay_table
from contrail.operators.skew import deduplicate_and_sort
from contrail.schemas import RAW_ZONE
from contrail.sources.files import FileSystem, join
from contrail.sources.literals import create_empty_df
from contrail.sources.merge_table import MergeTable
from contrail.sources.scratch import materialize

HISTORY_SCHEMA = (
    StructType(list(RAW_ZONE)).add("is_legacy", "boolean").add("day", "date")
)


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Read the compacted history, or return an empty DataFrame before the first compaction."""
    if not FileSystem(spark, history_path).exists(history_path):
        return create_empty_df(spark, HISTORY_SCHEMA)
    return spark.read.schema(HISTORY_SCHEMA).parquet(history_path)


def compact_history(raw_df: DataFrame, legacy_df: DataFrame, history_path: str) -> None:
    """Append new snapshots to the history, deduplicated and compacted into few files per day.

    `legacy_df` holds rows from legacy files with their `file_name`. If a snapshot appears in both
    inputs, only its rows from `raw_df` are used.
    """

    def get_snapshot_ids(df: DataFrame) -> DataFrame:
        return materialize(df.select("snapshot_id").distinct())

    existing_ids = get_snapshot_ids(read_history(raw_df.sparkSession, history_path))
    legacy_only_df = conform_legacy(legacy_df).join(
        get_snapshot_ids(raw_df), "snapshot_id", "left_anti"
    )
    states = raw_df.withColumn("is_legacy", lit(False)).unionByName(
        legacy_only_df.withColumn("is_legacy", lit(True)), allowMissingColumns=True
    )
    new_states = deduplicate_and_sort(
        states.join(existing_ids, "snapshot_id", "left_anti"), get_state_key(states)
    )
    if "response_id" not in new_states.columns:
        new_states = new_states.withColumn("response_id", lit(None))
    output_df = conform_to_schema(
        new_states.withColumn("day", snapshot_day()), HISTORY_SCHEMA
    )
    output_df.write.parquet(history_path, mode="append", partitionBy="day")


def _overwrite_partitioned_by_date(
    df: DataFrame, output_path: str, date_col: str
) -> DataFrame:
    writer = df.hint("rebalance", date_col).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(output_path, mode="overwrite", partitionBy=date_col)
    return (
        df.sparkSession.read.schema(df.schema).parquet(output_path).select(df.columns)
    )


def run_leg_delays(
    revisions: DataFrame, carriers: DataFrame, airports: DataFrame, folder: str
) -> DataFrame:
    """Overwrite the `leg_delays` table in `folder` and return the written table.

    The table is partitioned by `flight_date`. Legs without a date go to Spark's default partition.
    """
    delays = build_delay_table(revisions, carriers, airports)
    return _overwrite_partitioned_by_date(
        delays, join(folder, "leg_delays"), "flight_date"
    )


def run_track_resample(
    raw_df: DataFrame, folder: str, interval: int = 300
) -> DataFrame:
    """Resample positions to a shared time grid, overwrite `tracks` in `folder` and return it.

    The table is partitioned by `day`, the UTC date of `grid_time`.
    """
    tracks = resample_tracks(raw_df, interval).withColumn(
        "day", utc_date(seconds_to_timestamp("grid_time"))
    )
    return _overwrite_partitioned_by_date(tracks, join(folder, "tracks"), "day")


def merge_aircraft_sketches(raw_df: DataFrame, table: MergeTable, load_id: str) -> bool:
    """Merge a load into the daily HyperLogLog aircraft sketches. A day may span several loads."""

    def union_sketches(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        by_day = existing_df.unionByName(updates_df).groupBy("day")
        return by_day.agg(hll_union_agg("sketch").alias("sketch"))

    return table.merge(build_daily_aircraft_sketches(raw_df), union_sketches, load_id)
