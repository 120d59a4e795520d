"""Reconciliation job: find uploads with missing, duplicated or modified rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit

from contrail.sources.lake import Lake
from contrail.sources.zones import open_raw


def reconcile(source_df: DataFrame, lake_df: DataFrame) -> DataFrame:
    """Compare the source and lake copies of each snapshot as multisets of full rows.

    Null equals null and NaN equals NaN. A modified row counts as both missing and extra. Rows are
    grouped by all columns rather than by a hash, so hash collisions cannot mask a difference.
    """
    tagged_df = source_df.withColumn("in_source", lit(True)).unionByName(
        lake_df.select(source_df.columns).withColumn("in_source", lit(False))
    )
    count_diff = col("source_rows") - col("lake_rows")
    return (
        tagged_df.groupBy(source_df.columns)
        .agg(
            count_if("in_source").alias("source_rows"),
            count_if(~col("in_source")).alias("lake_rows"),
        )
        .groupBy("snapshot_id")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("lake_rows").alias("lake_rows"),
            F.sum(greatest(count_diff, lit(0))).alias("missing_rows"),
            F.sum(greatest(-count_diff, lit(0))).alias("extra_rows"),
        )
        .withColumn("in_sync", col("missing_rows") + col("extra_rows") == 0)
    )


def reconcile_lake(
    spark: SparkSession, raw: str, lake: str | None, container: str | None = None
) -> DataFrame:
    """Compare the raw zone with the lake. Unpublished or lost snapshots are reported as missing."""
    published = Lake(spark, lake, container).raw
    return reconcile(open_raw(spark, raw).read(), published.read(published.intact()))
