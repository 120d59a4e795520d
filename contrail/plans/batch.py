"""Queries that run the batch jobs end to end on a data directory."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from contrail import schemas
from contrail.jobs.analysis import run_analysis, union_analysis_results
from contrail.jobs.check import run_quality_reports
from contrail.jobs.etl import run_etl
from contrail.jobs.extract import run_extract
from contrail.jobs.history import compact_history, read_history
from contrail.jobs.transform import QualityError, run_backfill, run_transform
from contrail.plans import inputs
from contrail.quality.checks import Thresholds, compute_relative_min_rows
from contrail.sources.files import join
from contrail.sources.lake import Lake
from contrail.sources.reports import QualityReportStore
from contrail.sources.scratch import create_scratch_folder
from contrail.sources.tables import read_table
from contrail.sources.zones import by_snapshot, open_processed_zone, open_raw_zone


def _with_row_counts(snapshots: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a per-snapshot row count column for each table, named after its keyword argument."""
    counts = (
        df.groupBy("snapshot_id").agg(count("*").alias(name))
        for name, df in tables.items()
    )
    joined = reduce(
        lambda left, right: left.join(right, "snapshot_id", "left"), counts, snapshots
    )
    return joined.fillna(0, list(tables))


def extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed API responses into typed raw snapshots and return the raw zone."""
    zones = inputs.create_empty_zones(spark)
    run_extract(inputs.responses(spark, data_dir), zones.raw, zones.rejects)
    return open_raw_zone(spark, zones.raw).read()


def transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate and publish the latest snapshot, and return the published rows."""
    zones = inputs.create_zones_from_raw_table(spark, data_dir)
    with suppress(QualityError):
        run_transform(spark, zones)
    status = QualityReportStore(spark, zones.reports).history().first().status
    published = Lake(spark, zones.lake).processed.read()
    return published.select(
        *schemas.PROCESSED_STATES.fieldNames(), lit(status).alias("status")
    )


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every snapshot against the default thresholds and return the saved reports."""
    zones = inputs.create_zones_from_raw_table(spark, data_dir)
    reports = run_quality_reports(spark, zones.raw, zones.reports)
    metric_columns = reports.drop("timestamp", "thresholds", "status").columns
    return reports.select(*metric_columns, "thresholds.*", "status")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all snapshots except those under half the mean size, and count rows per output."""
    zones = inputs.create_zones_from_raw_table(spark, data_dir)
    thresholds = Thresholds(
        min_rows=compute_relative_min_rows(inputs.raw(spark, data_dir))
    )
    quality_results = run_backfill(spark, zones, thresholds=thresholds).grades
    return _with_row_counts(
        quality_results.select("snapshot_id", "min_rows", "status"),
        stored_rows=open_processed_zone(spark, zones.processed).read(),
        published_rows=Lake(spark, zones.lake).processed.read(),
    )


def backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform, validate and publish the full history, and count dropped rows by reason."""
    zones = inputs.create_zones_from_raw_table(spark, data_dir)
    reconciliation = run_backfill(spark, zones).grades.select(
        "snapshot_id",
        "raw_rows",
        "no_callsign",
        "no_position",
        "no_country",
        col("row_count").alias("processed_rows"),
        "status",
    )
    return _with_row_counts(
        reconciliation, published_rows=Lake(spark, zones.lake).processed.read()
    )


def daily_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL for every poll and return its row counts in each zone and in the lake."""
    zones = inputs.create_empty_zones(spark)
    polls = run_etl(inputs.responses(spark, data_dir), zones).select(
        "snapshot_id", "status"
    )
    lake = Lake(spark, zones.lake)
    return _with_row_counts(
        polls,
        raw_rows=open_raw_zone(spark, zones.raw).read(),
        processed_rows=open_processed_zone(spark, zones.processed).read(),
        lake_raw_rows=lake.raw.read(),
        lake_processed_rows=lake.processed.read(),
    ).select(
        "snapshot_id",
        "raw_rows",
        "processed_rows",
        "status",
        "lake_raw_rows",
        "lake_processed_rows",
    )


def etl_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ETL for every poll and return the run summary of counts and statuses."""
    return run_etl(inputs.responses(spark, data_dir), inputs.create_empty_zones(spark))


def lake_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, rerun without the undersized snapshots, and return the lake's manifest entries."""
    zones = inputs.create_zones_from_raw_table(spark, data_dir)
    for min_rows in (1, compute_relative_min_rows(inputs.raw(spark, data_dir))):
        run_backfill(spark, zones, thresholds=Thresholds(min_rows=min_rows))
    return Lake(spark, zones.lake).versions().select("name", "version", "state")


def analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed snapshots, run the five standard analyses and export them as CSV."""
    processed_path = inputs.create_empty_zones(spark).processed
    open_processed_zone(spark, processed_path).replace(
        by_snapshot(inputs.load_flights(spark, data_dir))
    )
    return union_analysis_results(
        run_analysis(spark, processed_path, create_scratch_folder(spark, "analysis"))
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the legacy files and raw states into one history table and summarize it by day."""
    history_path = join(create_scratch_folder(spark, "history"), "states")
    legacy = read_table(spark, data_dir, "legacy_states")
    compact_history(inputs.raw(spark, data_dir), legacy, history_path)
    return (
        read_history(spark, history_path)
        .groupBy("day")
        .agg(
            count_distinct("snapshot_id").alias("snapshots"),
            count("*").alias("row_count"),
            count_if("is_legacy").alias("legacy_rows"),
            count_distinct("icao24").alias("aircraft"),
        )
    )
