"""Standalone data quality jobs for generating reports and quarantining invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from contrail.quality import checks
from contrail.quality.checks import DEFAULT_THRESHOLDS, Thresholds
from contrail.sources.reports import QualityReportStore
from contrail.sources.selection import SelectionLike
from contrail.sources.zones import open_raw


def check_dataset(
    states: DataFrame, report_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> dict:
    """Validate `states` as one dataset, then save and return the report. Requires `velocity_kmh`."""
    check_results = checks.evaluate_quality(states, thresholds=thresholds).withColumn(
        "snapshot_id", lit(None)
    )
    report = (
        QualityReportStore(states.sparkSession, report_dir)
        .write(check_results)
        .drop("snapshot_id")
    )
    return report.first().asDict(recursive=True)


def run_quality_reports(
    spark: SparkSession,
    raw_path: str,
    report_dir: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    snapshots: SelectionLike | None = None,
) -> DataFrame:
    """Validate all or selected raw snapshots after cleaning, then save and return the reports."""
    check_results = checks.evaluate_snapshots(
        open_raw(spark, raw_path).read(snapshots), thresholds
    )
    return QualityReportStore(spark, report_dir).write(check_results)


def run_quarantine(
    flights: DataFrame,
    valid_path: str,
    quarantine_path: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Split processed states into new valid and quarantine tables, and return the quarantined rows.

    Quarantined rows keep all their columns and gain a `reasons` column listing their violations.
    Raises an error if either path already exists.
    """
    flagged_df = checks.with_violation_reasons(flights, thresholds)
    flagged_df.where(isnull("reasons")).drop("reasons").write.parquet(valid_path)
    flagged_df.where(isnotnull("reasons")).write.parquet(quarantine_path)
    return flights.sparkSession.read.schema(flagged_df.schema).parquet(quarantine_path)
