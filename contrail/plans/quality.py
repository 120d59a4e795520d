"""Data quality checks, profiling and monitoring queries."""

from pyspark.sql import DataFrame, SparkSession

from contrail.functions.times import snapshot_day
from contrail.jobs.check import check_dataset, run_quarantine
from contrail.operators.cleaning import with_speed_kmh
from contrail.plans import inputs
from contrail.quality import calibration, checks, feed, identifiers, profile
from contrail.quality.checks import NULL_COUNT_COLUMNS, RANGE_COUNT_COLUMNS
from contrail.schemas import STATE_COLUMNS, THRESHOLDS
from contrail.sources.files import join
from contrail.sources.reports import QualityReportStore
from contrail.sources.scratch import create_scratch_folder
from contrail.sources.tables import read_table


def mean_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each snapshot's mean barometric altitude, as reported by the transform job."""
    metrics = checks.compute_snapshot_metrics(inputs.raw(spark, data_dir))
    return metrics.select("snapshot_id", "altitude_rows", "mean_altitude")


def quality_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each snapshot's rows before and after cleaning."""
    metrics = checks.compute_snapshot_metrics(inputs.raw(spark, data_dir))
    return metrics.select("snapshot_id", "raw_rows", "row_count")


def quality_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing coordinates and countries in each snapshot before cleaning."""
    results = checks.evaluate_quality(
        with_speed_kmh(inputs.raw(spark, data_dir)), "snapshot_id"
    )
    return results.select("snapshot_id", *NULL_COUNT_COLUMNS)


def quality_range_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range speeds and altitudes in the processed states, by country."""
    results = checks.evaluate_quality(
        inputs.load_flights(spark, data_dir), "origin_country"
    )
    return results.select("origin_country", *RANGE_COUNT_COLUMNS)


def quality_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's quality status: PASS, WARN or FAIL."""
    return checks.evaluate_snapshots(inputs.raw(spark, data_dir)).select(
        "snapshot_id", "status"
    )


def write_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all processed states as one dataset and return the saved report."""
    reports_dir = create_scratch_folder(spark, "reports")
    check_dataset(inputs.load_flights(spark, data_dir), reports_dir)
    report = QualityReportStore(spark, reports_dir).history()
    return report.select(
        "row_count", *NULL_COUNT_COLUMNS, *RANGE_COUNT_COLUMNS, "thresholds.*", "status"
    )


def raw_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard checks on each day's raw states, where null counts are still meaningful."""
    results = checks.evaluate_quality(
        with_speed_kmh(inputs.raw(spark, data_dir)), snapshot_day().alias("day")
    )
    return results.drop(*THRESHOLDS.fieldNames())


def quality_custom_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every snapshot against each named set of threshold overrides."""
    threshold_sets = read_table(spark, data_dir, "threshold_sets")
    return checks.evaluate_threshold_sets(
        inputs.raw(spark, data_dir), threshold_sets
    ).select(
        "set_name",
        "snapshot_id",
        *THRESHOLDS.fieldNames(),
        "row_count",
        *RANGE_COUNT_COLUMNS,
        "status"
    )


def quarantine_invalid_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the processed states into valid and invalid rows, and return the invalid ones."""
    output_dir = create_scratch_folder(spark, "quarantine")
    flights = inputs.load_flights(spark, data_dir)
    return run_quarantine(
        flights, join(output_dir, "valid"), join(output_dir, "invalid")
    ).select(
        "snapshot_id",
        "state_pos",
        "icao24",
        "longitude",
        "latitude",
        "baro_altitude",
        "velocity_kmh",
        "reasons",
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each state column's nulls, empty values, distinct values and range."""
    return profile.profile_columns(inputs.raw(spark, data_dir), STATE_COLUMNS)


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in a legacy raw folder, flagging the snapshots and the latest one."""
    return profile.catalog_files(read_table(spark, data_dir, "legacy_states"))


def daily_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify days with a missed run or unusually low feed volume."""
    return feed.compute_feed_health(inputs.raw(spark, data_dir))


def speed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each day's speed histogram and the previous one."""
    return feed.compute_speed_drift(inputs.load_flights(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the aircraft added, retained and removed between consecutive snapshots."""
    return feed.compute_snapshot_changes(inputs.raw(spark, data_dir))


def sensor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's coverage and the number of reports that only it received."""
    return feed.compute_sensor_coverage(inputs.raw(spark, data_dir))


def speed_limit_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate a speed limit per altitude band by clipping outliers until convergence."""
    return calibration.calibrate_speed_limits(inputs.load_flights(spark, data_dir))


def report_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize report age at poll time by day, counting stale and future-dated reports."""
    return feed.compute_report_freshness(inputs.raw(spark, data_dir))


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transponder addresses used by multiple aircraft at the same time."""
    return identifiers.find_shared_addresses(inputs.raw(spark, data_dir))


def country_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant spellings that split a country's traffic to the canonical spelling."""
    return identifiers.find_country_variants(inputs.raw(spark, data_dir))


def unlisted_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find carrier and airport codes in the legs that are missing from the lookup tables."""
    lookup_tables = (
        read_table(spark, data_dir, name) for name in ("carriers", "airports")
    )
    legs = inputs.load_legs(spark, data_dir, carriers=True, airports=True)
    return identifiers.find_unknown_codes(legs, *lookup_tables)
