"""Analysis job: run the five standard analyses and export four of the results as CSV."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc, col, desc, lit, row_number

from contrail.analytics import standard
from contrail.quality.checks import FAIL
from contrail.sources.reports import QualityReportStore, export_csv
from contrail.sources.scratch import checkpoint, materialize
from contrail.sources.selection import Selection
from contrail.sources.zones import open_processed_zone

log = logging.getLogger(__name__)

FLIGHTS_VIEW = "flights"


def register_flights(
    spark: SparkSession,
    processed: str,
    snapshot_id: str | None = None,
    reports: str | None = None,
) -> DataFrame:
    """Register all processed snapshots, or a single one, as the `flights` temporary view.

    If the quality report directory `reports` is given, snapshots whose latest status is FAIL are
    excluded. Raises FileNotFoundError if no snapshots remain.
    """
    zone = open_processed_zone(spark, processed)
    snapshots = zone.stored(None if snapshot_id is None else [snapshot_id])
    if reports:
        failed_reports = (
            QualityReportStore(spark, reports).current().where(col("status") == FAIL)
        )
        snapshots -= Selection.of(spark, failed_reports)
    if not snapshots:
        raise FileNotFoundError(f"no snapshot to analyse in {processed}")
    zone.read(snapshots).createOrReplaceTempView(FLIGHTS_VIEW)
    return spark.table(FLIGHTS_VIEW)


def run_analysis(
    spark: SparkSession,
    processed: str,
    output: str,
    snapshot_id: str | None = None,
    reports: str | None = None,
) -> dict[str, DataFrame]:
    """Write the four result tables as `<name>.csv` under `output` and return all five results.

    The flight data is scanned only once.
    """
    flights = register_flights(spark, processed, snapshot_id, reports)
    speed_stats = materialize(standard.aggregate_speed_stats(flights))
    totals = checkpoint(standard.compute_totals_from_stats(speed_stats))
    results = {
        "top_countries": standard.top_countries(totals),
        "speed_distribution": standard.compute_histogram_from_stats(speed_stats),
        "avg_altitude": standard.get_top_countries_by_altitude(totals),
        "fastest_countries": standard.fastest_countries(totals),
    }
    for name, result_df in results.items():
        export_csv(result_df, output, name)
    correlation = checkpoint(standard.compute_correlation_from_stats(speed_stats))
    log.info("correlation between speed and altitude: %s", correlation.first()[0])
    return results | {"correlation": correlation}


def union_analysis_results(results: dict[str, DataFrame]) -> DataFrame:
    """Union the five results into one DataFrame, numbering each `report`'s rows in sort order."""
    # Report name -> (metric column, optional count column, sort order).
    report_specs = {
        "top_countries": ("avg_velocity", "flight_count", desc("flight_count")),
        "speed_distribution": ("speed_bin", "count", asc("speed_bin")),
        "avg_altitude": ("avg_altitude", None, desc("avg_altitude")),
        "fastest_countries": ("avg_velocity", None, desc("avg_velocity")),
        "correlation": ("corr_speed_altitude", None, asc("corr_speed_altitude")),
    }

    def to_common_schema(report_name: str) -> DataFrame:
        metric_col, count_col, sort_order = report_specs[report_name]
        result_df = results[report_name]
        country = (
            col("origin_country")
            if "origin_country" in result_df.columns
            else lit(None)
        )
        return result_df.select(
            lit(report_name).alias("report"),
            row_number().over(Window.orderBy(sort_order, country)).alias("position"),
            country.cast("string").alias("origin_country"),
            (col(count_col) if count_col else lit(None))
            .cast("long")
            .alias("row_count"),
            col(metric_col).alias("metric"),
        )

    return reduce(DataFrame.unionByName, map(to_common_schema, report_specs))
