"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from contrail.analytics import estimates
from contrail.jobs.history import merge_aircraft_sketches
from contrail.plans import inputs
from contrail.sources.merge_table import MergeTable
from contrail.sources.scratch import create_scratch_folder


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct aircraft per country and month."""
    return estimates.estimate_monthly_aircraft(inputs.load_flights(spark, data_dir))


def approx_rolling_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day distinct aircraft counts from stored sketches."""
    sketches = MergeTable(spark, create_scratch_folder(spark, "sketches"))
    merge_aircraft_sketches(inputs.raw(spark, data_dir), sketches, "history")
    return estimates.estimate_rolling_aircraft(sketches.read())


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily speed and altitude quantiles to monitor the distribution tails."""
    return estimates.estimate_daily_quantiles(inputs.load_flights(spark, data_dir))


def frequent_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find callsigns that account for at least 0.1% of all reports."""
    return estimates.find_frequent_callsigns(inputs.raw(spark, data_dir))


def country_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 200 reports per country."""
    return estimates.country_sample(inputs.load_flights(spark, data_dir))
