"""Delay, cancellation and route queries over scheduled flight legs."""

from pyspark.sql import DataFrame, SparkSession

from contrail.analytics import delays, network
from contrail.jobs.history import run_leg_delays
from contrail.plans import inputs
from contrail.sources.scratch import create_scratch_folder
from contrail.sources.tables import read_table


def leg_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of deduplicated legs with standardized codes and delays."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("flight_legs", "carriers", "airports")
    )
    return run_leg_delays(*tables, create_scratch_folder(spark, "legs"))


def delay_by_carrier_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delays by carrier and departure airport."""
    legs = inputs.load_legs(spark, data_dir, carriers=True, airports=True)
    return delays.compute_delays_by_carrier_and_origin(legs)


def most_delayed_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 airports with the highest mean departure delay."""
    airports = read_table(spark, data_dir, "airports")
    return delays.get_most_delayed_airports(
        inputs.load_legs(spark, data_dir, airports=True), airports
    )


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate overall, by carrier, by month and by both."""
    return delays.cancellation_rates(inputs.load_legs(spark, data_dir, carriers=True))


def delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of arrival delays in 15-minute bins, with cumulative shares."""
    return delays.compute_delay_histogram(inputs.load_legs(spark, data_dir))


def on_time_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's monthly on-time rate and rank."""
    return delays.compute_on_time_performance(
        inputs.load_legs(spark, data_dir, carriers=True)
    )


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each late departure back to the leg where the aircraft's delay originated."""
    return delays.knock_on_delays(inputs.load_legs(spark, data_dir))


def monthly_route_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count legs by month and route, with the month-over-month change."""
    return network.compute_monthly_route_volume(
        inputs.load_legs(spark, data_dir, airports=True)
    )


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's hub score in the network of flown routes."""
    return network.compute_hub_scores(inputs.load_legs(spark, data_dir, airports=True))


def airport_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of legs between airport pairs over regularly flown routes."""
    return network.compute_min_hops(inputs.load_legs(spark, data_dir, airports=True))


def airport_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnaround times per airport and how often a turnaround absorbs a delay."""
    return delays.compute_turnaround_stats(
        inputs.load_legs(spark, data_dir, airports=True)
    )
