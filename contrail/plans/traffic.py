"""Query plans for traffic, speed and altitude by country, carrier and time."""

from pyspark.sql import DataFrame, SparkSession

from contrail.analytics import standard, traffic
from contrail.plans import inputs
from contrail.sources.tables import read_table


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by report count, with their mean speed."""
    return standard.top_countries(
        standard.compute_country_totals(inputs.load_flights(spark, data_dir))
    )


def speed_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a speed histogram with 10 km/h bins."""
    return standard.compute_speed_histogram(inputs.load_flights(spark, data_dir))


def altitude_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by mean altitude."""
    return standard.get_top_countries_by_altitude(
        standard.compute_country_totals(inputs.load_flights(spark, data_dir))
    )


def speed_altitude_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between speed and barometric altitude."""
    return standard.compute_speed_altitude_correlation(
        inputs.load_flights(spark, data_dir)
    )


def fastest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 countries by mean speed, among those with over 30 speed readings."""
    return standard.fastest_countries(
        standard.compute_country_totals(inputs.load_flights(spark, data_dir))
    )


def daily_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 busiest countries per day, with their previous day's rank."""
    return traffic.rank_countries_by_day(inputs.load_flights(spark, data_dir))


def daily_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily reports, active aircraft and new aircraft, with a weekly moving average."""
    return traffic.compute_daily_trend(inputs.load_flights(spark, data_dir))


def monthly_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by month and country, with monthly subtotals and a grand total."""
    return traffic.compute_monthly_rollup(inputs.load_flights(spark, data_dir))


def country_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles, dispersion and speed-altitude correlation per country."""
    return traffic.compute_country_speed_profile(inputs.load_flights(spark, data_dir))


def speed_by_altitude_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed distribution within each 1000 m altitude band."""
    return traffic.compute_speed_by_altitude(inputs.load_flights(spark, data_dir))


def carrier_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by carrier, parsing the carrier code from each callsign."""
    carriers = read_table(spark, data_dir, "carriers")
    return traffic.compute_carrier_traffic(
        inputs.load_flights(spark, data_dir), carriers
    )
