"""The five standard queries over processed states.

Counts are of rows, not distinct aircraft. Values are not validated: out-of-range values are
included, nulls are ignored, and NaN propagates to the mean. Country names are matched exactly,
and ties are broken by country name in ascending byte order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    isnotnull,
    rint,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from contrail.functions.numbers import correlation, mean_to_hundredths, round_half_away
from contrail.operators.cleaning import drop_missing_measures
from contrail.operators.ranking import top_k


def compute_country_totals(flights: DataFrame) -> DataFrame:
    """Compute the per-country counts and rounded means used by all three rankings."""
    return flights.groupBy("origin_country").agg(
        count("*").alias("flight_count"),
        count("velocity_kmh").alias("speed_rows"),
        mean_to_hundredths("velocity_kmh").alias("avg_velocity"),
        F.round(avg("baro_altitude")).alias("avg_altitude"),
    )


def top_countries(totals: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` countries by report count, with their mean speed."""
    countries = totals.select("origin_country", "flight_count", "avg_velocity")
    return top_k(countries, "flight_count", "origin_country", k)


def get_top_countries_by_altitude(totals: DataFrame, k: int = 15) -> DataFrame:
    """Return the top `k` countries by mean altitude, rounded to whole metres."""
    countries = drop_missing_measures(totals, "avg_altitude").select(
        "origin_country", "avg_altitude"
    )
    return top_k(countries, "avg_altitude", "origin_country", k)


def fastest_countries(
    totals: DataFrame, k: int = 10, count_threshold: int = 30
) -> DataFrame:
    """Return the top `k` countries by mean speed, given more than `count_threshold` readings."""
    countries = totals.where(col("speed_rows") > count_threshold)
    countries = countries.select("origin_country", "avg_velocity")
    return top_k(countries, "avg_velocity", "origin_country", k)


def compute_speed_histogram(flights: DataFrame) -> DataFrame:
    """Count reports by speed rounded to the nearest 10 km/h, in ascending order of speed."""
    return (
        drop_missing_measures(flights, "velocity_kmh")
        .groupBy(_speed_bin())
        .count()
        .orderBy("speed_bin")
    )


def compute_speed_altitude_correlation(flights: DataFrame) -> DataFrame:
    """Return one row with Pearson's r of speed and barometric altitude, null if undefined."""
    pairs = drop_missing_measures(flights, "velocity_kmh", "baro_altitude")
    return pairs.agg(
        correlation("velocity_kmh", "baro_altitude").alias("corr_speed_altitude")
    )


def aggregate_speed_stats(flights: DataFrame) -> DataFrame:
    """Pre-aggregate sums and moments by country and speed bin, so one scan serves all queries."""
    is_complete_pair = isnotnull("velocity_kmh") & isnotnull("baro_altitude")
    speed, altitude = (
        when(is_complete_pair, col(name)) for name in ("velocity_kmh", "baro_altitude")
    )

    def summary_stats(value: Column) -> Column:
        agg_funcs = {"low": F.min, "high": F.max, "mean": avg, "variance": var_pop}
        return struct(
            *(agg_func(value).alias(name) for name, agg_func in agg_funcs.items())
        )

    return flights.groupBy("origin_country", _speed_bin()).agg(
        count("*").alias("reports"),
        count("velocity_kmh").alias("speeds"),
        F.sum(rint(col("velocity_kmh") * 100)).alias("hundredths"),
        count("baro_altitude").alias("altitudes"),
        F.sum("baro_altitude").alias("metres"),
        count(speed).alias("pairs"),
        summary_stats(speed).alias("speed"),
        summary_stats(altitude).alias("altitude"),
        covar_pop(speed, altitude).alias("covariance"),
    )


def compute_totals_from_stats(stats: DataFrame) -> DataFrame:
    """Derive the `compute_country_totals` result from `aggregate_speed_stats` output."""
    return stats.groupBy("origin_country").agg(
        F.sum("reports").alias("flight_count"),
        F.sum("speeds").alias("speed_rows"),
        (F.round(try_divide(F.sum("hundredths"), F.sum("speeds"))) / 100).alias(
            "avg_velocity"
        ),
        F.round(try_divide(F.sum("metres"), F.sum("altitudes"))).alias("avg_altitude"),
    )


def compute_histogram_from_stats(stats: DataFrame) -> DataFrame:
    """Derive the `compute_speed_histogram` result from `aggregate_speed_stats` output."""
    bins = drop_missing_measures(stats, "speed_bin").groupBy("speed_bin")
    return bins.agg(F.sum("speeds").alias("count")).orderBy("speed_bin")


def compute_correlation_from_stats(stats: DataFrame) -> DataFrame:
    """Derive the `compute_speed_altitude_correlation` result from `aggregate_speed_stats` output.

    Combines the within-group and between-group variances and covariances.
    """

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(col("pairs") * value), F.sum("pairs"))

    x, y = col("speed"), col("altitude")
    mean_x, mean_y = stats.agg(weighted_mean(x.mean), weighted_mean(y.mean)).first()
    dx, dy = x.mean - mean_x, y.mean - mean_y
    stddev_product = sqrt(weighted_mean(x.variance + dx * dx)) * sqrt(
        weighted_mean(y.variance + dy * dy)
    )
    has_variance = (F.min(x.low) < F.max(x.high)) & (F.min(y.low) < F.max(y.high))
    r = when(
        has_variance,
        try_divide(weighted_mean(col("covariance") + dx * dy), stddev_product),
    )
    return stats.agg(r.alias("corr_speed_altitude"))


def _speed_bin() -> Column:
    return round_half_away("velocity_kmh", -1).alias("speed_bin")
