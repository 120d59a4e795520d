"""Traffic metrics by time, country and carrier. Means ignore null and NaN and are not rounded."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from contrail.functions import codes
from contrail.functions.numbers import (
    correlation,
    nan_to_null,
    round_down,
    round_half_away,
    sum_or_zero,
)
from contrail.functions.times import snapshot_day, snapshot_month
from contrail.operators.cleaning import is_airborne, drop_missing_measures
from contrail.operators.periods import days_window, with_previous_period
from contrail.operators.ranking import compute_exact_quantiles
from contrail.operators.totals import aggregate_grouping_sets
from contrail.sources.scratch import checkpoint


def _pre_aggregate(flights: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute each group's report count and partial speed aggregates for `_combined_avg_speed`."""
    speed = nan_to_null("velocity_kmh")
    return flights.groupBy(*keys).agg(
        count("*").alias("reports"),
        F.sum(speed).alias("speed_sum"),
        count(speed).alias("speeds"),
    )


def _combined_avg_speed() -> Column:
    return try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_velocity")


def rank_countries_by_day(flights: DataFrame, k: int = 20) -> DataFrame:
    """Return each day's `k` busiest countries, with their rank on the previous day with traffic."""
    rank_window = Window.partitionBy("day").orderBy(
        desc("flight_count"), "origin_country"
    )
    ranked = checkpoint(
        flights.groupBy(snapshot_day().alias("day"), "origin_country")
        .agg(
            count("*").alias("flight_count"),
            avg(nan_to_null("velocity_kmh")).alias("avg_velocity"),
        )
        .withColumn("country_rank", row_number().over(rank_window))
    )
    days = with_previous_period(
        ranked.where(col("country_rank") == 1).select("day"), "day"
    )
    previous_ranks = ranked.select("day", "origin_country", "country_rank")
    previous_ranks = previous_ranks.toDF(
        "previous_day", "origin_country", "previous_rank"
    )
    return (
        ranked.where(col("country_rank") <= k)
        .join(days, "day")
        .join(previous_ranks, ["previous_day", "origin_country"], "left")
        .select(
            "day",
            "origin_country",
            "country_rank",
            "flight_count",
            "avg_velocity",
            "previous_rank",
        )
    )


def compute_daily_trend(flights: DataFrame) -> DataFrame:
    """Count daily reports and active, airborne and new aircraft.

    Also computes a seven-day moving average of active aircraft.
    """
    has_icao24 = isnotnull("icao24")
    return (
        flights.groupBy("icao24", snapshot_day().alias("day"))
        .agg(count("*").alias("reports"), bool_or(is_airborne()).alias("flew"))
        # Skew is not a concern for this window: each aircraft now has at most one row per day.
        .withColumn("first_day", F.min("day").over(Window.partitionBy("icao24")))
        .groupBy("day")
        .agg(
            F.sum("reports").alias("flight_count"),
            count_if(has_icao24).alias("aircraft"),
            count_if(has_icao24 & col("flew")).alias("airborne_aircraft"),
            count_if(has_icao24 & (col("day") == col("first_day"))).alias(
                "new_aircraft"
            ),
        )
        .withColumn("aircraft_7d_mean", avg("aircraft").over(days_window(-6, 0)))
    )


def compute_monthly_rollup(flights: DataFrame) -> DataFrame:
    """Roll up traffic by month and country, with each row's share of its parent level.

    States are pre-aggregated to one row per aircraft, month and country, so the exact distinct
    counts for the three grouping sets don't expand the full input threefold.
    """
    per_aircraft = _pre_aggregate(
        flights, snapshot_month().alias("month"), "origin_country", "icao24"
    )
    parent_window = Window.partitionBy(
        "level", when(col("level") == "country", col("month"))
    )
    share = try_divide("flight_count", F.sum("flight_count").over(parent_window))
    return aggregate_grouping_sets(
        per_aircraft,
        {"country": ["month", "origin_country"], "month": ["month"], "total": []},
        sum_or_zero("reports").alias("flight_count"),
        count_distinct("icao24").alias("aircraft"),
        _combined_avg_speed(),
    ).withColumn("share", coalesce(share, lit(1.0)))


def compute_country_speed_profile(
    flights: DataFrame, count_threshold: int = 30
) -> DataFrame:
    """Compute exact speed percentiles, standard deviation and altitude correlation per country."""
    speeds = drop_missing_measures(flights, "velocity_kmh", keep_nan=False)
    moments = speeds.groupBy("origin_country").agg(
        count("*").alias("speed_rows"),
        stddev_samp("velocity_kmh").alias("stddev_kmh"),
        correlation("velocity_kmh", nan_to_null("baro_altitude")).alias(
            "corr_speed_altitude"
        ),
    )
    probabilities = {"p05": 0.05, "median": 0.5, "p95": 0.95}
    return (
        moments.where(col("speed_rows") > count_threshold)
        .join(
            compute_exact_quantiles(
                speeds, ["origin_country"], "velocity_kmh", probabilities
            ),
            "origin_country",
        )
        .select(
            "origin_country",
            "speed_rows",
            *probabilities,
            "stddev_kmh",
            "corr_speed_altitude"
        )
    )


def compute_speed_by_altitude(
    flights: DataFrame, band_metres: float = 1000
) -> DataFrame:
    """Compute a 2D histogram of altitude bands and 10 km/h bins, with shares within each band."""
    band_total = F.sum("row_count").over(Window.partitionBy("altitude_band"))
    return (
        drop_missing_measures(flights, "velocity_kmh", "baro_altitude", keep_nan=False)
        .groupBy(
            round_down("baro_altitude", band_metres).alias("altitude_band"),
            round_half_away("velocity_kmh", -1).alias("speed_bin"),
        )
        .agg(count("*").alias("row_count"))
        .withColumn("band_share", col("row_count") / band_total)
    )


def compute_carrier_traffic(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Aggregate traffic by airline callsign's carrier code. Unmatched carriers have a null name."""
    # Pre-aggregate so the callsign regex runs once per flight instead of once per report.
    per_flight = _pre_aggregate(
        flights, codes.normalize_code("callsign").alias("callsign"), "icao24"
    )
    totals = per_flight.groupBy(
        codes.carrier_code("callsign").alias("carrier_code")
    ).agg(
        F.sum("reports").alias("flight_count"),
        count_distinct("callsign").alias("callsigns"),
        count_distinct("icao24").alias("aircraft"),
        _combined_avg_speed(),
    )
    carrier_names = carriers.select("carrier_code", "carrier_name")
    return (
        drop_missing_measures(totals, "carrier_code")
        .join(carrier_names, "carrier_code", "left")
        .select(*carrier_names.columns, *totals.columns[1:])
    )
