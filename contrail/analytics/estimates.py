"""Approximate analytics that use sketches and samples to avoid a full shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    when,
    xxhash64,
)

from contrail.functions.codes import normalize_code
from contrail.functions.times import snapshot_day, snapshot_month
from contrail.operators.cleaning import (
    deduplicate_states,
    drop_missing_measures,
    get_state_key,
)
from contrail.operators.frequent import find_frequent_values
from contrail.operators.periods import fill_missing_days

# Each daily sketch has 2**14 registers: at most 16 kB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def estimate_monthly_aircraft(
    flights: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Count reports and estimate distinct aircraft per month and country."""
    return flights.groupBy(snapshot_month().alias("month"), "origin_country").agg(
        count("*").alias("flight_count"),
        approx_count_distinct("icao24", relative_error).alias("aircraft_estimate"),
    )


def build_daily_aircraft_sketches(raw: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of distinct aircraft for each `day` in the input."""
    # Hash the address first, because the sketch would otherwise ignore empty strings.
    address_hash = when(isnotnull("icao24"), xxhash64("icao24"))
    sketch = hll_sketch_agg(address_hash, _HLL_LG_CONFIG_K).alias("sketch")
    return raw.groupBy(snapshot_day().alias("day")).agg(sketch)


def estimate_rolling_aircraft(
    sketches: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct aircraft over trailing windows (in days) ending on each calendar day."""
    exploded_sketches = sketches.select(
        "day",
        "sketch",
        explode(sequence(lit(0), lit(max(window_sizes) - 1))).alias("age"),
    )

    def estimate_for_window(window_days: int) -> Column:
        merged = hll_union_agg(when(col("age") < window_days, col("sketch")))
        return hll_sketch_estimate(merged).alias(f"aircraft_{window_days}d")

    window_end = date_add("day", "age").alias("day")
    estimates = exploded_sketches.groupBy(window_end).agg(
        *map(estimate_for_window, window_sizes)
    )
    return (
        fill_missing_days(sketches.select("day"))
        .join(estimates, "day", "left")
        .fillna(0)
    )


def estimate_daily_quantiles(flights: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of speed and altitude per day."""
    probabilities = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
    unpivoted = flights.withColumn("day", snapshot_day()).unpivot(
        "day", ["velocity_kmh", "baro_altitude"], "measure", "value"
    )
    quantiles = percentile_approx(
        "value", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        drop_missing_measures(unpivoted, "value", keep_nan=False)
        .groupBy("day", "measure")
        .agg(
            count("*").alias("value_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def find_frequent_callsigns(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy-hitter callsigns, such as placeholders and test strings."""
    frequent = find_frequent_values(raw, normalize_code("callsign"), min_share)
    return frequent.withColumnRenamed("value", "callsign")


def country_sample(flights: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Draw a stratified uniform sample of up to `size` states per country, with sampling weights.

    The states with the lowest seeded key hashes are selected, so the result is independent of
    input order and partitioning. Each task keeps only its local top `size` before the shuffle.
    """
    state_key = get_state_key(flights)
    states = deduplicate_states(flights, "icao24", "origin_country")
    sample_window = Window.partitionBy("origin_country").orderBy(
        xxhash64(lit(seed), *state_key), *state_key
    )
    sampled = states.withColumn("ticket", row_number().over(sample_window)).where(
        col("ticket") <= size
    )
    weight = count("*") / least(count("*"), lit(size))
    weights = states.groupBy("origin_country").agg(weight.alias("weight"))
    return sampled.join(weights, "origin_country").select(*states.columns, "weight")
