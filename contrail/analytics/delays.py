"""Delay, cancellation and on-time performance metrics for flight legs.

Input legs must have normalized codes, plus the delay columns for functions that use them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, desc, rank, try_divide

from contrail.functions.numbers import round_down, sum_or_zero
from contrail.functions.times import minutes_between, utc_month
from contrail.operators.cleaning import drop_missing_measures
from contrail.operators.legs import LATE_MINUTES, is_cancelled
from contrail.operators.ranking import top_k
from contrail.operators.runs import RunSpec, label_runs
from contrail.operators.totals import aggregate_grouping_sets
from contrail.sources.scratch import materialize

# Consecutive legs with a longer scheduled ground time than this are treated as independent.
MAX_TURNAROUND_MINUTES = 180


def compute_delays_by_carrier_and_origin(legs: DataFrame) -> DataFrame:
    """Compute mean delays per carrier and origin, plus the carrier's overall mean arrival delay."""
    carrier_window = Window.partitionBy("carrier")
    carrier_avg = try_divide(
        F.sum("minutes").over(carrier_window), F.sum("arrivals").over(carrier_window)
    )
    delay_stats = (
        drop_missing_measures(legs, "carrier")
        .groupBy("carrier", "origin")
        .agg(
            count("*").alias("legs"),
            avg("departure_delay").alias("avg_departure_delay"),
            avg("arrival_delay").alias("avg_arrival_delay"),
            F.sum("arrival_delay").alias("minutes"),
            count("arrival_delay").alias("arrivals"),
        )
        .withColumn("carrier_avg_arrival_delay", carrier_avg)
    )
    return drop_missing_measures(delay_stats, "origin").drop("minutes", "arrivals")


def get_most_delayed_airports(
    legs: DataFrame, airports: DataFrame, k: int = 10, count_threshold: int = 30
) -> DataFrame:
    """Return the top `k` airports by mean delay, given more than `count_threshold` departures."""
    airport_delays = (
        drop_missing_measures(legs, "origin", "departure_delay")
        .groupBy(col("origin").alias("airport_code"))
        .agg(
            count("*").alias("departures"),
            avg("departure_delay").alias("avg_departure_delay"),
        )
        .where(col("departures") > count_threshold)
        .join(airports, "airport_code", "left")
        .select("airport_code", "airport_name", "departures", "avg_departure_delay")
    )
    return top_k(airport_delays, "avg_departure_delay", "airport_code", k)


def cancellation_rates(legs: DataFrame) -> DataFrame:
    """Compute cancellation rates by carrier and month, with subtotals and a grand total."""
    monthly_counts = (
        drop_missing_measures(legs, "carrier", "sched_departure")
        .groupBy("carrier", utc_month("sched_departure").alias("month"))
        .agg(count("*").alias("legs"), count_if("cancelled").alias("cancelled_legs"))
    )
    grouping_sets = {
        "carrier_month": ["carrier", "month"],
        "carrier": ["carrier"],
        "month": ["month"],
        "total": [],
    }
    counts = (sum_or_zero(name).alias(name) for name in ("legs", "cancelled_legs"))
    rate = try_divide("cancelled_legs", "legs")
    return aggregate_grouping_sets(monthly_counts, grouping_sets, *counts).withColumn(
        "cancellation_rate", rate
    )


def compute_delay_histogram(legs: DataFrame, bin_minutes: int = 15) -> DataFrame:
    """Compute a histogram of arrival delays, with each bin's share and cumulative share."""
    # Unpartitioned windows are safe here because their input has only one row per bin.
    cumulative_window = Window.orderBy("delay_bin")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("legs").over(full_window)
    return (
        drop_missing_measures(legs, "arrival_delay")
        .groupBy(
            round_down("arrival_delay", bin_minutes).cast("long").alias("delay_bin")
        )
        .agg(count("*").alias("legs"))
        .withColumns(
            {
                "share": col("legs") / total,
                "cumulative_share": F.sum("legs").over(cumulative_window) / total,
            }
        )
    )


def compute_on_time_performance(legs: DataFrame) -> DataFrame:
    """Compute each carrier's monthly share of on-time arrivals and its rank within the month."""
    rank_window = Window.partitionBy("month").orderBy(desc("on_time_share"))
    return (
        drop_missing_measures(legs, "carrier", "sched_departure", "arrival_delay")
        .groupBy(utc_month("sched_departure").alias("month"), "carrier")
        .agg(
            count("*").alias("arrivals"),
            count_if(col("arrival_delay") < LATE_MINUTES).alias("on_time"),
        )
        .withColumn("on_time_share", col("on_time") / col("arrivals"))
        .withColumn("carrier_rank", rank().over(rank_window))
    )


def _build_rotations(
    legs: DataFrame, lag_cols: list[str], link_condition: Column, *extra_cols: str
) -> DataFrame:
    """Order each aircraft's non-cancelled legs by schedule and label runs of linked legs."""
    active_legs = drop_missing_measures(
        legs.where(~is_cancelled()), "icao24", "sched_departure"
    )
    rotations = active_legs.select(
        "leg_id", "icao24", "sched_departure", *lag_cols, *extra_cols
    )
    run_spec = RunSpec(
        ["icao24"],
        ["sched_departure", "leg_id"],
        lag_cols,
        link_condition,
        head=["leg_id"],
    )
    return label_runs(materialize(rotations), run_spec)


def _scheduled_turnaround() -> Column:
    return minutes_between("previous.sched_arrival", "sched_departure")


def knock_on_delays(
    legs: DataFrame, max_turnaround: float = MAX_TURNAROUND_MINUTES
) -> DataFrame:
    """Trace each late departure to the root leg of its delay chain, `depth` legs earlier.

    A delay propagates from the aircraft's previous leg if that leg arrived late and the scheduled
    turnaround is between 0 and `max_turnaround` minutes.
    """
    departs_late = col("departure_delay") >= LATE_MINUTES
    follows_late_arrival = col("previous.arrival_delay") >= LATE_MINUTES
    within_turnaround = _scheduled_turnaround().between(0, max_turnaround)
    is_knock_on = departs_late & follows_late_arrival & within_turnaround
    return (
        _build_rotations(
            legs, ["sched_arrival", "arrival_delay"], is_knock_on, "departure_delay"
        )
        .where(departs_late)
        .select(
            "leg_id",
            "departure_delay",
            col("head.leg_id").alias("root_leg_id"),
            col("step").cast("int").alias("depth"),
        )
    )


def compute_turnaround_stats(
    legs: DataFrame, max_turnaround: float = MAX_TURNAROUND_MINUTES
) -> DataFrame:
    """Compute mean turnaround times and delay recovery counts per airport.

    A late arrival counts as recovered if the aircraft's next departure is on time.
    """
    scheduled_minutes = _scheduled_turnaround()
    delay_change = col("departure_delay") - col("previous.arrival_delay")
    same_airport = col("previous.destination") == col("origin")
    is_turnaround = same_airport & scheduled_minutes.between(0, max_turnaround)
    arrived_late = col("previous.arrival_delay") >= LATE_MINUTES
    lag_cols = ["sched_arrival", "arrival_delay", "destination"]
    return (
        _build_rotations(legs, lag_cols, is_turnaround, "origin", "departure_delay")
        .where(delay_change.isNotNull())
        .groupBy(col("origin").alias("airport_code"))
        .agg(
            count("*").alias("turnarounds"),
            avg(scheduled_minutes).alias("avg_scheduled_minutes"),
            avg(scheduled_minutes + delay_change).alias("avg_actual_minutes"),
            count_if(arrived_late).alias("late_arrivals"),
            count_if(arrived_late & (col("departure_delay") < LATE_MINUTES)).alias(
                "recovered"
            ),
        )
    )
