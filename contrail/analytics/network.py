"""Analytics on the route network between airports. Input legs must have normalized codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_format,
    lag,
    trunc,
    when,
)

from contrail.functions.times import utc_date
from contrail.operators.cleaning import drop_missing_measures
from contrail.operators.graph import page_rank, compute_shortest_hops
from contrail.operators.legs import is_cancelled
from contrail.sources.scratch import checkpoint


def compute_monthly_route_volume(legs: DataFrame) -> DataFrame:
    """Count scheduled and flown legs per month and route, with the month-over-month change.

    The change is null for the first month in the data, which has no baseline.
    """
    month_start = trunc(utc_date("sched_departure"), "month")
    volumes = checkpoint(
        drop_missing_measures(legs, "origin", "destination", "sched_departure")
        .groupBy(month_start.alias("start"), "origin", "destination")
        .agg(
            count("*").alias("scheduled_legs"),
            count_if(~is_cancelled()).alias("flown_legs"),
        )
    )
    first_month = volumes.agg(F.min("start")).scalar()
    route_window = Window.partitionBy("origin", "destination").orderBy("start")
    has_previous_month = lag("start").over(route_window) == add_months("start", -1)
    previous_flown = when(
        has_previous_month, lag("flown_legs").over(route_window)
    ).otherwise(0)
    return volumes.withColumn("change", col("flown_legs") - previous_flown).select(
        date_format("start", "yyyy-MM").alias("month"),
        "origin",
        "destination",
        "scheduled_legs",
        "flown_legs",
        when(col("start") > first_month, col("change")).alias("flown_change"),
    )


def build_route_edges(legs: DataFrame) -> DataFrame:
    """Build a `source` to `target` edge list of routes, with the flown leg count as `weight`."""
    return (
        legs.where(~is_cancelled() & (col("origin") != col("destination")))
        .groupBy(col("origin").alias("source"), col("destination").alias("target"))
        .agg(count("*").alias("weight"))
    )


def compute_hub_scores(legs: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each airport's departure count and PageRank in the graph of flown legs."""
    scores = page_rank(build_route_edges(legs), damping)
    return scores.select("node", "weight", "score").toDF(
        "airport_code", "departures", "hub_score"
    )


def compute_min_hops(legs: DataFrame, min_legs: int = 2) -> DataFrame:
    """Compute minimum hop counts between airports, using routes flown at least `min_legs` times."""
    frequent_routes = build_route_edges(legs).where(col("weight") >= min_legs)
    return compute_shortest_hops(frequent_routes).withColumnsRenamed(
        {"source": "origin", "target": "destination"}
    )
