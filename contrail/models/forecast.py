"""Forecast daily reports per country as the feed's seasonal total times the country's share."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    try_divide,
)

from contrail.functions.times import snapshot_day
from contrail.operators.cleaning import deduplicate_states, drop_missing_measures
from contrail.sources.scratch import checkpoint

# Half-life of the exponential decay applied to the sample weights.
_HALF_LIFE_DAYS = 56

# Days with rows per snapshot below this fraction of the median are excluded as outages.
_OUTAGE_THRESHOLD_RATIO = 0.5

# Maximum number of days to extrapolate the trend.
_TREND_DAYS = 28


def _forecast_totals(history: Sequence[Row], days: Sequence[date]) -> list[float]:
    """Forecast daily totals by regressing log rows per snapshot on trend and day of week.

    Normalizing per snapshot prevents a polling run that crosses midnight from distorting two days.
    """
    last_day = max(row.day for row in history)

    def build_features(day: date) -> list[float]:
        weeks = min((day - last_day).days, _TREND_DAYS) / 7
        return [weeks, *np.eye(7)[day.weekday()]]

    snapshot_sizes = np.array([row.rows / row.snapshots for row in history])
    is_normal_day = snapshot_sizes >= _OUTAGE_THRESHOLD_RATIO * np.median(
        snapshot_sizes
    )
    x = np.array([build_features(row.day) for row in history])[is_normal_day]
    y = np.log(snapshot_sizes[is_normal_day])
    ages = np.array([(last_day - row.day).days for row in history])[is_normal_day]
    weights = 0.5 ** ((ages - ages.min()) / _HALF_LIFE_DAYS)
    x_mean, y_mean = (np.average(values, axis=0, weights=weights) for values in (x, y))
    weighted_xt = (x - x_mean).T * weights
    # A small ridge penalty keeps the system solvable when a short history is missing weekdays.
    ridge = 0.05 * np.eye(len(x_mean))
    coefs = np.linalg.solve(
        weighted_xt @ (x - x_mean) + ridge, weighted_xt @ (y - y_mean)
    )
    per_snapshot = np.exp(
        y_mean + (np.array([build_features(day) for day in days]) - x_mean) @ coefs
    )
    return (per_snapshot * np.median([row.snapshots for row in history])).tolist()


def count_snapshot_states(raw: DataFrame) -> DataFrame:
    """Count distinct states per `snapshot_id` and `origin_country` as `rows`, and add `day`."""
    return (
        deduplicate_states(
            drop_missing_measures(raw, "origin_country"), "origin_country"
        )
        .groupBy("snapshot_id", "origin_country")
        .agg(count("*").alias("rows"))
        .withColumn("day", snapshot_day())
    )


def forecast_traffic(counts: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return `forecast_rows` for each country in `counts` on each of a small number of `days`."""
    daily = counts.groupBy("day").agg(
        F.sum("rows").alias("rows"), count_distinct("snapshot_id").alias("snapshots")
    )
    # Safe to collect: the model is fitted on only one row per calendar day.
    history = sorted(daily.collect())
    totals = _forecast_totals(history, days) if history and days else []
    daily_forecasts = [struct(lit(day), lit(total)) for day, total in zip(days, totals)]
    share = try_divide(F.sum("rows"), lit(sum(row.rows for row in history)))
    return (
        counts.groupBy("origin_country")
        .agg(share.alias("share"))
        .select(
            "*",
            inline(
                array(*daily_forecasts).cast("array<struct<day:date,total:double>>")
            ),
        )
        .select(
            "day",
            "origin_country",
            (col("share") * col("total")).alias("forecast_rows"),
        )
    )


def backtest_forecast(raw: DataFrame, days: int = 7) -> DataFrame:
    """Hold out the last `days` days with data and return their forecast and actual row counts."""
    counts = checkpoint(count_snapshot_states(raw))
    holdout_days = sorted(row.day for row in counts.select("day").distinct().collect())[
        -days:
    ]
    forecast = forecast_traffic(
        counts.where(~col("day").isin(holdout_days)), holdout_days
    )
    join_keys = ["day", "origin_country"]
    actual = counts.groupBy(join_keys).agg(F.sum("rows").alias("actual_rows"))
    comparison = forecast.join(actual, join_keys, "left").fillna({"actual_rows": 0})
    return comparison.select(*join_keys, "actual_rows", "forecast_rows")
