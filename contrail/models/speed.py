"""Predict the speed of an airborne aircraft from its altitude and vertical rate."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_diff,
    greatest,
    lit,
    rint,
)

from contrail.functions.numbers import clamp, nan_to_null
from contrail.functions.times import snapshot_day
from contrail.models.features import order_deterministically, filter_plausible_airborne
from contrail.operators.cleaning import deduplicate_states, get_state_key

# Knots of the linear spline over altitude, in km.
_KNOTS = (0, 0.5, 1, 1.5, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 14)

# Label and weight of a synthetic example that sets the prediction when there is no training data.
_PRIOR_KMH = 600.0
_PRIOR_WEIGHT = 1e-3


def _binned_inputs() -> list[Column]:
    """Bin altitude to 50 m and vertical rate to 1 m/s to bound the size of the training set."""
    climb = coalesce(nan_to_null("vertical_rate"), lit(0.0))
    return [
        (rint(clamp("baro_altitude", -1000, 20000) / 50) / 20).alias("altitude_km"),
        rint(clamp(climb, -20, 20)).alias("climb"),
    ]


def _with_features(df: DataFrame) -> DataFrame:
    """Add `features`: a linear spline over altitude, with interactions for climb or descent."""
    altitude = col("altitude_km")
    climb = col("climb")
    basis = [greatest(altitude - knot, lit(0.0)) for knot in _KNOTS]
    is_non_level = (F.abs(climb) > 1).cast("double")
    terms = [
        *basis,
        *(is_non_level * term for term in basis),
        is_non_level,
        climb,
        F.abs(climb),
    ]
    return df.withColumn("features", array_to_vector(array(*terms)))


def train_speed_model(flights: DataFrame, path: str) -> None:
    """Fit the model on plausible airborne states and save it to a new path."""
    bin_cols = ["altitude_km", "climb"]
    bins = (
        deduplicate_states(
            filter_plausible_airborne(flights), *_binned_inputs(), "velocity_kmh"
        )
        .groupBy(bin_cols)
        .agg(
            # Scale to integer hundredths so that the sum is exact regardless of row order.
            (avg(rint(col("velocity_kmh") * 100)) / 100).alias("label"),
            count("*").cast("double").alias("weight"),
        )
    )
    prior = flights.sparkSession.range(1).select(
        *map(lit, (6.0, 0.0, _PRIOR_KMH, _PRIOR_WEIGHT))
    )
    examples = order_deterministically(bins.union(prior), [*bin_cols, "weight"])
    regression = LinearRegression(weightCol="weight", solver="normal", regParam=0.01)
    regression.fit(_with_features(examples)).save(path)


def predict_speeds(flights: DataFrame, path: str) -> DataFrame:
    """Score plausible airborne states with the saved model; return actual and predicted speed."""
    states = deduplicate_states(
        filter_plausible_airborne(flights), *_binned_inputs(), "velocity_kmh"
    )
    scored = LinearRegressionModel.load(path).transform(_with_features(states))
    predicted = col("prediction").alias("predicted_kmh")
    return scored.select(*get_state_key(flights), "velocity_kmh", predicted)


def backtest_speed_model(
    flights: DataFrame, last_day: date, path: str, days: int = 7
) -> DataFrame:
    """Train on states before the `days`-day period ending on `last_day`, and score the rest."""
    is_holdout = date_diff(lit(last_day), snapshot_day()) < days
    train_speed_model(flights.where(~is_holdout), path)
    return predict_speeds(flights.where(is_holdout), path)
