"""Predict the probability that a leg arrives late from its schedule."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, unix_date, unix_seconds

from contrail.functions import as_column
from contrail.functions.numbers import clamp, floor_div
from contrail.functions.times import HOUR, minutes_between, utc_date
from contrail.models.features import order_deterministically
from contrail.operators.cleaning import drop_missing_measures
from contrail.operators.legs import LATE_MINUTES, has_invalid_times, is_cancelled
from contrail.sources.scratch import materialize

_FEATURES = ["carrier", "origin", "destination", "time_of_day", "length"]

# Feature hashing avoids special handling for unseen and missing codes.
_NUM_HASH_FEATURES = 2**14

# L2 regularization strength in units of legs; divided by the leg count to get `regParam`.
_L2_PENALTY = 8.0


def _schedule_features() -> list[Column]:
    quarter_of_day = pmod(floor_div(unix_seconds("sched_departure"), 6 * HOUR), lit(4))
    hours = clamp(minutes_between("sched_departure", "sched_arrival") / 60, 0, 12)
    values = ["carrier", "origin", "destination", quarter_of_day, floor(hours / 3)]
    return [
        as_column(value).cast("string").alias(name)
        for value, name in zip(values, _FEATURES)
    ]


def _with_features(schedules: DataFrame) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(schedules)


def label_completed_legs(legs: DataFrame) -> DataFrame:
    """Filter to legs with a known outcome and add the `late` label."""
    flown = legs.where(~is_cancelled() & ~has_invalid_times())
    is_late = minutes_between("sched_arrival", "actual_arrival") >= LATE_MINUTES
    completed = drop_missing_measures(
        flown, "sched_departure", "sched_arrival", "actual_arrival"
    )
    return completed.withColumn("late", is_late)


def train_lateness_model(labeled_legs: DataFrame, path: str) -> None:
    """Fit a logistic regression on labeled legs with standard codes and save it to a new path."""
    label = col("late").cast("double").alias("label")
    counts = labeled_legs.groupBy(*_schedule_features(), label).count()
    # Add one featureless example per class so that training works even if a class is absent.
    prior = labeled_legs.sparkSession.range(2).select(
        col("id").cast("double").alias("label"), lit(1).alias("count")
    )
    examples = order_deterministically(
        counts.unionByName(prior, allowMissingColumns=True),
        [*_FEATURES, "label", "count"],
    )
    leg_count = examples.agg(F.sum("count")).first()[0]
    regression = LogisticRegression(
        weightCol="count",
        regParam=_L2_PENALTY / leg_count,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    regression.fit(_with_features(examples)).save(path)


def predict_lateness(legs: DataFrame, path: str, *extra_cols: str) -> DataFrame:
    """Score legs with the saved model, returning `leg_id`, `extra_cols` and `late_probability`."""
    schedules = _with_features(
        legs.select("leg_id", *extra_cols, *_schedule_features())
    )
    scored = LogisticRegressionModel.load(path).transform(schedules)
    probability = vector_to_array("probability")[1].alias("late_probability")
    return scored.select("leg_id", *extra_cols, probability)


def backtest_lateness_model(legs: DataFrame, path: str, days: int = 14) -> DataFrame:
    """Hold out the last `days` days of completed legs, train on the rest and score the holdout."""
    schedule_cols = [
        "carrier",
        "origin",
        "destination",
        "sched_departure",
        "sched_arrival",
    ]
    completed = materialize(
        label_completed_legs(legs).select("leg_id", *schedule_cols, "late")
    )
    day = unix_date(utc_date("sched_departure"))
    last_day = completed.agg(F.max(day)).first()[0] or 0
    train_lateness_model(completed.where(day <= last_day - days), path)
    return predict_lateness(completed.where(day > last_day - days), path, "late")
