"""Queries that train models on a data directory and score predictive ones on held-out days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.times import snapshot_day
from contrail.models import anomalies, corridors, forecast, lateness, phases, speed
from contrail.plans import inputs
from contrail.sources.files import join
from contrail.sources.scratch import create_scratch_folder


def _create_model_path(spark: SparkSession) -> str:
    return join(create_scratch_folder(spark, "model"), "model")


def speed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict speed for the final week's airborne reports with a model trained on earlier ones."""
    last_day = (
        inputs.raw(spark, data_dir).agg(snapshot_day(F.max("snapshot_id"))).first()[0]
    )
    return speed.backtest_speed_model(
        inputs.load_flights(spark, data_dir), last_day, _create_model_path(spark)
    )


def flight_phase_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airborne reports into five flight phases."""
    return phases.cluster_phases(inputs.load_flights(spark, data_dir))


def state_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a joint speed and altitude anomaly score for each airborne report."""
    return anomalies.anomaly_scores(inputs.load_flights(spark, data_dir))


def late_arrival_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late-arrival probability for legs in the final two weeks from schedule data only."""
    legs = inputs.load_legs(spark, data_dir, carriers=True, airports=True)
    return lateness.backtest_lateness_model(legs, _create_model_path(spark))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each country's report counts for the final seven days from the preceding days."""
    return forecast.backtest_forecast(inputs.raw(spark, data_dir))


def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commonly flown corridors by clustering similar partial tracks."""
    tracks = corridors.extract_straight_tracks(inputs.raw(spark, data_dir))
    return corridors.summarize_corridors(corridors.assign_corridors(tracks))
