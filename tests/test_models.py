"""Tests for model accuracy on held-out data, leakage, partition invariance and edge cases."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, desc, make_dt_interval, when

from contrail.models import anomalies, corridors, forecast, lateness, phases, speed
from contrail.plans import inputs
from contrail.plans import models as queries
from contrail.plans.statements import with_shared_views
from tests.comparison import assert_same_rows, connect
from tests.rows import raw_states, state, collect_sorted

KEY_COLUMNS = ["snapshot_id", "state_pos"]
PLAUSIBLE_STATES_SQL = """
    FROM distinct_states
    WHERE is_processed AND NOT on_ground
        AND known_kmh BETWEEN 0 AND 1500 AND known_altitude <= 20000
"""
LAST_WEEK_FILTER = "day > (SELECT max(day) FROM states) - 7"


@pytest.fixture(scope="module")
def sample(data_root):
    return f"{data_root}/sf0.1"


def run_reference_sql(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(with_shared_views(query)).df()


def area_under_roc(scores, labels):
    ranks, num_positives = scores.rank(), labels.sum()
    num_pairs = num_positives * (len(labels) - num_positives)
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / num_pairs


def test_speed_model_halves_mean_baseline_error(spark, sample):
    scored_pdf = queries.speed_model(spark, sample).toPandas()
    train_mean = run_reference_sql(
        sample,
        f"SELECT avg(velocity_kmh) {PLAUSIBLE_STATES_SQL} AND NOT {LAST_WEEK_FILTER}",
    ).iloc[0, 0]
    error = np.linalg.norm(scored_pdf.velocity_kmh - scored_pdf.predicted_kmh)
    assert error < np.linalg.norm(scored_pdf.velocity_kmh - train_mean) / 2


def test_speed_predictions_ignore_held_out_speeds_and_partitioning(
    spark, odd_dir, tmp_path
):
    flights_df = inputs.load_flights(spark, odd_dir)
    last_day = date(2025, 3, 12)
    scored_df = speed.backtest_speed_model(flights_df, last_day, str(tmp_path / "a"))
    query = f"SELECT snapshot_id, state_pos, velocity_kmh {PLAUSIBLE_STATES_SQL} AND {LAST_WEEK_FILTER}"
    expected_pdf = run_reference_sql(odd_dir, query)
    assert_same_rows(
        scored_df.drop("predicted_kmh").collect(), expected_pdf.itertuples(index=False)
    )
    predictions = collect_sorted(scored_df, *KEY_COLUMNS, "predicted_kmh")
    assert all(math.isfinite(row[-1]) for row in predictions)

    perturbed_speed = when(
        col("snapshot_id") > "20250306", col("velocity_kmh") % 1500 / 2
    )
    perturbed_speed = when(
        col("velocity_kmh") < 1500, coalesce(perturbed_speed, "velocity_kmh")
    )
    perturbed_df = flights_df.withColumn("velocity_kmh", perturbed_speed).repartition(5)
    rescored_df = speed.backtest_speed_model(
        perturbed_df, last_day, str(tmp_path / "b")
    )
    assert collect_sorted(rescored_df, *KEY_COLUMNS, "predicted_kmh") == predictions


def test_flight_phases_have_low_within_cluster_variance(spark, sample):
    features = ["velocity_kmh", "baro_altitude", "vertical_rate"]
    query = f"SELECT {', '.join(KEY_COLUMNS + features)} {PLAUSIBLE_STATES_SQL} AND NOT isnan(vertical_rate)"
    states_pdf = run_reference_sql(sample, query)
    clusters_pdf = queries.flight_phase_clusters(spark, sample).toPandas()
    joined_pdf = states_pdf.merge(clusters_pdf, on=KEY_COLUMNS, validate="one_to_one")
    assert len(joined_pdf) == len(states_pdf) == len(clusters_pdf) and set(
        joined_pdf.cluster
    ) == set(range(5))
    scaled_pdf = (joined_pdf[features] - joined_pdf[features].mean()) / joined_pdf[
        features
    ].std()
    centroids = scaled_pdf.groupby(joined_pdf.cluster).mean().to_numpy()
    distances = ((scaled_pdf.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(joined_pdf)), joined_pdf.cluster].sum()
        < 0.25 * scaled_pdf.pow(2).sum().sum()
    )
    assert (distances.argmin(axis=1) == joined_pdf.cluster).mean() > 0.95


def test_phases_and_anomalies_do_not_depend_on_partitioning(spark, odd_dir):
    flights_df = inputs.load_flights(spark, odd_dir)
    for model in (phases.cluster_phases, anomalies.anomaly_scores):
        assert collect_sorted(model(flights_df)) == collect_sorted(
            model(flights_df.repartition(5))
        )


def test_anomaly_scores_rank_out_of_range_states_higher(spark, sample):
    scored_pdf = queries.state_anomaly_scores(spark, sample).toPandas()
    assert (
        np.isfinite(scored_pdf.anomaly_score).all()
        and not scored_pdf.duplicated(KEY_COLUMNS).any()
    )
    assert area_under_roc(scored_pdf.anomaly_score, scored_pdf.breaks_limits) > 0.95


def test_anomaly_scores_detect_multivariate_outlier(spark):
    rng = random.Random(5)
    altitudes = [rng.uniform(0, 12000) for _ in range(2000)]
    states = [
        state(baro_altitude=alt, velocity=60 + alt / 60 + rng.gauss(0, 5))
        for alt in altitudes
    ]
    raw_df = raw_states(spark, [state(baro_altitude=500, velocity=250), *states])
    scored_df = anomalies.anomaly_scores(
        raw_df.withColumn("velocity_kmh", col("velocity") * 3.6)
    )
    assert scored_df.orderBy(desc("anomaly_score")).first().state_pos == 0


def test_lateness_model_meets_auc_and_calibration_thresholds(spark, sample):
    scored_pdf = queries.late_arrival_model(spark, sample).toPandas()
    assert area_under_roc(scored_pdf.late_probability, scored_pdf.late) > 0.62
    assert abs(scored_pdf.late_probability.mean() - scored_pdf.late.mean()) < 0.08


def test_lateness_model_ignores_held_out_labels_and_handles_arbitrary_codes(
    spark, odd_dir, tmp_path
):
    legs_df = inputs.load_legs(spark, odd_dir, carriers=True, airports=True)
    legs_df = legs_df.where("sched_departure < timestamp '2025-04-01'")
    scored_df = lateness.backtest_lateness_model(legs_df, str(tmp_path / "a"), days=5)
    probabilities = collect_sorted(scored_df, "leg_id", "late_probability")
    assert len(probabilities) > 100 and all(
        0 < probability < 1 for _, probability in probabilities
    )

    is_held_out = col("leg_id").isin([leg_id for leg_id, _ in probabilities])
    delayed_arrival = col("actual_arrival") + make_dt_interval(is_held_out.cast("int"))
    perturbed_df = legs_df.withColumn("actual_arrival", delayed_arrival).repartition(5)
    rescored_df = lateness.backtest_lateness_model(
        perturbed_df, str(tmp_path / "b"), days=5
    )
    assert collect_sorted(rescored_df, "leg_id", "late_probability") == probabilities


def test_forecast_beats_per_country_mean_baseline(spark, sample):
    scored_pdf = queries.traffic_forecast(spark, sample).toPandas()
    query = (
        "SELECT day, origin_country, count(*) AS n FROM distinct_states GROUP BY ALL"
    )
    counts_pdf = run_reference_sql(sample, query).dropna()
    train_pdf = counts_pdf[counts_pdf.day.dt.date < scored_pdf.day.min()]
    means = train_pdf.groupby("origin_country").n.sum() / train_pdf.day.nunique()
    assert len(scored_pdf) == 7 * len(means)
    test_pdf = counts_pdf.drop(train_pdf.index)
    assert (
        scored_pdf.actual_rows.sum()
        == test_pdf[test_pdf.origin_country.isin(means.index)].n.sum()
    )
    mae = (scored_pdf.actual_rows - scored_pdf.forecast_rows).abs().mean()
    assert (
        mae
        < 0.95
        * (scored_pdf.actual_rows - scored_pdf.origin_country.map(means)).abs().mean()
    )


def test_forecast_ignores_held_out_counts(spark, odd_dir):
    raw_df = inputs.raw(spark, odd_dir)
    downsampled_df = raw_df.where("snapshot_id < '20250310' or state_pos % 2 = 0")
    full_forecast, downsampled_forecast = (
        collect_sorted(forecast.backtest_forecast(df, days=2).drop("actual_rows"))
        for df in (raw_df, downsampled_df)
    )
    assert full_forecast == downsampled_forecast and all(
        0 < row[-1] < math.inf for row in full_forecast
    )


def test_corridors_match_carrier_reported_routes(spark, sample):
    assigned_df = corridors.assign_corridors(
        corridors.extract_straight_tracks(inputs.raw(spark, sample))
    )
    query = """
        SELECT icao24, origin || ' ' || destination AS route,
            epoch(actual_departure) AS departure, epoch(actual_arrival) AS arrival
        FROM legs WHERE NOT cancelled
    """
    tracks_pdf = assigned_df.select("corridor_id", "icao24", "track_start").toPandas()
    matched_pdf = tracks_pdf.merge(
        run_reference_sql(sample, query).dropna(), on="icao24"
    )
    matched_pdf = matched_pdf.query("departure <= track_start <= arrival")

    def compute_purity(group, label):
        return matched_pdf.groupby([group, label]).size().groupby(
            group
        ).max().sum() / len(matched_pdf)

    assert len(matched_pdf) > 5000
    assert compute_purity("corridor_id", "route") > 0.5
    assert compute_purity("route", "corridor_id") > 0.5


def test_corridors_merge_partial_tracks_and_separate_opposite_and_crossing_tracks(
    spark,
):
    rng = random.Random(6)
    routes = {
        "EAST": ((175, 10), (185, 11)),
        "WEST": ((185, 11), (175, 10)),
        "NORTH": ((180, 6), (180.5, 15)),
    }
    routes |= {
        f"LONE{n}": ((20 * n, -40), (20 * n + rng.uniform(-9, 9), -32))
        for n in range(5)
    }
    states = []
    for name, (start, end) in routes.items():
        for flight in range(1 if name.startswith("LONE") else 80):
            start_fraction = rng.uniform(0, 0.7)
            for report in range(4):
                fraction = start_fraction + report / 10
                lon, lat = (
                    a + (b - a) * fraction + rng.gauss(0, 0.01)
                    for a, b in zip(start, end)
                )
                position = {"longitude": (lon + 180) % 360 - 180, "latitude": lat}
                aircraft = {"icao24": f"{flight}", "callsign": name}
                states.append(state(**aircraft, **position, time_position=600 * report))
    states += [state(callsign="EAST", longitude=None), state(callsign=None)]
    states += [states[0] | {"state_pos": 0}]

    assigned_df = corridors.assign_corridors(
        corridors.extract_straight_tracks(raw_states(spark, states))
    )
    counts_by_corridor = defaultdict(Counter)
    for corridor_id, callsign in assigned_df.select(
        "corridor_id", "callsign"
    ).collect():
        counts_by_corridor[corridor_id][callsign] += 1
    assigned_routes = sorted(
        name for counts in counts_by_corridor.values() for name in counts
    )
    assert assigned_routes == ["EAST", "NORTH", "WEST"]
    assert all(
        len(counts) == 1 and counts.total() >= 75
        for counts in counts_by_corridor.values()
    )
    assert corridors.summarize_corridors(assigned_df).count() == 3
