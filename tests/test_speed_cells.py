"""Tests that metrics from single-scan, pre-aggregated speed stats match direct computation."""

import random

import pytest

from contrail.analytics import standard
from tests.rows import make_df

FLIGHTS_SCHEMA = "origin_country string, velocity_kmh double, baro_altitude double"
NAN = float("nan")


def make_noisy_flights(altitude_offset):
    rng = random.Random(1)
    speeds = [round(rng.uniform(-20, 900), 2) for _ in range(500)]
    return [
        (rng.choice("abc"), v, altitude_offset + 10 * v + rng.uniform(0, 3000))
        for v in speeds
    ]


CASES = {
    "none": [],
    "one": [("a", 5.0, 1.0)],
    "unpaired": [("a", None, 1.5), ("a", 15.0, None), ("b", None, None)],
    "constant_altitude": [("a", 5.0, 0.1), ("a", 7.0, 0.1), ("b", 90.0, 0.1)],
    "nan_speed": [("a", NAN, 1.0), ("a", 1.0, 2.0), ("b", 2.0, 3.0)],
    "nan_altitude": [("a", 1.0, NAN), ("b", 20.0, 2.0), ("b", 30.0, 3.0)],
    "ties": [("a", 0.01, 1.0), ("a", 100.0, 2.0), ("b", -5.0, None), ("b", None, 7.0)],
    "scattered": make_noisy_flights(0),
    "far_from_zero": make_noisy_flights(1e10),
}


@pytest.mark.parametrize("rows", CASES.values(), ids=CASES)
def test_preaggregated_stats_match_direct_computation(spark, rows):
    flights_df = make_df(spark, rows, FLIGHTS_SCHEMA)
    stats_df = standard.aggregate_speed_stats(flights_df)
    for actual_df, expected_df in [
        (
            standard.compute_totals_from_stats(stats_df),
            standard.compute_country_totals(flights_df),
        ),
        (
            standard.compute_histogram_from_stats(stats_df),
            standard.compute_speed_histogram(flights_df),
        ),
    ]:
        assert actual_df.dtypes == expected_df.dtypes
        assert sorted(map(str, actual_df.collect())) == sorted(
            map(str, expected_df.collect())
        )
    expected = tuple(standard.compute_speed_altitude_correlation(flights_df).first())
    actual = tuple(standard.compute_correlation_from_stats(stats_df).first())
    assert actual == pytest.approx(expected, nan_ok=True)
