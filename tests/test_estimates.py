"""Tests comparing sketches and samples with exact results on edge-case and sample data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from contrail.analytics import estimates
from contrail.jobs.history import merge_aircraft_sketches
from contrail.plans import estimates as queries
from contrail.plans import inputs
from contrail.plans.statements import with_shared_views
from contrail.sources.merge_table import MergeTable
from tests.comparison import connect
from tests.rows import collect_sorted


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.1"


def run_reference_sql(data_dir, sql):
    with connect(data_dir) as connection:
        return connection.sql(with_shared_views(sql)).fetchall()


def test_monthly_aircraft_estimates_are_within_tolerance(spark, data_dir):
    sql = (
        "SELECT month, origin_country, count(*), count(DISTINCT icao24) FROM processed"
    )
    exact_counts = {
        row[:3]: row[3] for row in run_reference_sql(data_dir, f"{sql} GROUP BY ALL")
    }
    approx_counts = {
        row[:3]: row[3]
        for row in collect_sorted(queries.approx_distinct_aircraft(spark, data_dir))
    }
    assert approx_counts.keys() == exact_counts.keys()
    errors = [
        (abs(approx_counts[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert all(error <= max(3, 0.15 * exact) for error, exact in errors)
    assert sum(error <= max(2, 0.05 * exact) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_duplicate_rows_do_not_change_distinct_estimate(spark, data_dir):
    flights_df = inputs.load_flights(spark, data_dir)
    baseline, with_duplicates = (
        collect_sorted(estimates.estimate_monthly_aircraft(df).drop("flight_count"))
        for df in (flights_df, flights_df.union(flights_df).repartition(5))
    )
    assert baseline == with_duplicates


def test_rolling_aircraft_from_sketches_of_overlapping_loads(spark, data_dir, tmp_path):
    raw_df = inputs.raw(spark, data_dir)
    table = MergeTable(spark, str(tmp_path))
    merge_aircraft_sketches(raw_df.where("state_pos < 200"), table, "early")
    merge_aircraft_sketches(raw_df.where("state_pos > 100"), table, "late")
    sql = "SELECT day, list_distinct(list(icao24)) FROM states GROUP BY day"
    aircraft_by_day = dict(run_reference_sql(data_dir, sql))
    actual = collect_sorted(estimates.estimate_rolling_aircraft(table.read()))
    assert len(actual) == (max(aircraft_by_day) - min(aircraft_by_day)).days + 1
    for day, *counts in actual:
        for window_days, estimate in zip((1, 7, 30), counts):
            seen = {
                a
                for lag in range(window_days)
                for a in aircraft_by_day.get(day - timedelta(lag), [])
            }
            assert abs(estimate - len(seen)) <= (
                max(2, 0.05 * len(seen)) if seen else 0
            )


def test_daily_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = "SELECT day, list_sort(list({0})) FROM processed WHERE {0} IS NOT NULL GROUP BY day"
    values_by_group = {
        (day, measure): sorted_values
        for measure, column in (
            ("velocity_kmh", "known_kmh"),
            ("baro_altitude", "known_altitude"),
        )
        for day, sorted_values in run_reference_sql(data_dir, sql.format(column))
    }
    actual = queries.approx_measure_quantiles(spark, data_dir).collect()
    assert {(row.day, row.measure) for row in actual} == values_by_group.keys()
    for day, measure, count, *quantiles in actual:
        sorted_values = values_by_group[day, measure]
        assert count == len(sorted_values)
        for probability, estimate in zip((0.01, 0.5, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.002) * count))
            max_rank = min(count, math.ceil((probability + 0.002) * count + 1))
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_frequent_callsigns_are_within_error_bounds(spark, data_dir):
    sql = "SELECT tidy_callsign, count(*) FROM states WHERE tidy_callsign NOTNULL GROUP BY ALL"
    exact_counts = Counter(dict(run_reference_sql(data_dir, sql)))
    total = exact_counts.total()
    actual = queries.frequent_callsigns(spark, data_dir).collect()
    assert {row.callsign for row in actual} >= {
        c for c, n in exact_counts.items() if n >= total / 1000
    }
    for callsign, estimate, total_rows in actual:
        assert total_rows == total
        assert (
            exact_counts[callsign]
            >= total / 2000
            >= abs(estimate - exact_counts[callsign])
        )


def test_country_sample_is_unbiased_weighted_and_deterministic(spark, data_dir):
    sql = "SELECT origin_country, snapshot_id, state_pos FROM distinct_states WHERE is_processed"
    population = defaultdict(set)
    sample = defaultdict(list)
    for country, *key in run_reference_sql(data_dir, sql):
        population[country].add(tuple(key))
    sample_df = queries.country_sample(spark, data_dir)
    for row in sample_df.collect():
        sample[row.origin_country].append(row)

    for country, keys in population.items():
        sampled_keys = {(row.snapshot_id, row.state_pos) for row in sample[country]}
        assert sampled_keys <= keys and len(sampled_keys) == len(
            sample[country]
        ) == min(200, len(keys))
        assert sum(row.weight for row in sample[country]) == pytest.approx(len(keys))
        median_key = sorted(keys)[len(keys) // 2]
        if len(keys) > 200:
            assert abs(sum(key < median_key for key in sampled_keys) / 200 - 0.5) < 0.18

    flights_df = inputs.load_flights(spark, data_dir)
    assert collect_sorted(
        estimates.country_sample(flights_df.repartition(5))
    ) == collect_sorted(sample_df)
    first_df, second_df = (
        estimates.country_sample(flights_df, 10, seed) for seed in (1, 2)
    )
    assert collect_sorted(first_df) != collect_sorted(second_df)
