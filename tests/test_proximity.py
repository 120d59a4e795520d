"""Tests for the nearest-neighbour searches against a brute-force reference."""

import math
import random

import pytest

from contrail.analytics.airspace import find_nearest_aircraft
from contrail.operators.proximity import NeighbourSearch, with_nearest_place
from contrail.schemas import RAW_ZONE
from tests.comparison import assert_same_rows
from tests.rows import make_df, recorded_stages, session_setting, state, collect_sorted

POINTS_SCHEMA = "group string, id int, owner string, longitude double, latitude double, height double"


def haversine_km(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = map(math.radians, a), map(math.radians, b)
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def brute_force_neighbors(points, query_points=None):
    for group, id_, owner, *coords, height in query_points or points:
        candidates = [
            (haversine_km(coords, other[3:5]), other[1], other[2])
            for other in points
            if other[0] == group and other[2] != owner and abs(other[5] - height) <= 300
        ]
        if candidates and min(candidates)[0] <= 25:
            distance_km, other_id, other_owner = min(candidates)
            yield group, id_, owner, other_id, other_owner, distance_km


def generate_point_cloud(rng, size, longitude, latitude, spread_deg, owners):
    for _ in range(size):
        lon_offset = rng.uniform(-spread_deg, spread_deg)
        lat_offset = rng.uniform(-spread_deg, spread_deg)
        coords = (longitude + lon_offset + 180) % 360 - 180, min(
            latitude + lat_offset, 89.9999
        )
        yield rng.choice(owners), *coords, rng.choice(
            [rng.uniform(-400, 1500), 600.0, 900.0]
        )


@pytest.mark.parametrize("crowd", [10_000, 12])
def test_matches_brute_force_for_dense_colocated_polar_and_antimeridian_points(
    spark, crowd
):
    rng = random.Random(7)
    owners = [f"o{n}" for n in range(500)]
    states = [
        *generate_point_cloud(rng, 150, 180, -20, 1.0, owners),
        *generate_point_cloud(rng, 60, 0, 89.8, 0.3, owners),
        *generate_point_cloud(rng, 200, 8, 47, 0.02, owners),
        *generate_point_cloud(rng, 80, 8, 47, 0.5, owners),
        *generate_point_cloud(rng, 200, 0, 0, 0, owners[:9]),
        *generate_point_cloud(rng, 30, 0, 0, 0.2, owners[:9]),
        *generate_point_cloud(rng, 150, 50, 10, 0.01, ["placeholder"]),
        *generate_point_cloud(rng, 6, 50, 10, 0.2, owners),
    ]
    ids = rng.sample(range(2**31), len(states))
    points = [(rng.choice("aaab"), id_, *state) for id_, state in zip(ids, states)]
    result_df = NeighbourSearch(25, 300, crowd).nearest(
        make_df(spark, points, POINTS_SCHEMA)
    )
    assert_same_rows(result_df.collect(), brute_force_neighbors(points))


def test_avoids_all_pairs_comparison_between_dense_clusters(spark, monkeypatch):
    rng, size = random.Random(8), 3000
    clusters = [
        *generate_point_cloud(rng, size, 8, 47, 0.03, ["one"]),
        *generate_point_cloud(rng, size, 8.15, 47.1, 0.03, ["two"]),
    ]
    points = [("a", id_, *point) for id_, point in enumerate(clusters)]
    pair_counts = []
    original_pairs = NeighbourSearch._pairs

    def record_pair_count(search, probes_df, indexed_df, radius_km):
        pair_counts.append(
            probes_df.select("cell").join(indexed_df.select("cell"), "cell").count()
        )
        return original_pairs(search, probes_df, indexed_df, radius_km)

    monkeypatch.setattr(NeighbourSearch, "_pairs", record_pair_count)
    actual = (
        NeighbourSearch(25, 300, crowd=32)
        .nearest(make_df(spark, points, POINTS_SCHEMA))
        .collect()
    )
    assert len(actual) == 2 * size and sum(pair_counts) < 0.05 * 2 * size * size
    query_points = points[::20]
    assert_same_rows(
        [row for row in actual if row.id % 20 == 0],
        brute_force_neighbors(points, query_points),
    )


@pytest.mark.parametrize(
    ("pile", "scans"), [(0, 3), (40, 5)], ids=["sparse", "with a crowd"]
)
def test_both_sides_of_self_join_share_one_scan(spark, pile, scans):
    rng, size = random.Random(9), 5000
    owners = [f"o{n}" for n in range(500)]
    states = [
        *generate_point_cloud(rng, size, 8, 30, 25, owners),
        *generate_point_cloud(rng, pile, 100, 20, 0.01, owners),
    ]
    points_df = make_df(
        spark, [("a", id_, *state) for id_, state in enumerate(states)], POINTS_SCHEMA
    )
    points_df = points_df.withColumn("height", points_df.height * 0)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with recorded_stages(spark) as stages:
            assert NeighbourSearch(25, 300, crowd=32).nearest(points_df).collect()
    assert sum(stage.inputRecords() for stage in stages) // size == scans


def test_finds_neighbours_at_max_distance_across_cell_boundaries(spark):
    lat_step = 24.999 / 6371 * 180 / math.pi
    chain = [
        (f"o{n}", 8.0, n * lat_step * (1 - n * 1e-8), n * 300.0) for n in range(200)
    ]
    points = [(f"g{n}", n + i, *chain[n + i]) for n in range(199) for i in (0, 1)]
    actual = (
        NeighbourSearch(25, 300)
        .nearest(make_df(spark, points, POINTS_SCHEMA))
        .collect()
    )
    assert len(actual) == len(points)
    assert_same_rows(actual, brute_force_neighbors(points))


def test_handles_null_keys_duplicate_ids_and_empty_input(spark):
    points = [
        ("a", None, "no id", 8.0, 47.0, 0.0),
        *[("a", 1, "twice", 8.01, 47.0, 0.0)] * 2,
        ("a", 2, "near", 8.03, 47.0, 0.0),
        ("a", 3, None, 8.03, 47.0, 0.0),
        ("a", 4, "too high", 8.03, 47.0, math.inf),
        (None, 5, "no group", 8.0, 47.0, 0.0),
        (None, 6, "no group either", 8.0, 47.0, 0.0),
    ]
    search = NeighbourSearch(25, 300)
    assert collect_sorted(
        search.nearest(make_df(spark, points, POINTS_SCHEMA)), "id", "other_id"
    ) == [
        *[(None, 1)] * 2,
        (1, 2),
        *[(2, 1)] * 2,
    ]
    assert search.nearest(make_df(spark, [], POINTS_SCHEMA)).collect() == []


def test_finds_nearest_aircraft_across_responses_in_same_snapshot(spark):
    reports = [
        (7, 0, 8.0),
        (7, 1, 60.0),
        (9, 0, 60.1),
        (9, 0, 60.1),
        (9, 1, 8.1),
        (None, 0, 8.15),
    ]
    states = [
        state(
            response_id=response_id,
            state_pos=state_pos,
            icao24=f"at {lon}",
            longitude=lon,
        )
        for response_id, state_pos, lon in reports
    ]
    result_df = find_nearest_aircraft(make_df(spark, states, RAW_ZONE))
    assert collect_sorted(
        result_df, "state_pos", "icao24", "other_state_pos", "other_icao24"
    ) == [
        (0, "at 8.15", 4, "at 8.1"),
        (1, "at 8.0", 4, "at 8.1"),
        (2, "at 60.0", 3, "at 60.1"),
        (3, "at 60.1", 2, "at 60.0"),
        (4, "at 8.1", 0, "at 8.15"),
    ]


def test_nearest_place_handles_antimeridian_and_ties(spark):
    coords_schema = "longitude double, latitude double"
    places = [
        ("far", 179.95, 0),
        ("near", -179.99, 0),
        ("twin b", 5, 5),
        ("twin a", 5, 5),
    ]
    points = [(1, 179.99, 0), (1, 179.99, 0), (2, 5.01, 5), (3, 5.2, 5)]
    result_df = with_nearest_place(
        make_df(spark, points, f"id int, {coords_schema}"),
        make_df(spark, places, f"name string, {coords_schema}"),
        "name",
        10,
    )
    assert_same_rows(
        result_df.select("id", "name").collect(), [(1, "near"), (2, "twin a")]
    )
