"""Tests for leg history, track resampling and the warehouse against hand-computed results."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, unix_seconds

from contrail import schemas
from contrail.jobs.history import run_track_resample
from contrail.jobs.leg_history import (
    get_legs_as_of,
    merge_leg_history,
    with_validity_intervals,
)
from contrail.jobs.warehouse import Warehouse
from contrail.sources.merge_table import MergeTable
from tests.comparison import assert_same_rows
from tests.rows import (
    FIRST,
    NAN,
    NOON,
    SECOND,
    data_files,
    make_df,
    make_leg,
    raw_states,
    state,
    collect_sorted,
)

# (revision, update time in hours after noon, column overrides)
VERSIONS = [
    (-3, 0, {}),
    (1, 5, {"carrier": None, "cancelled": True}),
    (70_000, 2, {"carrier": None, "cancelled": True}),
    (70_001, 7, {"carrier": "aaa"}),
]
EXPECTED_HISTORY = [
    (-3, 2, False, None),
    (1, 2, False, "carrier,cancelled"),
    (70_000, 7, False, ""),
    (70_001, None, True, "carrier,cancelled"),
]


def make_revisions_df(spark, versions, leg_id=1):
    rows = [
        make_leg(
            leg_id,
            revision=revision,
            updated_at=NOON + timedelta(hours=hour),
            **overrides,
        )
        for revision, hour, overrides in versions
    ]
    return make_df(spark, rows, schemas.FLIGHT_LEGS)


def summarize_history(history_df):
    valid_to_hours = (unix_seconds("valid_to") - int(NOON.timestamp())) / 3600
    return collect_sorted(
        history_df.where("leg_id = 1"),
        "revision",
        valid_to_hours,
        "is_current",
        "changed",
    )


def test_late_and_duplicate_revisions_correct_adjacent_versions(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path))
    other_leg_df = make_revisions_df(spark, VERSIONS[:1], leg_id=2)
    merge_leg_history(
        make_revisions_df(spark, VERSIONS[1::2]).union(other_leg_df), table
    )
    assert summarize_history(table.read()) == [(1, 7, False, None), EXPECTED_HISTORY[3]]
    merge_leg_history(make_revisions_df(spark, VERSIONS[::2] * 2 + VERSIONS[3:]), table)
    assert summarize_history(table.read()) == EXPECTED_HISTORY

    def get_revisions_as_of(hour):
        return collect_sorted(
            get_legs_as_of(table, NOON + timedelta(hours=hour)), "leg_id", "revision"
        )

    assert [get_revisions_as_of(hour)[:1] for hour in (-1, 0, 2, 6)] == [
        [],
        [(1, -3)],
        *[[(1, 70_000)]] * 2,
    ]
    assert get_revisions_as_of(7) == [(1, 70_001), (2, -3)]


def test_computes_validity_intervals_in_blocks_for_hot_keys(spark, hot_keys):
    versions_df = make_revisions_df(spark, VERSIONS * 3).withColumnRenamed(
        "updated_at", "valid_from"
    )
    assert summarize_history(with_validity_intervals(versions_df)) == EXPECTED_HISTORY


def test_tracks_interpolate_across_antimeridian_but_not_gaps_or_jumps(spark, tmp_path):
    week_seconds = 604_800
    reports = [
        (-300, 179.5, 1000),
        (-300, 0, 0),
        (300, -179.5, 2000),
        (750, -179.05, NAN),
        (900, -100, 500),
        (3000, -100, 500),
        (3300, -100, NAN),
    ]
    states = [
        state(
            time_position=week_seconds + offset,
            longitude=lon,
            latitude=0,
            baro_altitude=altitude,
        )
        for offset, lon, altitude in reports
    ]
    raw_df = raw_states(spark, states)
    run_track_resample(raw_df, str(tmp_path), interval=7)
    tracks_df = run_track_resample(raw_df, str(tmp_path))
    result_df = tracks_df.select(
        col("grid_time") - week_seconds, "longitude", "baro_altitude", "observed"
    )
    expected = [
        (-300, 179.5, 1000, True),
        (0, -180.0, 1500, False),
        (300, -179.5, 2000, True),
    ]
    expected += [
        (600, -179.2, None, False),
        (3000, -100.0, 500, True),
        (3300, -100.0, None, True),
    ]
    assert_same_rows(result_df.collect(), expected)
    partitions = {path.parent.name for path in data_files(tmp_path)}
    assert partitions == {"day=1970-01-07", "day=1970-01-08"}


def test_surrogate_keys_are_stable_across_late_failed_and_repeated_loads(
    spark, tmp_path, monkeypatch
):
    def make_batch_df(snapshot_id, aircraft_ids, country):
        rows = [
            state(snapshot_id=snapshot_id, icao24=icao24, origin_country=country)
            for icao24 in aircraft_ids
        ]
        return raw_states(
            spark, [*rows, rows[0] | {"state_pos": 0}, state(callsign=None)]
        )

    warehouse = Warehouse(spark, str(tmp_path))
    columns = ("icao24", "aircraft_key", "country_key")
    warehouse.load(make_batch_df(SECOND, [None, *map(str, range(20))], "Beta"))
    original_keys = collect_sorted(warehouse.read(), *columns)
    original_files = data_files(tmp_path / "facts")

    late_batch_df = make_batch_df(FIRST, [None, *map(str, range(10, 50))], "Alpha")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warehouse.facts, "add_missing", None)
        warehouse.load(late_batch_df)
    for _ in range(2):
        warehouse.load(late_batch_df)

    result_df = warehouse.read()
    assert result_df.count() == 21 + 41 and original_files < data_files(
        tmp_path / "facts"
    )
    assert (
        collect_sorted(result_df.where(col("snapshot_id") == SECOND), *columns)
        == original_keys
    )
    dimension_rows = collect_sorted(warehouse.aircraft.table.read())
    assert len({key for *_, key in dimension_rows}) == len(dimension_rows) == 51
    assert {
        icao24 for icao24, first_seen, _ in dimension_rows if first_seen == SECOND
    } == set(map(str, range(10)))
