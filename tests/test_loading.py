"""Tests for snapshot selection and gating in loads that run separately from quality checks."""

from pathlib import Path

import pytest

from contrail import schemas
from contrail.jobs.check import run_quality_reports
from contrail.jobs.load import Gate, load_processed, load_raw, run_gated_load
from contrail.jobs.transform import process_snapshots
from contrail.operators.cleaning import clean_states
from contrail.quality.checks import Thresholds
from contrail.sources.lake import Lake
from contrail.sources.zones import open_processed_zone, open_raw_zone
from tests.rows import (
    FIRST,
    SECOND,
    THIRD,
    read_file_contents,
    count_rows_per_snapshot,
    snapshots,
    state,
    collect_sorted,
    write_parquet_file,
)

MISSING_SNAPSHOT_ID = "20300101_000000"


@pytest.fixture
def stored(spark, zones):
    raw_df = snapshots(spark, first=1, second=2, third=3)
    open_raw_zone(spark, zones.raw).replace(raw_df)
    open_processed_zone(spark, zones.processed).replace(clean_states(raw_df))
    return zones


def run_checks(spark, zones, snapshot_ids, **thresholds):
    run_quality_reports(
        spark, zones.raw, zones.reports, Thresholds(**thresholds), snapshot_ids
    )


def count_lake_rows(spark, zones):
    lake = Lake(spark, zones.lake)
    return [count_rows_per_snapshot(zone.read()) for zone in (lake.raw, lake.processed)]


def get_loaders(spark, zones):
    return [
        lambda selection: load_raw(spark, zones.raw, zones.lake, snapshots=selection),
        lambda selection: load_processed(
            spark, zones.processed, zones.lake, snapshots=selection
        ),
        lambda selection: run_gated_load(spark, zones, selection),
    ]


def test_latest_report_gates_raw_and_processed_loads(spark, stored, either_plan):
    run_checks(spark, stored, [FIRST])
    run_checks(spark, stored, [FIRST, SECOND], min_rows=5)
    run_checks(spark, stored, [SECOND], max_velocity_kmh=1)
    assert collect_sorted(run_gated_load(spark, stored)) == [
        (FIRST, "blocked", "1 usable rows where 5 are needed"),
        (SECOND, "published", None),
        (THIRD, "unchecked", "no quality report"),
    ]
    assert count_lake_rows(spark, stored) == [{SECOND: 2}] * 2
    before = read_file_contents(stored.lake)
    run_gated_load(spark, stored)
    assert read_file_contents(stored.lake) == before


def test_single_zone_loads_can_allow_unchecked_snapshots(spark, stored):
    run_checks(spark, stored, [THIRD], min_rows=5)
    gate = Gate(stored.reports, allow_unchecked=True)
    assert collect_sorted(
        load_raw(spark, stored.raw, stored.lake, gate=gate), "decision"
    ) == [("blocked",)]
    load_processed(spark, stored.processed, stored.lake, gate=gate)
    assert count_lake_rows(spark, stored) == [{}, {FIRST: 1, SECOND: 2}]


def test_empty_selection_publishes_nothing(spark, stored):
    empty_selection = process_snapshots(
        spark, stored, thresholds=Thresholds(min_rows=5)
    ).cleared
    for load in get_loaders(spark, stored):
        for selection in ([], empty_selection):
            assert load(selection).collect() == []
    assert not Path(stored.lake).exists()


def test_missing_or_invalid_snapshot_leaves_lake_unchanged(spark, stored):
    run_checks(spark, stored, None)
    run_gated_load(spark, stored, [THIRD])
    for zone in (
        open_raw_zone(spark, stored.raw),
        open_processed_zone(spark, stored.processed),
    ):
        zone.withdraw([THIRD])
    before = read_file_contents(stored.lake)
    for load in get_loaders(spark, stored):
        with pytest.raises(
            FileNotFoundError, match=f"no snapshot {THIRD}, {MISSING_SNAPSHOT_ID} in"
        ):
            load([FIRST, THIRD, MISSING_SNAPSHOT_ID])
        with pytest.raises(ValueError, match="not a snapshot id"):
            load(["../elsewhere"])
    assert read_file_contents(stored.lake) == before


def test_strict_gate_blocks_snapshots_changed_since_last_check(
    spark, stored, either_plan
):
    run_checks(spark, stored, [FIRST, SECOND])
    open_raw_zone(spark, stored.raw).replace(snapshots(spark, second=4))
    assert collect_sorted(run_gated_load(spark, stored, allow_stale=False)) == [
        (FIRST, "published", None),
        (SECOND, "stale", "changed after its last check"),
        (THIRD, "unchecked", "no quality report"),
    ]
    assert count_lake_rows(spark, stored) == [{FIRST: 1}] * 2

    run_checks(spark, stored, [SECOND])
    strict_gate = Gate(stored.reports, allow_stale=False)
    load_raw(spark, stored.raw, stored.lake, snapshots=[SECOND], gate=strict_gate)
    assert count_lake_rows(spark, stored)[0] == {FIRST: 1, SECOND: 4}


def test_new_file_in_flat_table_makes_reports_stale(spark, zones, tmp_path):
    table_path = tmp_path / "states.parquet"
    strict_gate = Gate(zones.reports, allow_stale=False)
    write_parquet_file(
        table_path / "a.parquet", [state(state_pos=0)], schemas.RAW_STATES
    )
    run_quality_reports(spark, str(table_path), zones.reports)
    for decision in ("published", "stale"):
        assert (
            load_raw(spark, str(table_path), zones.lake, gate=strict_gate)
            .first()
            .decision
            == decision
        )
        write_parquet_file(
            table_path / "b.parquet", [state(state_pos=1)], schemas.RAW_STATES
        )
