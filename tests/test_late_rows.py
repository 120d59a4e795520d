"""Tests for catch-up runs on snapshots that changed after they were processed."""

from dataclasses import replace
from pathlib import Path

from contrail import schemas
from contrail.jobs.transform import read_handled_snapshots, run_catch_up
from contrail.sources.lake import Lake
from contrail.sources.layered_table import LayeredTable
from contrail.sources.zones import open_raw_zone
from tests.rows import (
    FIRST,
    SECOND,
    THIRD,
    make_df,
    with_state_pos,
    raw_states,
    count_rows_per_snapshot,
    snapshots,
    state,
    collect_statuses,
    collect_sorted,
    write_parquet_file,
)


def catch_up_and_get_statuses(spark, zones, **options):
    return collect_statuses(run_catch_up(spark, zones, **options).grades)


def test_late_rows_are_published_and_can_make_failed_snapshot_pass(
    spark, zones, either_plan
):
    zone = open_raw_zone(spark, zones.raw)
    initial_rows = [
        state(),
        state(snapshot_id=SECOND, callsign=None),
        state(snapshot_id=THIRD),
    ]
    zone.replace(raw_states(spark, initial_rows))
    assert catch_up_and_get_statuses(spark, zones) == {
        FIRST: "PASS",
        SECOND: "FAIL",
        THIRD: "PASS",
    }

    late_rows = [state(snapshot_id=id_, state_pos=9) for id_ in (FIRST, SECOND)]
    zone.add_missing(raw_states(spark, late_rows), ["snapshot_id", "state_pos"])
    assert catch_up_and_get_statuses(spark, zones) == {}
    assert catch_up_and_get_statuses(spark, zones, changed=True) == {
        FIRST: "PASS",
        SECOND: "PASS",
    }
    assert catch_up_and_get_statuses(spark, zones, changed=True) == {}
    published_df = Lake(spark, zones.lake).processed.read()
    assert count_rows_per_snapshot(published_df) == {FIRST: 2, SECOND: 1, THIRD: 1}
    expected = [(FIRST, 2, "PASS"), (SECOND, 2, "PASS"), (THIRD, 1, "PASS")]
    assert collect_sorted(read_handled_snapshots(spark, zones)) == expected


def test_signature_depends_on_files_not_directory_path(spark, tmp_path):
    def get_signatures(raw_dir):
        return dict(
            open_raw_zone(spark, str(raw_dir))
            .signatures([FIRST, SECOND, THIRD])
            .collect()
        )

    def write_snapshot(raw_dir, snapshot_id, row_count):
        file = raw_dir / f"flights_raw_{snapshot_id}.parquet"
        write_parquet_file(file, [state()] * row_count, schemas.STATE)

    assert get_signatures(tmp_path / "old") == {}
    for snapshot_id in (FIRST, SECOND):
        write_snapshot(tmp_path / "old", snapshot_id, 1)
    before = get_signatures(tmp_path / "old")
    moved_dir = (tmp_path / "old").rename(tmp_path / "new")
    write_snapshot(moved_dir, SECOND, 2)
    after = get_signatures(moved_dir)
    assert after.keys() == {FIRST, SECOND}
    assert after[FIRST] == before[FIRST] and after[SECOND] != before[SECOND]


def test_detects_changed_snapshots_in_flat_table_by_row_content(spark, zones, tmp_path):
    zones = replace(zones, raw=str(tmp_path / "states.parquet"))
    for speed, expected in [
        (250, {FIRST: "PASS", SECOND: "PASS"}),
        (-1, {SECOND: "WARN"}),
    ]:
        rows = with_state_pos([state(), state(snapshot_id=SECOND, velocity=speed)])
        write_parquet_file(Path(zones.raw), rows, schemas.RAW_STATES)
        assert (
            catch_up_and_get_statuses(spark, zones, changed=True, publish=False)
            == expected
        )


def test_catch_up_supports_legacy_state_without_signatures(spark, zones):
    open_raw_zone(spark, zones.raw).replace(snapshots(spark, first=1, second=1))
    state_table = LayeredTable(spark, f"{zones.state}/caught_up", lambda df: df)
    state_table.append(make_df(spark, [(FIRST, 1, "PASS")], schemas.HANDLED_SNAPSHOTS))
    assert catch_up_and_get_statuses(spark, zones, publish=False) == {SECOND: "PASS"}
    assert catch_up_and_get_statuses(spark, zones, publish=False, changed=True) == {
        FIRST: "PASS"
    }
    assert collect_sorted(read_handled_snapshots(spark, zones)) == [
        (FIRST, 3, "PASS"),
        (SECOND, 2, "PASS"),
    ]
