"""Tests for migrating legacy snapshot files into zone partitions."""

from pathlib import Path

import pytest

from contrail import schemas
from contrail.sources.parts import CorruptPartFilesError, PartFiles
from contrail.sources.zones import open_raw_zone
from tests.rows import (
    FIRST,
    SECOND,
    THIRD,
    read_file_contents,
    raw_states,
    count_rows_per_snapshot,
    snapshots,
    state,
    collect_sorted,
    write_parquet_file,
)


def entry(zones, snapshot_id):
    return Path(zones.raw, f"flights_raw_{snapshot_id}.parquet")


@pytest.fixture
def zone(spark, zones):
    """Return a raw zone with legacy files containing two, one and zero rows."""
    write_parquet_file(
        entry(zones, FIRST), [state(icao24="a"), state(icao24="b")], schemas.STATE
    )
    write_parquet_file(
        entry(zones, SECOND) / "part.parquet", [state(icao24="c")], schemas.STATE
    )
    write_parquet_file(entry(zones, THIRD), [], schemas.STATE)
    return open_raw_zone(spark, zones.raw)


def test_late_rows_are_merged_with_legacy_rows(spark, zone, either_plan):
    late_df = raw_states(
        spark, [state(icao24="b", state_pos=1), state(icao24="z", state_pos=2)]
    )
    zone.add_missing(late_df, ["snapshot_id", "state_pos"])
    assert collect_sorted(zone.read([FIRST]), "state_pos", "icao24") == [
        (0, "a"),
        (1, "b"),
        (2, "z"),
    ]


def test_migration_preserves_rows_and_legacy_files(zone, zones, monkeypatch):
    expected_rows = collect_sorted(zone.read())
    legacy_files = read_file_contents(zones.raw)
    assert list(zone.adopt([])) == []
    assert list(zone.adopt([SECOND])) == [SECOND]
    assert list(zone.adopt()) == [FIRST]
    assert list(zone.adopt()) == []
    assert legacy_files.items() <= read_file_contents(zones.raw).items()
    assert list(zone.stored()) == [FIRST, SECOND, THIRD]

    monkeypatch.delattr(PartFiles, "scans")
    assert collect_sorted(zone.read([FIRST, SECOND])) == expected_rows


def test_migration_does_not_overwrite_existing_partition(spark, zone):
    zone.replace(snapshots(spark, first=5))
    assert list(zone.adopt()) == [SECOND]
    assert count_rows_per_snapshot(zone.read()) == {FIRST: 5, SECOND: 1}


def test_corrupt_part_file_aborts_migration(zone, zones):
    # Simulate a truncated part file.
    (entry(zones, SECOND) / "torn.parquet").write_bytes(b"PAR1")
    with pytest.raises(CorruptPartFilesError):
        zone.adopt()
    assert not list(Path(zones.raw).glob("snapshot_id=*"))
