"""Tests for lake publishing, versioning, rollback and expiry. All file corruption is simulated."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from contrail import schemas
from contrail.jobs.load import load_raw
from contrail.jobs.reconcile import reconcile_lake
from contrail.jobs.retention import expire_lake, run_expiry
from contrail.sources import files
from contrail.sources.commits import CommitLog
from contrail.sources.files import FileSystem
from contrail.sources.lake import CONTAINER_ENV_VAR, Lake
from contrail.sources.parts import CorruptPartFilesError
from contrail.sources.versions import VersionUnavailableError
from contrail.sources.zones import open_raw_zone
from tests.rows import (
    FIRST,
    SECOND,
    THIRD,
    data_files,
    read_file_contents,
    raw_states,
    count_rows_per_snapshot,
    snapshots,
    state,
    stopping,
    collect_sorted,
    write_parquet_file,
)

BOTH_SNAPSHOTS = [FIRST, SECOND]


@pytest.fixture
def published(spark, zones):
    return Lake(spark, zones.lake).raw


@pytest.fixture
def corrected(spark, published):
    """Publish two snapshots, each with a one-row previous version and a two-row current version."""
    for row_count in (1, 2):
        published.write(
            snapshots(spark, first=row_count, second=row_count), BOTH_SNAPSHOTS
        )
    return published


def get_version_states(published):
    return [
        state
        for *_, state in collect_sorted(
            published.versions(), "snapshot_id", "version", "state"
        )
    ]


def test_container_resolves_from_argument_then_env_var_then_default(spark, monkeypatch):
    monkeypatch.delenv(CONTAINER_ENV_VAR, raising=False)
    assert Lake(spark, "/lake").root == "/lake/raw"
    monkeypatch.setenv(CONTAINER_ENV_VAR, "landing")
    assert Lake(spark, "file:///{container}/flights").root == "file:///landing/flights"
    assert Lake(spark, "/lake", "archive").root == "/lake/archive"
    with pytest.raises(ValueError, match="no lake location"):
        Lake(spark, None)


def test_republish_job_count_is_independent_of_snapshot_count(spark, zones):
    def count_republish_jobs(num_days):
        snapshot_ids = [f"202503{day:02d}_120000" for day in range(1, num_days + 1)]
        df = raw_states(spark, [state(snapshot_id=id_) for id_ in snapshot_ids[2:]])
        lake = Lake(spark, zones.lake, str(num_days))
        lake.raw.write(df.union(df), snapshot_ids)
        spark.sparkContext.setJobGroup(lake.root, "republish")
        lake.raw.write(df, snapshot_ids)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert count_rows_per_snapshot(lake.raw.read()) == dict.fromkeys(
            snapshot_ids[2:], 1
        )
        empty_copy_path = lake.raw.versions(snapshot_ids[1:2]).first().location
        assert spark.read.parquet(empty_copy_path).schema == schemas.RAW_ZONE
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(lake.root))

    assert 0 < count_republish_jobs(3) == count_republish_jobs(12)


def test_only_changed_snapshots_get_new_version(spark, published, either_plan):
    df = snapshots(spark, first=2, second=2)
    assert list(published.write(df, BOTH_SNAPSHOTS)) == BOTH_SNAPSHOTS
    before = read_file_contents(published.folder)
    assert not published.write(df.repartition(3), BOTH_SNAPSHOTS)
    assert read_file_contents(published.folder) == before

    changed_df = df.withColumn("squawk", when(col("state_pos") != 3, col("squawk")))
    assert list(published.write(changed_df, BOTH_SNAPSHOTS)) == [SECOND]
    assert get_version_states(published) == ["current", "retained", "current"]
    assert collect_sorted(published.read().drop("response_id")) == collect_sorted(
        changed_df
    )


def test_republish_repairs_corrupt_files(spark, published):
    published.write(snapshots(spark, first=1), [FIRST])
    for file in data_files(f"{published.folder}/flights_raw_{FIRST}.parquet"):
        file.write_text("torn")
    published.write(snapshots(spark, first=1), [FIRST])
    assert count_rows_per_snapshot(published.read()) == {FIRST: 1}


def test_publish_is_atomic_for_readers_when_writer_fails(spark, published):
    published.write(snapshots(spark, first=1, second=1), BOTH_SNAPSHOTS)
    old_df = published.read()
    new_df = snapshots(spark, first=2, second=2, third=2)
    with pytest.raises(PySparkException):
        published.write(
            new_df.withColumn("squawk", raise_error("lost").cast("string")), new_df
        )
    for num_moves in range(4):
        with stopping(FileSystem, "move", num_moves):
            published.write(new_df, [*BOTH_SNAPSHOTS, THIRD])
        assert count_rows_per_snapshot(published.read()) == {FIRST: 1, SECOND: 1}
    published.write(new_df, new_df)
    assert count_rows_per_snapshot(published.read()) == {FIRST: 2, SECOND: 2, THIRD: 2}
    assert count_rows_per_snapshot(old_df) == {FIRST: 1, SECOND: 1}


def test_concurrent_commit_is_applied_on_top_of_earlier_commit(
    spark, published, monkeypatch
):
    def add_after_concurrent_write(*args):
        monkeypatch.undo()
        published.write(snapshots(spark, first=1, second=1), BOTH_SNAPSHOTS)
        CommitLog.add(*args)

    monkeypatch.setattr(CommitLog, "add", add_after_concurrent_write)
    published.write(snapshots(spark, first=2), [FIRST])
    assert get_version_states(published) == ["retained", "current", "current"]
    assert count_rows_per_snapshot(published.read()) == {FIRST: 2, SECOND: 1}


def test_rollback_and_withdraw_are_metadata_only(corrected, either_plan):
    files_before = set(Path(corrected.folder).glob("*.parquet/*/*"))
    with stopping(FileSystem, "move"):
        corrected.roll_back(BOTH_SNAPSHOTS)
    corrected.roll_back([FIRST])
    corrected.withdraw([SECOND, THIRD])
    assert count_rows_per_snapshot(corrected.read()) == {FIRST: 1}
    assert count_rows_per_snapshot(corrected.read(version=2)) == {FIRST: 2, SECOND: 2}

    with pytest.raises(
        VersionUnavailableError, match=f"earlier version of flights_raw_{FIRST}"
    ):
        corrected.roll_back(BOTH_SNAPSHOTS)
    with pytest.raises(
        VersionUnavailableError, match=f"{THIRD}.parquet does not exist"
    ):
        corrected.roll_back([SECOND, THIRD], version=1)
    assert list(corrected.stored()) == [FIRST]
    corrected.roll_back([SECOND])
    assert get_version_states(corrected) == [
        "current",
        "retained",
        "retained",
        "current",
    ]
    assert set(Path(corrected.folder).glob("*.parquet/*/*")) == files_before


def test_expiry_retains_current_and_recent_versions(
    spark, zones, corrected, either_plan
):
    def expire():
        return collect_sorted(
            expire_lake(spark, zones.lake, keep_days=2, today=date(2025, 3, 12))
        )

    with stopping(FileSystem, "remove_if_own"):
        expire()
    for _ in range(2):
        assert expire() == []
        assert get_version_states(corrected) == [
            "expired",
            "current",
            "retained",
            "current",
        ]
    for version in corrected.versions().collect():
        assert Path(version.location).exists() == (version.state != "expired")
    assert count_rows_per_snapshot(corrected.read()) == {FIRST: 2, SECOND: 2}
    for operation in (corrected.read, corrected.roll_back):
        with pytest.raises(
            VersionUnavailableError, match="version 1 of .* has expired"
        ):
            operation(BOTH_SNAPSHOTS, version=1)


def test_expiry_lists_previous_run_files_without_deleting(
    spark, zones, corrected, monkeypatch
):
    zone = open_raw_zone(spark, zones.raw)
    zone.replace(snapshots(spark, first=1))
    zone.withdraw([FIRST])
    monkeypatch.setattr(files, "_own_marks", set())

    def expire_and_list_deletable(keep_days):
        locations = run_expiry(spark, zones, keep_days).collect()
        return {Path(location.removeprefix("file:")) for (location,) in locations}

    old_paths = {
        Path(path)
        for (path,) in collect_sorted(
            corrected.versions().where("version = 1"), "location"
        )
    }
    superseded_paths = set(Path(zones.raw, "_superseded").iterdir())
    assert expire_and_list_deletable(keep_days=2) == old_paths
    assert expire_and_list_deletable(keep_days=0) == old_paths | superseded_paths
    assert get_version_states(corrected) == ["expired", "current"] * 2
    assert len(old_paths | superseded_paths) == 3 and all(
        map(data_files, old_paths | superseded_paths)
    )


def test_expiry_lists_old_orphans_from_interrupted_publish(
    spark, zones, published, monkeypatch
):
    for timestamp_fn in (files._stamp, lambda: "20250101_000000"):
        monkeypatch.setattr(files, "_stamp", timestamp_fn)
        with stopping(CommitLog, "add"):
            published.write(snapshots(spark, first=1), [FIRST])
    published.write(snapshots(spark, first=1), [FIRST])
    ((location,),) = run_expiry(spark, zones, keep_days=0).collect()
    assert (
        "copy=20250101" in location
        and published.versions().first().copy not in location
    )


def test_migrates_unversioned_entries_and_detects_missing_data(
    spark, zones, published, tmp_path
):
    write_parquet_file(
        Path(published.folder, f"flights_raw_{FIRST}.parquet"), [state()], schemas.STATE
    )
    load_raw(spark, published.folder, zones.lake)
    assert count_rows_per_snapshot(published.read()) == {FIRST: 1}

    open_raw_zone(spark, zones.raw).replace(published.read())
    Path(published.versions().first().location).rename(tmp_path / "mislaid")
    assert collect_sorted(reconcile_lake(spark, zones.raw, zones.lake)) == [
        (FIRST, 1, 0, 1, 0, False)
    ]


def test_publish_dataset_accepts_file_or_directory(spark, zones, tmp_path):
    lake = Lake(spark, zones.lake)
    source_dir = tmp_path / "set"
    write_parquet_file(
        source_dir / "a" / "b" / "deep.parquet", [state()] * 2, schemas.STATE
    )
    write_parquet_file(source_dir / "top.parquet", [state()], schemas.STATE)
    for non_data_file in ("_SUCCESS", "a/.deep.parquet.crc", "notes.txt"):
        (source_dir / non_data_file).write_text("not data")
    for dataset, expected_count in [
        (source_dir, 3),
        (source_dir, 3),
        (source_dir / "top.parquet", 1),
    ]:
        target_dir = Path(lake.publish_dataset(str(dataset))).parent
        assert target_dir == Path(lake.root, "processed", dataset.name)
        assert spark.read.parquet(str(target_dir)).count() == expected_count

    (tmp_path / "hollow").mkdir()
    for name in ("hollow", "missing"):
        with pytest.raises(FileNotFoundError):
            lake.publish_dataset(str(tmp_path / name))


def test_failed_republish_preserves_current_dataset_version(spark, zones, tmp_path):
    lake = Lake(spark, zones.lake)
    source_dir = tmp_path / "set"
    write_parquet_file(source_dir / "old.parquet", [state()], schemas.STATE)
    lake.publish_dataset(str(source_dir))
    write_parquet_file(
        source_dir / "new.parquet", [state(velocity_kmh=900)], schemas.PROCESSED_STATES
    )
    valid_bytes = (source_dir / "new.parquet").read_bytes()

    (source_dir / "new.parquet").write_bytes(valid_bytes[:-20])
    with pytest.raises(CorruptPartFilesError):
        lake.publish_dataset(str(source_dir))
    (source_dir / "new.parquet").write_bytes(
        valid_bytes[:4] + b"\xff" * 100 + valid_bytes[104:]
    )
    with pytest.raises(Exception, match="new.parquet"):
        lake.publish_dataset(str(source_dir))
    assert lake.read_dataset("set").count() == 1

    (source_dir / "new.parquet").write_bytes(valid_bytes)
    lake.publish_dataset(str(source_dir))
    assert collect_sorted(lake.read_dataset("set"), "velocity_kmh") == [(None,), (900,)]
    lake.roll_back_dataset("set")
    assert lake.read_dataset("set").schema == schemas.STATE
    assert lake.read_dataset("set", version=2).count() == 2


def test_publish_dataset_never_overwrites_parent_directory(spark, zones, tmp_path):
    lake = Lake(spark, zones.lake)
    write_parquet_file(
        tmp_path / "set" / "inner" / "part.parquet", [state()], schemas.STATE
    )
    for suffix, name in [(".", "inner"), ("..", "set")]:
        published_path = lake.publish_dataset(f"{tmp_path}/set/inner/{suffix}")
        assert Path(published_path).parent == Path(lake.root, "processed", name)
    assert {path.name for path in Path(lake.root, "processed").iterdir()} == {
        "inner",
        "set",
    }
    with pytest.raises(ValueError, match="no name"):
        lake.publish_dataset("/")
