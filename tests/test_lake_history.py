"""Tests for time travel reads and point-in-time restores of the lake."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from contrail import schemas
from contrail.cli import main
from contrail.jobs.retention import expire_lake
from contrail.operators.cleaning import clean_states
from contrail.sources.commits import CommitLog
from contrail.sources.lake import Lake
from contrail.sources.versions import VersionUnavailableError
from tests.rows import (
    FIRST,
    NOON,
    SECOND,
    THIRD,
    count_rows_per_snapshot,
    snapshots,
    state,
    stopping,
    collect_sorted,
    write_parquet_file,
)


@pytest.fixture
def lake(spark, zones):
    return Lake(spark, zones.lake)


def utc_now():
    return datetime.now(timezone.utc)


def test_read_as_of_returns_versions_current_at_timestamp(spark, lake, either_plan):
    published, history = lake.raw, [(utc_now(), {})]
    steps = [
        lambda: published.write(snapshots(spark, first=1, second=1), [FIRST, SECOND]),
        lambda: published.write(snapshots(spark, first=2, third=3), [FIRST, THIRD]),
        lambda: published.withdraw([SECOND]),
        lambda: published.entries.restore(history[1][0]),
        lambda: published.entries.restore(history[3][0]),
    ]
    initial = {FIRST: 1, SECOND: 1}
    final = {FIRST: 2, THIRD: 3}
    for step, expected_counts in zip(
        steps, [initial, final | {SECOND: 1}, final, initial, final]
    ):
        step()
        history.append((utc_now(), expected_counts))
    for timestamp, expected_counts in history:
        assert (
            count_rows_per_snapshot(published.read_as_of(timestamp)) == expected_counts
        )
    assert count_rows_per_snapshot(published.read()) == final
    operations = [
        name for _, name in collect_sorted(lake.commits(), "committed_at", "operation")
    ]
    assert operations == ["publish", "publish", "withdraw", "restore", "restore"]


def test_retry_completes_restore_interrupted_between_directories(spark, lake, tmp_path):
    lake.raw.write(snapshots(spark, first=1), [FIRST])
    restore_point = utc_now()
    lake.raw.write(snapshots(spark, first=2), [FIRST])
    write_parquet_file(tmp_path / "set" / "part.parquet", [state()], schemas.STATE)
    lake.publish_dataset(str(tmp_path / "set"))
    files_before = set(Path(lake.root).glob("**/copy=*/*"))

    with stopping(CommitLog, "add", after_calls=1):
        lake.restore(restore_point)
    lake.restore(restore_point)
    assert count_rows_per_snapshot(lake.raw.read()) == {FIRST: 1}
    with pytest.raises(FileNotFoundError, match="not published"):
        lake.read_dataset("set")
    restore_commits_df = lake.commits().where("operation = 'restore'")
    assert collect_sorted(restore_commits_df, "folder") == [("processed",), ("raw",)]
    assert set(Path(lake.root).glob("**/copy=*/*")) == files_before


def test_expired_version_aborts_entire_restore(spark, zones, lake):
    lake.processed.write(
        clean_states(snapshots(spark, first=1, second=1)), [FIRST, SECOND]
    )
    restore_point = utc_now()
    lake.processed.withdraw([FIRST])
    lake.raw.write(snapshots(spark, third=1), [THIRD])
    expire_lake(spark, zones.lake, keep_days=0)
    for operation in (
        lake.restore,
        lake.processed.entries.restore,
        lake.processed.read_as_of,
    ):
        with pytest.raises(
            VersionUnavailableError, match=f"version 1 of .*{FIRST}.* has expired"
        ):
            operation(restore_point)
    assert list(lake.raw.stored()) == [THIRD]
    assert count_rows_per_snapshot(
        lake.processed.read_as_of(restore_point, [SECOND])
    ) == {SECOND: 1}


def test_commit_timestamps_are_monotonic_despite_clock_skew(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    future_time = datetime(2100, 1, 1, tzinfo=timezone.utc)
    last_commit = {"version": 0, "committed_at": int(future_time.timestamp()) * 10**6}
    for _ in range(9):
        last_commit = commit_log.add(last_commit, {})
    timestamps = [future_time + timedelta(microseconds=offset) for offset in range(11)]
    assert [commit_log.as_of(timestamp)["version"] for timestamp in timestamps] == [
        *range(10),
        9,
    ]
    assert commit_log.as_of(timestamps[4].replace(tzinfo=None))["version"] == 4
    assert (
        commit_log.as_of(timestamps[4].astimezone(timezone(timedelta(hours=9))))[
            "version"
        ]
        == 4
    )


def test_as_of_raises_when_required_commit_has_no_timestamp(spark, tmp_path):
    (tmp_path / "000000000001.json").write_text('{"version": 1}')
    commit_log = CommitLog(spark, str(tmp_path))
    commit_log.add(commit_log.last(), {})
    assert commit_log.as_of(utc_now())["version"] == 2
    with pytest.raises(ValueError, match="have no times"):
        commit_log.as_of(NOON)


def test_cli_restores_to_timestamp_from_log_output(spark, lake, tmp_path, capsys):
    def run_cli(*args):
        assert main([*args, "--root", str(tmp_path)]) == 0
        return [line.split() for line in capsys.readouterr().out.splitlines()]

    assert run_cli("log") == []
    lake.raw.write(snapshots(spark, first=1), [FIRST])
    lake.raw.withdraw([FIRST])
    (timestamp, *first_commit), (_, *second_commit) = run_cli("log")
    assert [first_commit, second_commit] == [["raw", "publish"], ["raw", "withdraw"]]
    assert [line[1:3] for line in run_cli("versions", "--as-of", timestamp)] == [
        ["1", "retained"]
    ]
    run_cli("restore", "--instant", timestamp)
    assert list(lake.raw.stored()) == [FIRST]
