"""Tests for zones, quality reports, CSV exports, merge and layered tables, and scratch space."""

import csv
import json
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from contrail import schemas
from contrail.jobs.check import check_dataset
from contrail.operators.cleaning import clean_states
from contrail.quality.checks import Thresholds, evaluate_snapshots
from contrail.sources import scratch
from contrail.sources.files import FileSystem
from contrail.sources.layered_table import LayeredTable
from contrail.sources.merge_table import MergeTable
from contrail.sources.reports import QualityReportStore, export_csv
from contrail.sources.zones import open_raw, open_raw_zone
from tests.odd_tables import LEGACY_SCHEMA
from tests.rows import (
    FIRST,
    NAN,
    NOON,
    SECOND,
    THIRD,
    data_files,
    make_df,
    count_rows_per_snapshot,
    session_setting,
    snapshots,
    state,
    collect_statuses,
    stopping,
    collect_sorted,
    write_parquet_file,
)


def test_replacing_snapshot_leaves_other_partitions_untouched(spark, zones):
    zone = open_raw_zone(spark, zones.raw)
    zone.replace(snapshots(spark, first=2, second=3))
    original_files = data_files(f"{zones.raw}/snapshot_id={FIRST}")
    zone.replace(snapshots(spark, second=1, third=1))
    zone.withdraw([THIRD, "20300101_000000"])
    assert count_rows_per_snapshot(zone.read()) == {FIRST: 2, SECOND: 1}
    assert count_rows_per_snapshot(zone.read([SECOND])) == {SECOND: 1}
    assert list(zone.stored()) == [FIRST, SECOND]
    assert spark.read.parquet(zones.raw).count() == 3
    assert len(data_files(f"{zones.raw}/_superseded")) == 1
    assert data_files(f"{zones.raw}/snapshot_id={FIRST}") == original_files


@pytest.mark.parametrize("name", ["missing", "missing.parquet", "strays"])
def test_latest_id_raises_without_snapshots(spark, tmp_path, name):
    write_parquet_file(
        tmp_path / "strays" / "sample.parquet", [state()], schemas.RAW_STATES
    )
    with pytest.raises(FileNotFoundError):
        open_raw(spark, str(tmp_path / name)).latest_id()


def test_zone_reads_legacy_files_with_type_drift(spark, zones):
    raw_dir = Path(zones.raw)
    legacy_rows = [state(time_position=time, sensors=None) for time in (17.9, NAN)]
    write_parquet_file(
        raw_dir / f"flights_raw_{FIRST}.parquet", legacy_rows, LEGACY_SCHEMA[2:]
    )
    write_parquet_file(
        raw_dir / f"flights_raw_{SECOND}.parquet", [state()], schemas.STATE
    )
    for temp_name in (
        f"flights_raw_{THIRD}.parquet.tmp",
        f"tmp_flights_raw_{THIRD}.parquet",
    ):
        write_parquet_file(raw_dir / temp_name, [state()], schemas.STATE)

    zone = open_raw_zone(spark, zones.raw)
    assert zone.latest_id() == SECOND
    assert zone.read().dtypes == make_df(spark, [], schemas.RAW_ZONE).dtypes
    assert collect_sorted(
        zone.read(), "snapshot_id", "state_pos", "time_position", "sensors"
    ) == [
        (FIRST, 0, 17, None),
        (FIRST, 1, None, None),
        (SECOND, 0, 1741608000, [1, 2]),
    ]
    zone.replace(snapshots(spark, first=3))
    assert count_rows_per_snapshot(zone.read()) == {FIRST: 3, SECOND: 1}


def test_add_missing_completes_partial_write_idempotently(spark, zones):
    zone = open_raw_zone(spark, zones.raw)
    raw_df = snapshots(spark, first=3, second=2)
    key_columns = ["snapshot_id", "state_pos"]
    zone.add_missing(raw_df.where("state_pos in (0, 2)"), key_columns)
    zone.add_missing(raw_df, key_columns)
    zone.add_missing(raw_df, key_columns)
    assert collect_sorted(zone.read(), *key_columns) == collect_sorted(
        raw_df, *key_columns
    )


def test_json_reports_include_timestamp_and_thresholds_and_retain_history(spark, zones):
    store = QualityReportStore(spark, zones.reports)
    raw_df = snapshots(spark, first=1, second=2)
    now = datetime(2025, 3, 12, 1, 0, 0, 5, timezone(timedelta(hours=2)))
    store.write(evaluate_snapshots(raw_df, Thresholds(min_rows=2)), now)
    (run_dir,) = Path(zones.reports).glob("quality_*")
    lines = [
        line
        for part in run_dir.glob("*.json")
        for line in part.read_text().splitlines()
    ]
    failed_report = next(
        report for report in map(json.loads, lines) if report["status"] == "FAIL"
    )
    assert run_dir.name.startswith("quality_20250311_230000")
    assert failed_report["snapshot_id"] == FIRST
    assert failed_report["timestamp"] == "2025-03-11T23:00:00.000005+00:00"
    expected_thresholds = {
        "max_velocity_kmh": 1500,
        "max_baro_altitude": 20000,
        "min_rows": 2,
    }
    assert failed_report["thresholds"] == expected_thresholds

    store.write(evaluate_snapshots(raw_df), now + timedelta(microseconds=1))
    assert store.history().count() == 4
    assert collect_sorted(store.current(), "snapshot_id", "status") == [
        (FIRST, "PASS"),
        (SECOND, "PASS"),
    ]


def test_reads_latest_reports_without_scanning_old_runs(spark, zones, monkeypatch):
    store = QualityReportStore(spark, zones.reports)
    raw_df = snapshots(spark, first=1, second=2)
    passing_df, failing_df = (
        evaluate_snapshots(raw_df, Thresholds(min_rows=n)).cache() for n in (1, 3)
    )
    store.write(failing_df, NOON + timedelta(days=1))
    for minute in range(34):
        store.write(passing_df, NOON + timedelta(minutes=minute))
    store.write(
        passing_df.where(col("snapshot_id") == SECOND), NOON + timedelta(days=2)
    )
    assert store.history().count() == 71

    monkeypatch.setattr(FileSystem, "names", None)
    assert collect_statuses(store.current()) == {FIRST: "FAIL", SECOND: "PASS"}
    assert len(store.current().inputFiles()) == 1 + 4


def test_report_store_handles_interrupted_tied_and_copied_runs(spark, zones, tmp_path):
    store = QualityReportStore(spark, zones.reports)
    raw_df = snapshots(spark, first=1)
    failing_df = evaluate_snapshots(raw_df, Thresholds(min_rows=2))
    store.write(evaluate_snapshots(raw_df), NOON)
    for move_count in (0, 1):
        with stopping(FileSystem, "move", move_count):
            store.write(failing_df)
        assert (
            collect_statuses(store.current())
            == collect_statuses(store.history())
            == {FIRST: "PASS"}
        )

    QualityReportStore(spark, str(tmp_path / "elsewhere")).write(failing_df, NOON)
    (run_dir,) = (tmp_path / "elsewhere").glob("quality_*")
    for target_dir in (zones.reports, tmp_path / "unindexed"):
        shutil.copytree(run_dir, Path(target_dir, run_dir.name))
    assert collect_statuses(
        QualityReportStore(spark, str(tmp_path / "unindexed")).current()
    ) == {FIRST: "FAIL"}
    store.compact()
    assert collect_statuses(store.current()) == {FIRST: "FAIL"}


def test_writes_report_for_empty_dataset(spark, zones):
    report = check_dataset(clean_states(snapshots(spark)), zones.reports)
    assert (report["row_count"], report["status"]) == (0, "FAIL")
    assert report["thresholds"]["min_rows"] == 1
    assert QualityReportStore(spark, zones.reports).history().count() == 1


def test_csv_export_preserves_row_order_and_special_characters(spark, tmp_path):
    names = [" padded ", 'Beta, "Free"', "Côte", "back\\slash", "two\nlines"]
    df = (
        make_df(spark, enumerate(names), "rank int, name string")
        .repartition(3)
        .orderBy("rank")
    )
    export_csv(df.limit(1), str(tmp_path), "names")
    (part_file,) = Path(export_csv(df, str(tmp_path), "names")).glob("*.csv")
    with part_file.open(encoding="utf-8", newline="") as file:
        header, *rows = csv.reader(file)
    assert header == ["rank", "name"]
    assert rows == [[str(rank), name] for rank, name in enumerate(names)]


def added(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return stored.unionByName(changes).groupBy("key").agg(F.sum("n").alias("n"))


def merge(table, rows, source, sequence=0, combine=added):
    changes = make_df(table.spark, rows, "key long, n long")
    return table.merge(changes, combine, source, sequence, bucket=col("key"))


def test_merge_is_idempotent_and_rewrites_only_affected_buckets(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    assert merge(table, [], "nothing") and table.read().collect() == []
    assert merge(table, [(1, 1), (-2, 10)], "feed", 0)
    original_files = data_files(tmp_path / "bucket=510")
    for sequence in (1, 2, 3):
        assert merge(table, [(1, 1)], "feed", sequence)
    assert not merge(table, [(1, 100)], "feed", 2)
    assert collect_sorted(table.read()) == [(-2, 10), (1, 4)]
    assert original_files and data_files(tmp_path / "bucket=510") == original_files
    assert len(data_files(tmp_path / "bucket=1")) == 2


def test_commits_have_constant_size_and_need_no_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(FileSystem, "names", None)
    table = MergeTable(spark, str(tmp_path))
    for i in range(9):
        assert table.version() == i and merge(table, [], f"load {i}")
    assert not any(merge(table, [], f"load {i}") for i in range(9))
    assert (
        len({path.stat().st_size for path in (tmp_path / "_commits").glob("*.json")})
        == 1
    )


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    table = MergeTable(spark, str(tmp_path))
    merge(table, [(1, 1)], "first")

    def combine_with_error(stored, changes):
        return added(stored, changes).where(raise_error("lost").isNull())

    with pytest.raises(PySparkException):
        merge(table, [(1, 2)], "second", combine=combine_with_error)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr("contrail.sources.files.FileSystem.create_json", None)
        merge(table, [(1, 2)], "second")
    assert collect_sorted(table.read()) == [(1, 1)]
    assert merge(table, [(1, 2)], "second")
    assert collect_sorted(table.read()) == [(1, 3)]


def open_counter_table(spark, table_dir):
    return LayeredTable(spark, str(table_dir), lambda df: added(df, df.limit(0)))


def test_compacts_small_layers_without_rewriting_large_layer(spark, tmp_path):
    table = open_counter_table(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(20_000).selectExpr("id as key", "1L as n"))
    initial_df = table.read()
    base_files = set(table.read().inputFiles())
    for _ in range(9):
        table.append(spark.range(1, numPartitions=1).selectExpr("id as key", "1L as n"))
    df = open_counter_table(spark, tmp_path).read()
    assert collect_sorted(df.groupBy("n").count()) == [(1, 19_999), (10, 1)]
    assert (
        base_files < set(df.inputFiles())
        and len(df.inputFiles()) <= len(base_files) + 3
    )
    assert collect_sorted(initial_df.groupBy("n").count()) == [(1, 20_000)]
    unused_layers = table.unused_layers()
    assert len(unused_layers) == 8 and not any(
        layer in file for layer in unused_layers for file in df.inputFiles()
    )


def test_stale_writer_fails_to_commit(spark, tmp_path):
    writer = open_counter_table(spark, tmp_path)
    stale_writer = open_counter_table(spark, tmp_path)
    writer.append(make_df(spark, [(1, 1)], "key long, n long"), source="first")
    with pytest.raises(FileExistsError):
        stale_writer.append(
            make_df(spark, [(1, 5)], "key long, n long"), source="second"
        )
    reopened = open_counter_table(spark, tmp_path)
    assert (collect_sorted(reopened.read()), reopened.notes) == (
        [(1, 1)],
        {"source": "first"},
    )


def test_scratch_space_uses_session_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or scratch.get_checkpoint_folder(spark)
    first_dir, second_dir = (
        scratch.create_scratch_folder(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir and first_dir.startswith(checkpoint_dir)
    (file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert checkpoint_dir.removeprefix("file:") in file


def test_materialized_steps_are_deleted_on_context_exit(spark):
    def materialize_step():
        (file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
        return Path(file.removeprefix("file://"))

    with scratch.releasing_steps(spark):
        step_path = materialize_step()
        assert step_path.exists()
    assert materialize_step().exists() and not step_path.exists()


def test_replace_keeps_other_snapshots_in_static_overwrite_mode(spark, zones):
    zone = open_raw_zone(spark, zones.raw)
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
        zone.replace(snapshots(spark, first=1))
        zone.replace(snapshots(spark, second=1))
    assert list(zone.stored()) == [FIRST, SECOND]
