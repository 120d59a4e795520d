"""Tests for the erasure job, verified by reading every store's Parquet files without Spark."""

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from contrail import schemas
from contrail.jobs import erasure
from contrail.jobs.erasure import read_erasure_log, run_erasure
from contrail.operators.cleaning import clean_states
from contrail.sources.files import FileSystem
from contrail.sources.lake import Lake
from contrail.sources.layered_table import LayeredTable
from contrail.sources.zones import open_processed_zone, open_raw_zone
from tests.odd_tables import LEGACY_SCHEMA
from tests.rows import (
    FIRST,
    NAN,
    SECOND,
    THIRD,
    data_files,
    read_file_contents,
    make_df,
    raw_states,
    recorded_stages,
    count_rows_per_snapshot,
    session_setting,
    state,
    stopping,
    collect_sorted,
    write_parquet_file,
)

ERASED_ICAO24 = "abc999"
STATES = [
    *[state(icao24=ERASED_ICAO24, state_pos=0)] * 2,
    *[
        state(
            icao24=ERASED_ICAO24.upper(),
            state_pos=2,
            velocity=NAN,
            sensors=[2, None, 1],
        )
    ]
    * 2,
    state(icao24=None, true_track=-0.0),
    state(snapshot_id=SECOND, icao24=ERASED_ICAO24),
    state(snapshot_id=THIRD),
]
COUNT_COLUMNS = "store", "snapshot_id", "erased_rows", "erased_from_old_copies"
EXPECTED_ERASURES = [
    (store, snapshot_id, row_count, 0)
    for store in ("lake_processed", "lake_raw", "processed", "raw")
    for snapshot_id, row_count in [(FIRST, 2), (SECOND, 1)]
]


@pytest.fixture
def listed(spark):
    return make_df(
        spark,
        [(ERASED_ICAO24,), (ERASED_ICAO24,), (None,), ("unknown",)],
        "icao24 string",
    )


@pytest.fixture
def stores(spark, zones):
    states_df = raw_states(spark, STATES).coalesce(1)
    lake = Lake(spark, zones.lake)
    raw_zone = open_raw_zone(spark, zones.raw)
    processed_zone = open_processed_zone(spark, zones.processed)
    raw_zone.replace(states_df)
    processed_zone.replace(clean_states(states_df))
    lake.raw.write(states_df, [FIRST, SECOND, THIRD])
    lake.processed.write(clean_states(states_df), [FIRST, SECOND, THIRD])
    return raw_zone, processed_zone, lake.raw, lake.processed


def count_rows_on_disk(directory):
    rows = (
        row
        for file in data_files(directory)
        for row in pq.ParquetFile(file).read().to_pylist()
    )
    return Counter(repr(row) for row in rows if "icao24" in row)


def exclude_erased_rows(row_counts):
    return Counter(
        {row: count for row, count in row_counts.items() if ERASED_ICAO24 not in row}
    )


def test_erasure_deletes_only_matching_rows_and_is_idempotent(
    zones, stores, listed, tmp_path
):
    counts_before = count_rows_on_disk(tmp_path)
    contents_before = read_file_contents(tmp_path)
    assert (
        collect_sorted(run_erasure(listed, zones), *COUNT_COLUMNS) == EXPECTED_ERASURES
    )
    assert count_rows_on_disk(tmp_path) == exclude_erased_rows(counts_before)
    for store in stores:
        assert count_rows_per_snapshot(store.read()) == {FIRST: 3, THIRD: 1}
        assert list(store.stored()) == [FIRST, THIRD]

    contents_after = read_file_contents(tmp_path)
    assert all(
        contents_after[path] == data
        for path, data in contents_before.items()
        if THIRD in str(path)
    )
    assert not any(ERASED_ICAO24.encode() in data for data in contents_after.values())
    assert run_erasure(listed, zones).collect() == []
    assert read_file_contents(tmp_path) == contents_after


def test_erasure_covers_old_versions_legacy_files_and_datasets(
    spark, zones, listed, tmp_path
):
    states_df = raw_states(spark, STATES[:5])
    lake = Lake(spark, zones.lake)
    raw_zone = open_raw_zone(spark, zones.raw)
    raw_zone.replace(states_df)
    raw_zone.withdraw([FIRST])
    lake.raw.write(states_df, [FIRST])
    lake.raw.write(states_df.where(col("icao24") != ERASED_ICAO24), [FIRST])
    legacy_rows = [
        state(icao24=address, time_position=0.5, sensors=None)
        for address in ("a", ERASED_ICAO24, "b")
    ]
    write_parquet_file(
        Path(zones.raw, f"flights_raw_{SECOND}.parquet"), legacy_rows, LEGACY_SCHEMA[2:]
    )
    write_parquet_file(
        Path(zones.processed, "export 1%", "ü [1].parquet"),
        legacy_rows,
        LEGACY_SCHEMA[2:5],
    )
    write_parquet_file(
        Path(zones.processed, "_staging-killed", "part.parquet"),
        legacy_rows,
        LEGACY_SCHEMA[2:5],
    )
    write_parquet_file(Path(zones.processed, "codes.parquet"), [{}], schemas.CARRIERS)
    lake.publish_dataset(f"{zones.processed}/export 1%")

    assert collect_sorted(run_erasure(listed, zones), *COUNT_COLUMNS) == [
        ("lake_processed", None, 1, 0),
        ("lake_raw", FIRST, 0, 2),
        ("processed", None, 1, 1),
        ("raw", FIRST, 0, 2),
        ("raw", SECOND, 1, 0),
    ]
    assert count_rows_on_disk(tmp_path) == exclude_erased_rows(
        count_rows_on_disk(tmp_path)
    )
    assert collect_sorted(raw_zone.read(), "state_pos", "icao24") == [
        (0, "a"),
        (2, "b"),
    ]
    assert collect_sorted(lake.read_dataset("export 1%"), "icao24") == [("a",), ("b",)]
    lake.raw.roll_back([FIRST])
    assert count_rows_per_snapshot(lake.raw.read()) == {FIRST: 3}


def test_rerun_completes_interrupted_erasure(spark, zones, stores, listed, tmp_path):
    retained_counts = exclude_erased_rows(count_rows_on_disk(tmp_path))
    for crash_point in [(FileSystem, "update_file", 3), (LayeredTable, "append", 2)]:
        with stopping(*crash_point):
            run_erasure(listed, zones)
        assert exclude_erased_rows(count_rows_on_disk(tmp_path)) == retained_counts
        assert read_erasure_log(spark, zones).isEmpty()
    run_erasure(listed, zones)
    assert count_rows_on_disk(tmp_path) == retained_counts and not list(
        tmp_path.rglob("*.next")
    )
    assert all(list(store.stored()) == [FIRST, THIRD] for store in stores)
    assert collect_sorted(
        read_erasure_log(spark, zones), "erasure", *COUNT_COLUMNS
    ) == [(1, *row) for row in EXPECTED_ERASURES]


def write_numbered_file(path, num_rows, **options):
    """Write a file with every tenth row due for erasure and return the other rows' numbers."""
    path.parent.mkdir(parents=True, exist_ok=True)
    addresses = [f"{n:06x}" if n % 10 else ERASED_ICAO24 for n in range(num_rows)]
    pq.write_table(
        pa.table({"icao24": addresses, "n": range(num_rows)}), path, **options
    )
    return [n for n in range(num_rows) if n % 10]


def test_erasure_does_not_shuffle_stored_rows(spark, zones, listed):
    paths = [Path(zones.processed, f"{index}.parquet") for index in range(3)]
    expected = {path: write_numbered_file(path, 5000) for path in paths}
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1"):
        with recorded_stages(spark) as stages:
            run_erasure(listed, zones)
    assert {path: pq.read_table(path)["n"].to_pylist() for path in paths} == expected
    assert stages and sum(stage.shuffleWriteRecords() for stage in stages) < 500
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


@pytest.mark.parametrize("most_broadcast", [1000, 0], ids=["short list", "long list"])
def test_file_split_across_tasks_is_rewritten_as_one_file_in_original_order(
    spark, zones, listed, monkeypatch, most_broadcast
):
    monkeypatch.setattr(erasure, "_MAX_BROADCAST_ADDRESSES", most_broadcast)
    large_path = Path(zones.processed, "large.parquet")
    small_path = Path(zones.processed, "small.parquet")
    expected = {
        large_path: write_numbered_file(large_path, 5000, row_group_size=500),
        small_path: write_numbered_file(small_path, 20),
    }
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "16k"):
        assert collect_sorted(run_erasure(listed, zones), *COUNT_COLUMNS) == [
            ("processed", None, 502, 0)
        ]
    actual = {
        path: pq.read_table(path)["n"].to_pylist()
        for path in data_files(zones.processed)
    }
    assert actual == expected
