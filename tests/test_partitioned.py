"""Tests for publishing partitioned datasets."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from contrail.jobs.erasure import run_erasure
from contrail.operators.cleaning import clean_states
from contrail.sources.lake import Lake
from contrail.sources.partitioned import PartitionedTable
from tests.rows import (
    FIRST,
    data_files,
    make_df,
    raw_states,
    session_setting,
    state,
    collect_sorted,
)

SCHEMA = "squawk string, day date, spi boolean, source long, `speed.kmh` double"
ROWS = [
    ("0100", date(2025, 3, 10), True, 2**40, 1.5),
    ("100", date(2025, 3, 10), False, 0, 2.5),
    ("100", date(2025, 3, 10), False, 0, 2.5),
    (" a/b=%2F*é ", date(2025, 3, 11), True, -1, None),
    (None, None, None, None, 3.5),
]


@pytest.fixture
def dataset(spark, tmp_path):
    make_df(spark, ROWS, SCHEMA).write.parquet(str(tmp_path / "set"))
    return str(tmp_path / "set")


@pytest.mark.parametrize("rows", [ROWS, ROWS[:3], ROWS[-1:], []])
def test_round_trip_preserves_values_types_and_column_order(spark, tmp_path, rows):
    source_df = make_df(spark, rows, SCHEMA)
    table = PartitionedTable(spark, f"{tmp_path}/table")
    table.write(source_df, ["day", "squawk", "spi", "source"])
    assert table.read().schema == source_df.schema
    assert collect_sorted(table.read()) == collect_sorted(source_df)


def test_only_large_partitions_are_split_into_multiple_files(spark, tmp_path):
    df = spark.range(60_000, numPartitions=8).withColumn("rare", col("id") % 1000 == 0)
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"
    ):
        PartitionedTable(spark, f"{tmp_path}/table").write(df, ["rare"])
    assert len(data_files(f"{tmp_path}/table/rare=true")) == 1
    assert len(data_files(f"{tmp_path}/table/rare=false")) > 1


def test_new_partitioning_creates_version_and_enables_partition_pruning(
    spark, zones, dataset
):
    lake = Lake(spark, zones.lake)
    unpartitioned_path = lake.publish_dataset(dataset)
    partitioned_path = lake.publish_dataset(dataset, partition_by=["squawk"])
    assert (
        unpartitioned_path
        != partitioned_path
        == lake.publish_dataset(dataset, partition_by=["squawk"])
    )
    assert collect_sorted(lake.read_dataset("set")) == collect_sorted(
        lake.read_dataset("set", version=1)
    )

    # Deliberately corrupt the other partitions so the read fails unless they are pruned.
    for part_file in data_files(partitioned_path) - data_files(
        f"{partitioned_path}/squawk=0100"
    ):
        part_file.write_bytes(b"torn")
    assert collect_sorted(lake.read_dataset("set").where("squawk = '0100'")) == ROWS[:1]


def test_rejects_empty_partition_value_and_preserves_current_version(
    spark, zones, dataset
):
    lake = Lake(spark, zones.lake)
    lake.publish_dataset(dataset, partition_by=["squawk"])
    make_df(spark, [("", *ROWS[0][1:])], SCHEMA).write.parquet(dataset, mode="append")
    with pytest.raises(PySparkException, match="squawk = '' would read as null"):
        lake.publish_dataset(dataset, partition_by=["squawk"])
    assert lake.read_dataset("set").count() == len(ROWS)
    assert [path.name for path in Path(lake.processed.folder).iterdir()] == ["set"]


@pytest.mark.parametrize(
    "columns, problem",
    [
        (["absent"], "no column absent"),
        (["speed"], "double column speed"),
        ([".hidden"], "can't name folders"),
        (["squawk", "squawk"], "have to differ"),
    ],
)
def test_rejects_invalid_partition_columns(spark, tmp_path, columns, problem):
    df = make_df(spark, [], "squawk string, speed double, `.hidden` string")
    with pytest.raises(ValueError, match=problem):
        PartitionedTable(spark, f"{tmp_path}/table").write(df, columns)


def test_erasure_covers_partitions_and_distinguishes_them_from_snapshots(
    spark, zones, tmp_path
):
    flights_df = clean_states(raw_states(spark, [state(icao24="a"), state(icao24="b")]))
    lake = Lake(spark, zones.lake)
    to_erase_df = flights_df.where("icao24 = 'a'")
    flights_df.write.parquet(dataset := str(tmp_path / "set"))
    with pytest.raises(ValueError, match="partitioned by icao24"):
        lake.publish_dataset(dataset, partition_by=["icao24"])
    lake.publish_dataset(dataset, partition_by=["snapshot_id"])
    lake.processed.write(to_erase_df, [FIRST])
    run_erasure(to_erase_df, zones)
    assert collect_sorted(lake.read_dataset("set"), "snapshot_id", "icao24") == [
        (FIRST, "b")
    ]
    assert list(lake.processed.stored()) == []
