"""Tests for reading Parquet part files with schema drift. All file corruption is synthetic."""

import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import DataType

from contrail import schemas
from contrail.operators.checksums import find_mismatched_keys
from contrail.operators.widening import (
    IncompatibleTypesError,
    union_widened,
    find_widest_type,
)
from contrail.sources.parts import CorruptPartFilesError, PartFiles, read_dataset
from contrail.sources.zones import open_raw_zone
from tests.odd_tables import LEGACY_SCHEMA
from tests.rows import (
    FIRST,
    NAN,
    SECOND,
    make_df,
    recorded_stages,
    session_setting,
    state,
    collect_sorted,
    write_parquet_file,
)


def write_part(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.mark.parametrize(
    ("stored", "wide"),
    [
        ("tinyint bigint int", "bigint"),
        ("float smallint", "double"),
        ("bigint double", "double"),
        ("decimal(5,4) decimal(6,1)", "decimal(9,4)"),
        ("int decimal(4,2)", "decimal(12,2)"),
        ("date timestamp_ntz", "timestamp_ntz"),
        ("string binary", "binary"),
        ("decimal(38,0) decimal(2,1)", None),
        ("decimal(4,2) double", None),
        ("timestamp timestamp_ntz", None),
        ("string int", None),
        ("boolean int", None),
    ],
)
def test_widening_picks_narrowest_lossless_type(spark, stored, wide):
    data_types = set(map(DataType.fromDDL, stored.split()))
    assert find_widest_type(data_types) == (wide and DataType.fromDDL(wide))


def test_preserves_columns_and_values_regardless_of_part_order(spark, tmp_path):
    day = datetime.date(2025, 3, 10)
    parts = [
        {
            "n": pa.array([1], pa.int8()),
            "time": [7],
            "heard": pa.nulls(1),
            "a.b": ["x"],
        },
        {
            "heard": [[2, None, 1]],
            "N": [2**40],
            "time": [0.5],
            "fee": [Decimal("1.25")],
        },
        {
            "fee": pa.array([300], pa.int16()),
            "n": [3],
            "heard": [[]],
            "day": [day],
            "time": [1],
        },
    ]
    for ordered_parts, folder in [
        (parts, "forwards"),
        (parts[::-1], "back [wards] {1,2}"),
    ]:
        for index, columns in enumerate(ordered_parts):
            write_part(
                tmp_path / folder / ("deep/" * index) / f"{index} ü*.parquet", **columns
            )
        (tmp_path / folder / "_SUCCESS").touch()
        df = read_dataset(spark, str(tmp_path / folder))
        assert df.schema.simpleString() == (
            "struct<fee:decimal(7,2),n:bigint,heard:array<bigint>,day:date,time:double,a.b:string>"
        )
        assert collect_sorted(df) == [
            (None, 1, None, None, 7.0, "x"),
            (Decimal("1.25"), 2**40, [2, None, 1], None, 0.5, None),
            (300, 3, [], day, 1.0, None),
        ]


def test_widens_types_nested_in_structs_arrays_and_maps(spark):
    narrow_schema = (
        "at struct<x int, y int>, tags array<int>, by map<int, array<struct<a float>>>"
    )
    wide_schema = "at struct<z string, x double>, tags array<string>, by map<long, array<struct<b int>>>"
    narrow_df = make_df(
        spark, [((1, 2), [None], {1: [(0.5,), None]}), (None, [], None)], narrow_schema
    )
    wide_df = make_df(spark, [(("z", 1.5), ["tag"], {2**40: [(7,)]})], wide_schema)
    df = union_widened([narrow_df, wide_df]).selectExpr(
        "at.x", "at.y", "at.z", "tags", "to_json(by)"
    )
    assert collect_sorted(df) == [
        (None, None, None, [], None),
        (1.0, 2, None, [None], '{"1":[{"a":0.5},null]}'),
        (1.5, None, "z", ["tag"], '{"1099511627776":[{"b":7}]}'),
    ]
    assert union_widened([narrow_df, wide_df]).where("at is null").count() == 1


def test_incompatible_types_raise_only_if_both_have_non_null_values(spark):
    def union_values(*typed_values):
        return union_widened(
            [make_df(spark, [(value,)], f"x {dtype}") for value, dtype in typed_values]
        )

    assert union_values((None, "int"), (None, "array<int>")).dtypes == [
        ("x", "array<int>")
    ]
    assert collect_sorted(
        union_values((None, "string"), (1, "int"), (2.5, "float"))
    ) == [(None,), (1,), (2.5,)]
    with pytest.raises(
        IncompatibleTypesError, match="x holds values of the types array<int> and int"
    ):
        union_values((1, "int"), ([1], "array<int>"))
    with pytest.raises(IncompatibleTypesError, match="x.element.code holds"):
        union_values(
            ([(1,)], "array<struct<code int>>"),
            ([("0100",)], "array<struct<code string>>"),
        )


@pytest.mark.parametrize("integer", [2**53 + 1, 2**63 - 1])
def test_rounds_large_integers_only_when_enabled(spark, integer):
    dfs = [make_df(spark, [(integer,)], "x long"), make_df(spark, [(0.5,)], "x double")]
    with pytest.raises(PySparkException, match=f"can't hold the integer {integer}"):
        union_widened(dfs).collect()
    assert collect_sorted(union_widened(dfs, round_large_integers=True)) == [
        (0.5,),
        (float(integer),),
    ]


def test_reads_partition_columns_from_directory_names(spark, tmp_path):
    rows = [(1, "a/b + c%20=é", "1"), (2, None, "2")]
    dataset_path = str(tmp_path / "outside=1" / "dataset")
    source_df = make_df(spark, rows, "n long, origin string, day string")
    source_df.write.parquet(dataset_path, partitionBy=["origin", "day"])
    write_part(Path(dataset_path, "day=9", "x=y.parquet"), n=[3], day=["own"])
    result_df = read_dataset(spark, dataset_path)
    assert sorted(result_df.columns) == ["day", "n", "origin"]
    assert collect_sorted(result_df, *source_df.columns) == [*rows, (3, None, "own")]


@pytest.mark.parametrize("damage", [b"", b"PAR1", b"no Parquet in here"])
def test_corrupt_part_file_raises(spark, tmp_path, damage):
    write_part(tmp_path / "good.parquet", n=[1])
    (tmp_path / "torn.parquet").write_bytes(damage)
    with pytest.raises(CorruptPartFilesError, match="torn.parquet|empty files"):
        read_dataset(spark, str(tmp_path))


def test_reads_from_file_system_only_spark_can_open(spark, tmp_path):
    write_part(tmp_path / "set" / "old.parquet", n=[1])
    write_part(tmp_path / "set" / "new.parquet", n=[0.5], more=["x"])
    with session_setting(
        spark, "fs.viewfs.mounttable.parts.link./mounted", tmp_path.as_uri()
    ):
        assert collect_sorted(read_dataset(spark, "viewfs://parts/mounted/set")) == [
            (0.5, "x"),
            (1, None),
        ]


def test_groups_thousands_of_files_into_one_scan_per_schema(spark, tmp_path):
    arrow_types = [pa.int32(), pa.int64(), pa.float64()]
    for n in range(2000):
        write_part(
            tmp_path / str(n % 50) / f"{n}.parquet", n=pa.array([n], arrow_types[n % 3])
        )
    scans_by_type = {
        df.dtypes[0][1]: df for df in PartFiles(spark, [str(tmp_path)]).scans()
    }
    assert sorted(scans_by_type) == ["bigint", "double", "int"]
    assert collect_sorted(scans_by_type["double"]) == [(n,) for n in range(2, 2000, 3)]


def test_packs_many_small_snapshots_into_few_tasks(spark, zones):
    snapshot_ids = [f"20250310_{n // 60:02}{n % 60:02}00" for n in range(600)]
    for snapshot_id in snapshot_ids:
        snapshot_dir = Path(zones.raw, f"flights_raw_{snapshot_id}.parquet")
        write_parquet_file(
            snapshot_dir / "a.parquet", [state(time_position=1)], schemas.STATE
        )
        write_parquet_file(
            snapshot_dir / "b.parquet",
            [state(time_position=2.5, sensors=None)],
            LEGACY_SCHEMA[2:],
        )
    with session_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.threshold", "32"
    ):
        with recorded_stages(spark) as stages:
            df = open_raw_zone(spark, zones.raw).read()
            actual = collect_sorted(df, "snapshot_id", "state_pos", "time_position")
    assert actual == [
        (snapshot_id, 0, time) for snapshot_id in snapshot_ids for time in (1, 2)
    ]
    assert max(stage.numTasks() for stage in stages) <= 32
    assert df.rdd.getNumPartitions() == 8


def test_zone_handles_type_drift_within_snapshot(spark, zones, either_plan):
    snapshot_dir = Path(zones.raw, f"flights_raw_{FIRST}.parquet")
    write_parquet_file(
        snapshot_dir / "a.parquet", [state(time_position=1)], schemas.STATE
    )
    write_parquet_file(
        snapshot_dir / "b.parquet",
        [state(time_position=2.5, sensors=None)],
        LEGACY_SCHEMA[2:],
    )
    write_parquet_file(
        Path(zones.raw, f"flights_raw_{SECOND}.parquet"), [state()], schemas.STATE[1:]
    )
    zone = open_raw_zone(spark, zones.raw)
    assert collect_sorted(zone.read([FIRST]), "time_position", "sensors") == [
        (1, [1, 2]),
        (2, None),
    ]
    with pytest.raises(ValueError, match="missing columns: icao24"):
        zone.read()


def test_checksums_distinguish_rows_that_collide_in_spark_hash(spark):
    row_pairs = [
        ((1.0, None, None), (None, 1.0, None)),
        ((0.0, 0.0, None), (0.0, -0.0, None)),
        ((1.0, 1.0, [1, None]), (1.0, 1.0, [None, 1])),
        ((1.0, 1.0, []), (1.0, 1.0, None)),
        ((NAN, None, [2]), (NAN, None, [2])),
        ((1.0, 1.0, None), (1.0, 1.0, None)),
    ]
    left_rows, right_rows = (
        [(key, *pair[side]) for key, pair in enumerate(row_pairs)] for side in (0, 1)
    )
    schema = "key int, x double, y double, sensors array<int>"
    dfs = make_df(spark, left_rows, schema), make_df(
        spark, [*right_rows[::-1], right_rows[5]], schema
    )
    assert collect_sorted(find_mismatched_keys(*dfs, ["key"])) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (5,),
    ]
