"""Tests for inspecting the schemas of a dataset's part files. All file corruption is simulated."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, lower, substring

from contrail.cli import main
from contrail.quality.columns import detect_schema_drift
from contrail.sources import parts
from contrail.sources.parts import CorruptPartFilesError, read_dataset
from tests.rows import session_setting, collect_sorted
from tests.test_parts import write_part


def test_reports_each_type_conflict_with_example_file(spark, tmp_path):
    write_part(
        tmp_path / "a.parquet", code=["x", None], time=[1, 2**53 + 1], on=[True, False]
    )
    write_part(
        tmp_path / "b.parquet", CODE=[7], time=[0.5], **{"a.b": pa.nulls(1, pa.int32())}
    )
    write_part(
        tmp_path / "deep" / "c.parquet", time=[2**63 - 1], on=["yes"], **{"a.b": [[1]]}
    )
    report_df = detect_schema_drift(spark, str(tmp_path))
    report_df = report_df.withColumns(
        {
            "column_name": lower("column_name"),
            "first_file": substring("first_file", -9, 1),
        }
    )
    assert collect_sorted(report_df) == [
        ("a.b", None, "array<bigint>", "absent", 2, 0, 0, None),
        ("a.b", "array<bigint>", "array<bigint>", "kept", 1, 1, 0, "c"),
        ("a.b", "int", "array<bigint>", "converted", 1, 0, 0, None),
        ("code", None, None, "absent", 1, 0, 0, None),
        ("code", "bigint", None, "conflict", 1, 1, 0, "b"),
        ("code", "string", None, "conflict", 2, 1, 0, "a"),
        ("on", None, None, "absent", 1, 0, 0, None),
        ("on", "boolean", None, "conflict", 2, 2, 0, "a"),
        ("on", "string", None, "conflict", 1, 1, 0, "c"),
        ("time", "bigint", "double", "converted", 3, 3, 2, "a"),
        ("time", "double", "double", "kept", 1, 1, 0, "b"),
    ]


def test_detects_integer_precision_loss_in_arrays_structs_and_maps(spark, tmp_path):
    for name, values in [("a", [2**53, 2**53 + 1, None]), ("b", [0.5])]:
        map_type = pa.map_(pa.string(), pa.array(values).type)
        write_part(
            tmp_path / f"{name}.parquet",
            fixes=[[{"time": value}] for value in values],
            by_name=pa.array([[("time", value)] for value in values], map_type),
        )
    converted_df = detect_schema_drift(spark, str(tmp_path)).where("fate = 'converted'")
    assert collect_sorted(converted_df, "column_name", "rounded_rows") == [
        ("by_name", 1),
        ("fixes", 1),
    ]


def test_inspect_command_with_missing_or_empty_part_files(spark, tmp_path, capsys):
    assert main(["inspect", str(tmp_path)]) == 1
    write_part(tmp_path / "a.parquet", time=pa.array([], pa.int64()))
    assert main(["inspect", str(tmp_path)]) == 0
    assert capsys.readouterr().out == "time bigint bigint kept 0 0 0\n"


def test_spark_fallback_does_not_fetch_large_part_files_in_full(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "layout_at", lambda uri: lit(None).cast("string"))
    monkeypatch.setattr(parts, "_MAX_FETCHED_BYTES", 2000)
    write_part(tmp_path / "small.parquet", n=[0.5])
    for name in "ab":
        write_part(tmp_path / f"{name}.parquet", n=range(5000), extra=[name] * 5000)
    with session_setting(spark, "spark.sql.sources.binaryFile.maxLength", "2000"):
        totals_df = read_dataset(spark, str(tmp_path)).groupBy("extra").sum("n")
        assert collect_sorted(totals_df) == [
            (None, 0.5),
            ("a", 12_497_500),
            ("b", 12_497_500),
        ]
        (tmp_path / "torn.parquet").write_text("not Parquet" * 1000)
        with pytest.raises(CorruptPartFilesError, match="torn.parquet"):
            read_dataset(spark, str(tmp_path))
