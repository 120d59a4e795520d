"""Tests for resolving schema conflicts between part files with column and type overrides."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from contrail.cli import main
from contrail.operators.declarations import Declarations
from contrail.sources.lake import Lake
from tests.rows import make_df, collect_sorted
from tests.test_parts import write_part


def convert_value(spark, value, source_type, target_type):
    (df,) = Declarations(types={"V": target_type}).apply(
        [make_df(spark, [(value,)], f"v {source_type}")]
    )
    assert df.dtypes == [("v", target_type)]
    return df.first().v


@pytest.mark.parametrize(
    ("value", "stored", "wanted", "expected"),
    [
        (" 0100", "string", "int", 100),
        ("1.50", "string", "decimal(3,1)", Decimal("1.5")),
        ("1e300", "string", "double", 1e300),
        ("-Infinity", "string", "double", float("-inf")),
        ("TRUE", "string", "boolean", True),
        (1741845600.0, "double", "bigint", 1741845600),
        (2**63 - 1, "bigint", "string", str(2**63 - 1)),
        (0, "int", "boolean", False),
        (None, "string", "int", None),
        (None, "int", "array<int>", None),
    ],
)
def test_type_override_applies_lossless_cast(spark, value, stored, wanted, expected):
    assert convert_value(spark, value, stored, wanted) == expected


@pytest.mark.parametrize(
    ("value", "stored", "wanted"),
    [
        ("n/a", "string", "double"),
        ("", "string", "int"),
        ("1.25", "string", "decimal(3,1)"),
        (str(2**53 + 1), "string", "double"),
        (0.5, "double", "bigint"),
        (float("nan"), "double", "bigint"),
        (2**31, "bigint", "int"),
        (2, "int", "boolean"),
        (7, "int", "array<int>"),
    ],
)
def test_type_override_raises_on_lossy_cast(spark, value, stored, wanted):
    with pytest.raises(PySparkException, match="v is declared as"):
        convert_value(spark, value, stored, wanted)


def test_overrides_reject_unknown_column_and_rename_collision(spark):
    part_dfs = [make_df(spark, [(1, 2)], "speed int, velocity int")]
    with pytest.raises(ValueError, match="no part has a column sped"):
        Declarations(types={"sped": "double"}).apply(part_dfs)
    with pytest.raises(ValueError, match="has both speed and velocity"):
        Declarations(renames={"speed": "Velocity"}).apply(part_dfs)


def test_dataset_is_published_once_overrides_resolve_schema_conflict(
    spark, zones, tmp_path
):
    dataset_dir = tmp_path / "reports"
    write_part(
        dataset_dir / "day=1" / "a.parquet", Speed=["250.5", None], squawk=[7700, 1200]
    )
    write_part(dataset_dir / "day=2" / "b.parquet", velocity=[3], squawk=["0100"])
    command = ["load-processed", "--root", str(tmp_path), "--dataset", str(dataset_dir)]
    assert main(command) == 1
    command += (
        "--rename speed=velocity --type velocity=double --type squawk=string".split()
    )
    assert main(command) == 0

    write_part(dataset_dir / "day=3" / "c.parquet", speed=["n/a"])
    with pytest.raises(PySparkException, match="can't hold n/a"):
        main(command)
    published_df = Lake(spark, zones.lake).read_dataset("reports")
    expected = [("1", "1200", None), ("1", "7700", 250.5), ("2", "0100", 3.0)]
    assert collect_sorted(published_df, "day", "squawk", "velocity") == expected
