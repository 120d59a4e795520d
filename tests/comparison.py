"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "raw_states",
    "api_responses",
    "legacy_states",
    "flight_legs",
    "airports",
    "carriers",
    "threshold_sets",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table} AS FROM '{files}'")
    return connection


def _null_safe_sort_key(value):
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    if isinstance(value, list | tuple):
        return (1, [_null_safe_sort_key(element) for element in value])
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point rounding error."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        # Sort by float columns last, so that rounding errors don't change the row order.
        rows = [tuple(row) for row in rows]
        is_float = [
            any(isinstance(value, float) for value in column) for column in zip(*rows)
        ]
        sort_columns = sorted(range(len(is_float)), key=is_float.__getitem__)
        return sorted(
            rows,
            key=lambda row: [
                _null_safe_sort_key(row[column]) for column in sort_columns
            ],
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _rows(table: pa.Table) -> Iterable[tuple]:
    def to_values(column: pa.ChunkedArray) -> list:
        is_timestamp = pa.types.is_timestamp(column.type)
        return (column.cast(pa.int64()) if is_timestamp else column).to_pylist()

    return zip(*map(to_values, table.columns))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `result` has the same columns, types and rows as running `sql` in DuckDB."""
    actual = result.toArrow()
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(_rows(actual), _rows(expected))
