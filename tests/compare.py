"""Helpers for order-insensitive comparison of job output with SQL results or expected rows."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with every Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def _value_sort_key(value) -> tuple:
    if isinstance(value, float):
        return True, math.inf if math.isnan(value) else round(value, 6)
    return value is not None, repr(value) if isinstance(value, (list, tuple)) else value


def _row_sort_key(row: tuple) -> tuple:
    return tuple(map(_value_sort_key, row))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        map(
            _normalize_value, (table.select(columns) if columns else table).to_pylist()
        ),
        key=_row_sort_key,
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
