"""Helpers for comparing results against DuckDB queries and expected rows."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query with the folder's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(query))


def sql_rows(folder: str, query: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as tuples."""
    return to_tuples(run_sql(folder, query))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Convert rows to tuples, including nested structs and arrays."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [_to_nested_tuple(row) for row in table.to_pylist()]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order but not duplicates. Doubles use a relative tolerance; NaN equals NaN."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(map(_to_nested_tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Nested and timestamp columns skip the type check."""
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        if not (
            pa.types.is_nested(actual_field.type)
            or pa.types.is_timestamp(actual_field.type)
        ):
            assert (
                actual_field.type == expected_field.type
            ), f"{actual_field.name} is {actual_field.type}, expected {expected_field.type}"
    assert_rows_equal(actual, to_tuples(expected))


def _to_nested_tuple(value):
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        tuple(map(_to_nested_tuple, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares doubles last, so differences within the tolerance do not reorder rows."""
    doubles = [
        (math.isnan(v), 0.0 if math.isnan(v) else v)
        for v in row
        if isinstance(v, float)
    ]
    return [_exact_repr(value) for value in row], doubles


def _exact_repr(value) -> str:
    if isinstance(value, (float, tuple)):
        return ""
    return repr(value.timestamp() if isinstance(value, datetime) else value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
