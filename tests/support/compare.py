"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.tables import INPUT_TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = f"{data_dir}/{table}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_column(df: DataFrame, column: str) -> list:
    return sorted((row[column] for row in df.select(column).collect()), key=_sort_key)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates. Floats use a tolerance, and NaN equals NaN."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"of {len(actual)} and {len(expected)} rows:\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, column types and rows."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} are not {expected.column_names}"
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type == expected_field.type
        ), f"{actual_field.name} is {actual_field.type}, not {expected_field.type}"
    sort_keys = [
        (column.name, "ascending")
        for column in actual.schema
        if not pa.types.is_nested(column.type)
    ]
    if actual.sort_by(sort_keys).columns != expected.sort_by(sort_keys).columns:
        assert_same_rows(actual.to_pylist(), expected.to_pylist())


def _sort_key(value):
    if isinstance(value, dict):
        return (3, [_sort_key(value[name]) for name in sorted(value)])
    if isinstance(value, list):
        return (3, [_sort_key(item) for item in value])
    if isinstance(value, float):
        # Scaling moves values such as 3.125 off rounding midpoints, where floating-point error could flip the order.
        return (2,) if math.isnan(value) else (1, round(value * 0.987654321, 4))
    return (0,) if value is None else (1, value)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[name], expected[name]) for name in actual
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
