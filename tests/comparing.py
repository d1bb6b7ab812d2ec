"""Assertion helpers for comparing Spark results with hand-written rows or DuckDB results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(folder: str):
    """Return a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(
    dtypes: list[tuple[str, str]], rows: Iterable, connection, sql: str
) -> None:
    """Assert that the column names, column types and rows match the SQL query's result."""
    expected = connection.execute(sql)
    types = [
        (name, SPARK_TYPES.get(str(dtype), dtype))
        for name, dtype, *_ in expected.description
    ]
    assert dtypes == types
    assert_rows_equal(rows, expected.fetchall())


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates. Compare doubles to nine digits."""
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    normalized = [tuple(map(_normalize_value, row)) for row in rows]
    return sorted(normalized, key=_sort_key)


def _normalize_value(value):
    return f"instant {value.timestamp():.6f}" if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    exact_key = [
        repr(value) if not isinstance(value, float) else "double" for value in row
    ]
    return exact_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
