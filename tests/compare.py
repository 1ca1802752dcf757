"""Helpers to compare results regardless of row order, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to deterministically sorted tuples, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(
        (tuple(map(_normalize_value, row)) for row in result), key=_row_sort_key
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results contain the same rows, including duplicates, in any order."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a result has the same columns and rows as the output of a DuckDB query."""
    expected = run_sql(query, data_dir)
    assert (
        result.columns == expected.column_names
    ), f"{result.columns} != {expected.column_names}"
    assert_same_rows(result, expected)


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = repr([0.0 if isinstance(value, float) else value for value in row])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(actual_row: tuple, expected_row: tuple, tolerance: float) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual_row, expected_row, strict=True)
    )
