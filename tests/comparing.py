"""Helpers for comparing Spark results with DuckDB reference results on the same tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from pollhouse.catalog import get_reference_sql
from pollhouse.schemas import INPUT_SCHEMAS

SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB and return its columns, with Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        column_info = connection.execute(f"DESCRIBE {statement}").fetchall()
        columns = [
            (name, SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in column_info
        ]
        return columns, connection.execute(statement).fetchall()


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so rounding errors cannot reorder rows."""
    exact = (
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    )
    inexact = (
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    )
    return *exact, *inexact


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{len(actual)} rows against {len(expected)}; got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


def assert_matches_sql(query: Callable, spark: SparkSession, data_dir: str) -> None:
    """Assert that a named query returns the same columns, types and rows as its reference SQL."""
    expected_dtypes, expected_rows = run_sql(get_reference_sql(query), data_dir)
    result = query(spark, data_dir)
    assert (
        result.dtypes == expected_dtypes
    ), f"{result.dtypes} against {expected_dtypes}"
    assert_rows_equal(result, expected_rows)
