"""Helpers for comparing Spark results with DuckDB queries over the same raw tables."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.jobs import Job, equivalent_sql

_SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz", "integer": "int"}


def run_sql(source: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the raw tables with DuckDB and return the (column name, Spark type) pairs and the rows."""
    with duckdb.connect() as conn:
        for path in Path(source).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = conn.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def fetch_sql_rows(source: str, sql: str) -> list[tuple]:
    return run_sql(source, sql)[1]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order. The float tolerance allows rounding error but not a one-cent difference."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, job: Job, source: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the equivalent SQL for ``job``."""
    columns, rows = run_sql(source, equivalent_sql(job))
    assert result_df.dtypes == columns, f"got {result_df.dtypes}, expected {columns}"
    assert_rows_equal(result_df, rows)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )
