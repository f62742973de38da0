"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wattledger.plans.definitions import build_sql_query

TOLERANCE = 1e-9

_SPARK_TYPES = {
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "SMALLINT": "smallint",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the raw tables and return its schema (as Spark dtypes) and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.execute(sql)
        dtypes = [
            (column[0], _SPARK_TYPES[str(column[1])]) for column in result.description
        ]
        return dtypes, result.fetchall()


def get_expected_rows(query_name: str, data_dir: str) -> list[tuple]:
    return run_sql(build_sql_query(query_name), data_dir)[1]


def assert_matches_definition(
    df: DataFrame,
    query_name: str,
    data_dir: str,
    substitutions: dict[str, str] | None = None,
) -> int:
    """Assert that the schema and rows match the SQL definition, and return the row count."""
    expected_dtypes, expected_rows = run_sql(
        build_sql_query(query_name, substitutions), data_dir
    )
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)
    return len(expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[Sequence]:
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 7))
    return (1, value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        is_close = math.isclose(left, right, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
        return is_close or (math.isnan(left) and math.isnan(right))
    return left == right
