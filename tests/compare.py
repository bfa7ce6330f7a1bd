"""Compare Spark results with expected rows or with SQL run by DuckDB."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickloom.feeds import FEEDS

TABLES = [
    "raw_frames",
    "landing_lines",
    "trade_batches",
    *(f"stage_{feed.name}" for feed in FEEDS),
]
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection.sql(statement)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that rounding differences cannot reorder rows with distinct keys."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        (value is None, value if isinstance(value, float) else 0) for value in row
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected


def assert_rows(result: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    double_mask = [dtype == "double" for _, dtype in result.dtypes]

    def normalize(rows: Iterable[tuple]) -> list[tuple]:
        typed_rows = (
            tuple(
                float(v) if is_double and v is not None else v
                for v, is_double in zip(row, double_mask, strict=True)
            )
            for row in rows
        )
        return sorted(typed_rows, key=_sort_key)

    actual_rows = normalize(result.collect())
    expected_rows = normalize(
        expected.select(result.columns).collect()
        if isinstance(expected, DataFrame)
        else expected
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(result.columns, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert (
            not mismatches
        ), f"(found, expected) {mismatches} in {actual_row}; {len(actual_rows)} and {len(expected_rows)} rows"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that the column names, types and rows match the output of the SQL statement."""
    expected = run_sql(data_dir, statement)
    types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(
        zip(expected.columns, types)
    ), f"{result.dtypes} != {expected.columns} {types}"
    assert_rows(result, expected.fetchall())
