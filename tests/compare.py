"""Helpers for comparing tables, ignoring row order and allowing a floating-point tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in the directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def to_rows(table: DataFrame | pa.Table | list[dict]) -> list[dict]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return table.to_pylist() if isinstance(table, pa.Table) else table


def _is_close(actual, expected, absolute: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, absolute) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=absolute)
    return actual == expected


def assert_same_rows(actual, expected, absolute: float = 1e-9) -> None:
    actual, expected = to_rows(actual), to_rows(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])

    def is_float_column(name: str) -> bool:
        values = (
            value
            for row in actual
            for value in (row[name] if isinstance(row[name], list) else [row[name]])
        )
        return any(isinstance(value, float) for value in values)

    # Sort by non-float columns first so that rounding errors cannot misalign the rows.
    columns = sorted(actual[0], key=is_float_column)

    def sort_key(value):
        return (
            value is None,
            list(map(sort_key, value)) if isinstance(value, list) else value,
        )

    def sort_rows(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: [sort_key(row[name]) for name in columns])

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatched_columns = [
            name
            for name in columns
            if not _is_close(actual_row[name], expected_row[name], absolute)
        ]
        differences = {
            name: (actual_row[name], expected_row[name]) for name in mismatched_columns
        }
        assert (
            not differences
        ), f"in the row of {[actual_row[name] for name in columns[:3]]}"
