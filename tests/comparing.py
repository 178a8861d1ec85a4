"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 2e-9


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and allowing a floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(
            data if isinstance(data, list) else collect_rows(data), key=_row_sort_key
        )
        for data in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert same_value(
            left, right
        ), f"{str(left)[:400]} != {str(right)[:400]} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(expected_rows)


def same_value(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(same_value, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        return (
            math.isnan(left)
            and math.isnan(right)
            or math.isclose(left, right, rel_tol=1e-12, abs_tol=TOLERANCE)
        )
    return left == right


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB with a view for each Parquet table in ``data_dir`` and each of ``extra_tables``."""
    with duckdb.connect() as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def _row_sort_key(row: tuple) -> list[str]:
    exact_values = [
        str(value)
        for value in row
        if value is None or isinstance(value, (int, str, date))
    ]
    return exact_values + [f"{value:.6f}" for value in row if isinstance(value, float)]
