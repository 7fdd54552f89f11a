"""Helpers for comparing Spark results with equivalent DuckDB SQL queries."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from wattledger.schemas import INPUT_TABLES


def run_sql(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return pa.table(conn.sql(query))


def as_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows of an Arrow table as tuples."""
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_matches_sql(df: DataFrame, query: str, data_dir: Path | str) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _column_signatures(actual) == _column_signatures(
        expected
    ), f"{_column_signatures(actual)} != {_column_signatures(expected)}"
    actual_rows, expected_rows = (
        sorted(as_tuples(table), key=_non_float_sort_key)
        for table in (actual, expected)
    )
    assert (
        expected_rows
    ), "The statement gives no rows, so the comparison would prove nothing"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)}"


def pushed_filters(df: DataFrame) -> str:
    """Return the filters pushed down to the plan's file scans, one line per scan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return "\n".join(
        line for line in plan.getvalue().splitlines() if "PushedFilters" in line
    )


def _column_signatures(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _non_float_sort_key(row: tuple) -> list[str]:
    return [str(value) for value in row if not isinstance(value, float)]


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
