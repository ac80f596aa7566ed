"""Helpers for comparing Spark results against reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.definitions import with_shared_ctes


def run_sql(source: str, sql: str) -> pa.Table:
    """Run ``sql`` against the Parquet tables in the ``source`` folder."""
    with duckdb.connect() as conn:
        for path in Path(source).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def run_sql_to_pandas(source: str, sql: str) -> pd.DataFrame:
    """Run ``sql``, which may reference the shared CTEs, and return a pandas DataFrame."""
    return run_sql(source, with_shared_ctes(sql)).to_pandas()


def _to_python_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us"))
    return column.to_pylist()


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*map(_to_python_values, table.columns)), key=_sort_key)


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the plan that was executed."""
    return result._jdf.queryExecution().executedPlan().toString()


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(result: DataFrame, expected: list[tuple]) -> None:
    """Assert that ``result`` contains exactly the ``expected`` rows, in any order."""
    actual = collect_sorted_rows(result)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, source: str, sql: str) -> None:
    """Assert that columns and rows match ``sql``, ignoring the random task id if it has none."""
    expected = run_sql(source, sql)
    if "task_id" not in expected.column_names:
        result = result.drop("task_id")
    assert result.columns == expected.column_names
    assert_rows(result, collect_sorted_rows(expected))
