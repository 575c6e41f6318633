"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from breedlens.schemas import INPUT_SCHEMAS
from breedlens.sources.workspace import Run


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 7))
    if isinstance(value, (list, tuple)):
        return (2, [_sort_key(item) for item in value])
    return (2, value.timestamp() if isinstance(value, datetime) else value)


def _sort_rows(rows) -> list[tuple]:
    """Sort rows by rounded values, using full float precision only to break ties."""
    return sorted(rows, key=lambda row: (_sort_key(row), repr(tuple(row))))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    return actual == expected


def assert_rows_equal(
    result: DataFrame | pa.Table, expected, tolerance: float = 1e-12
) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} should be {expected_row}"
    assert len(actual) == len(expected)


def _normalize_type(column: pa.DataType):
    if pa.types.is_list(column):
        return [_normalize_type(column.value_type)]
    return "timestamp" if pa.types.is_timestamp(column) else column


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [*map(_normalize_type, actual.schema.types)] == [
        *map(_normalize_type, expected.schema.types)
    ]
    assert_rows_equal(actual, collect_sorted_rows(expected))


def get_logged_metrics(
    run: Run, stage: str, model: str | None = None
) -> dict[str, float]:
    """Return the metrics a run logged for a stage and model, excluding per-epoch metrics."""
    entries = run.log().filter("epoch IS NULL").orderBy("logged_at").collect()
    stage_entries = (row for row in entries if (row.stage, row.model) == (stage, model))
    return {row.metric: row.metric_value for row in stage_entries}


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().partition("== Initial Plan ==")[0]
