"""Run SQL definitions with DuckDB and compare the results with Spark's."""

import datetime
import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tocsin.sql_definitions import load_sql_definition


def run_sql_on_parquet(query: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return pa.table(connection.sql(query))


def query_facts(data_dir: str, query: str) -> list[tuple]:
    """Query ``facts``, the denormalized fact table, and return the sorted rows."""
    return sorted_rows(
        run_sql_on_parquet(
            f"WITH facts AS ({load_sql_definition('wide_facts')}) {query}", data_dir
        )
    )


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value


def _sort_key(value: Any) -> tuple:
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 7))
    return (0,) if value is None else (1, value)


def _approx_equal(actual: Any, expected: Any) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            map(_approx_equal, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-8)
    return actual == expected


def sorted_rows(table: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Return the rows as nested tuples in a deterministic order, nulls first."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    rows = table.to_pylist() if isinstance(table, pa.Table) else map(list, table)
    return sorted(map(_normalize_value, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring row order."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(expected, pa.Table):
        assert (
            actual.column_names == expected.column_names
        ), f"columns {actual.column_names}, expected {expected.column_names}"
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert _approx_equal(row, expected_row), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
