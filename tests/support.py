"""Helpers for comparing Spark results with SQL definitions and expected rows."""

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shoplens.definitions import load_sql_definitions
from shoplens.sources.schemas import SCHEMAS

SQL_DEFINITIONS = load_sql_definitions()

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


@cache
def database(folder: str):
    """Return an in-process DuckDB connection with a view for each raw table in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
        )
    return connection


def query_rows(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query, expanding each ``{name}`` placeholder to the named SQL definition."""
    subqueries = {
        name: f"({definition})" for name, definition in SQL_DEFINITIONS.items()
    }
    return database(folder).execute(sql.format_map(subqueries)).fetchall()


def query_pandas_df(folder: str, sql: str) -> pd.DataFrame:
    """Run a query with ``query_rows`` and return the result as a pandas DataFrame."""
    columns = [row[0] for row in query_rows(folder, f"DESCRIBE {sql}")]
    return pd.DataFrame(query_rows(folder, sql), columns=columns)


def count_parquet_rows(folder: Path) -> int:
    """Count the rows in all Parquet part files under ``folder``, including stale files."""
    return sum(
        pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    )


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return type(left) is type(right) and left == right


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_definition(result: DataFrame, name: str, folder: str) -> None:
    """Assert that the schema and rows match the named SQL definition run on the same tables."""
    expected_schema = query_rows(folder, f"DESCRIBE FROM {{{name}}}")
    assert result.dtypes == [
        (row[0], _SPARK_TYPES.get(row[1], row[1])) for row in expected_schema
    ]
    assert_rows_equal(result, query_rows(folder, f"FROM {{{name}}}"))
