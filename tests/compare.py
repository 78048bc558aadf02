"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from meterhouse.expected import build_expected_sql
from meterhouse.services import Service

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the input tables in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql)


def query_trips(data_dir: str, sql: str) -> list[tuple]:
    """Run a query with both fact tables available as the `trips` CTE and return its rows."""
    return run_sql(
        data_dir, f"WITH trips AS ({build_expected_sql('trips')}) {sql}"
    ).fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows in sorted order, optionally selecting only the given columns."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, tolerating floating-point error caused by summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"{found} should be {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that a result has the same columns, types and rows as the named reference query."""
    expected = run_sql(data_dir, build_expected_sql(query_name))
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_fact_matches_sql(
    fact_df: DataFrame, data_dir: str, query_name: str, service: Service
) -> None:
    """Assert that a fact table has its declared schema, unique 32-character IDs and the query's rows for the service."""
    assert (
        dict(fact_df.dtypes) == service.fact_columns
        and fact_df.columns[0] == service.id_column
    )
    rows = fact_df.collect()
    assert len({row[0] for row in rows if len(row[0]) == 32}) == len(rows)
    columns = ", ".join(
        f"{column}::{dtype}" if "decimal" in dtype else column
        for column, dtype in fact_df.dtypes[1:]
    )
    expected = run_sql(
        data_dir,
        f"SELECT {columns} FROM ({build_expected_sql(query_name)}) WHERE service = '{service.name}'",
    )
    assert_same_rows((row[1:] for row in rows), expected.fetchall())


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: [_sort_key(value) for value in row])


def _sort_key(value: object) -> tuple:
    if isinstance(value, float) and math.isnan(value):
        return (2,)
    return (0,) if value is None else (1, value)
