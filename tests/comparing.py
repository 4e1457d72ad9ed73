"""Assertion helpers for Spark results, with DuckDB as the reference engine."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

import duckdb
from pyspark.sql import DataFrame

from farelane.plans.statements import load_query_sql, with_shared_ctes
from farelane.sources.tables import SCHEMAS


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def run_duckdb_query(data_dir: str, sql: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows. The query may reference the shared CTEs."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, converting timestamps to naive UTC datetimes."""

    def to_naive_utc(value: object) -> object:
        return (
            value.astimezone(timezone.utc).replace(tzinfo=None)
            if isinstance(value, datetime)
            else value
        )

    return [
        tuple(map(to_naive_utc, row))
        for row in zip(*(column.to_pylist() for column in df.toArrow()))
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs have the same rows in any order, comparing floats to about nine significant digits."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _values_match(
            got, wanted
        ), f"{got} != {wanted} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result_df: DataFrame, query_name: str, data_dir: str, may_be_empty: bool = False
) -> None:
    """Assert that a DataFrame has the same columns and rows as the named SQL query run in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_query_sql(query_name))
        assert result_df.columns == expected.columns
        expected_rows = expected.fetchall()
    assert expected_rows or may_be_empty, "the tables give this query nothing to find"
    assert_same_rows(result_df, expected_rows)


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        math.inf if math.isnan(value) else round(value, 6)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10) or (
            math.isnan(got) and math.isnan(wanted)
        )
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
