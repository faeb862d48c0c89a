"""Helpers for comparing results from Spark and the SQL definitions as multisets of rows."""

from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from pactline.definitions import sql_definition
from pactline.sources.crm import table_path
from pactline.sources.schemas import ALL_TABLES


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect()``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection loaded with a copy of each source table."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.read_parquet(table_path(source_dir, table)).to_table(table.name)
    return connection


def assert_matches_definition(df: DataFrame, name: str, source_dir: str) -> Counter:
    """Assert that columns and rows match the SQL definition, and return the rows as a multiset."""
    expected = connect_duckdb(source_dir).sql(sql_definition(name))
    actual = to_multiset(df)
    assert df.columns == expected.columns
    assert actual == to_multiset(expected.fetchall())
    return actual


def assert_rows(df: DataFrame, expected: str) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order.

    ``expected`` holds one pipe-delimited row per line, with ``-`` for null.
    """

    def format_value(value: object) -> str:
        return (
            "-"
            if value is None
            else f"{value:.3g}" if isinstance(value, float) else str(value)
        )

    actual = [" | ".join(map(format_value, row)).strip() for row in df.collect()]
    assert sorted(actual) == sorted(
        line.strip() for line in expected.strip().splitlines()
    )
