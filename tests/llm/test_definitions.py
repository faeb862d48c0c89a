"""Test the corpus queries that are expressible in SQL against their SQL definitions."""

import duckdb
import pytest

from pactline.definitions import sql_definition
from pactline.llm import queries
from tests.support.compare import to_multiset


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.repeated_passages])
def test_query_matches_sql_definition(spark, sample, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{sample}/{table}.parquet").to_table(table)
    actual = query(spark, sample)
    expected = connection.sql(sql_definition(query.__name__))
    assert actual.columns == expected.columns
    assert to_multiset(actual) == to_multiset(expected.fetchall())
