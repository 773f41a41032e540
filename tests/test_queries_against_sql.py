"""Compare each query that has a SQL equivalent against the result of running that SQL in DuckDB."""

import sys

import duckdb
import pytest

from scanloom.queries.registry import named_queries
from scanloom.sources.tables import SCHEMAS
from tests.support import assert_rows_equal, rows

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in named_queries().items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="session")
def database(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, database, name):
    query, sql = QUERIES_WITH_SQL[name]
    result = query(spark, data_dir)
    expected = database.sql(sql)
    assert result.columns == expected.columns
    assert_rows_equal(
        rows(result),
        [dict(zip(result.columns, row, strict=True)) for row in expected.fetchall()],
    )
