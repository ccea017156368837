"""Test that every query with a SQL definition exactly matches DuckDB's result for that SQL."""

import pytest

from cabledger.catalog import discover_queries
from cabledger.sql import get_sql_definition
from tests.compare import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_definition(query)
}


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(get_sql_definition(QUERIES_WITH_SQL[name]), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES_WITH_SQL[name](spark, data_dir), expected)
