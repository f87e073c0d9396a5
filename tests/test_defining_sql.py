"""Check queries against their SQL definitions on the supplied, edge-case and empty datasets."""

import pytest

from reelmood.catalog import all_queries
from reelmood.definitions import get_query_sql
from tests.compare import assert_tables_equal, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(on_all_tables, name):
    query = QUERIES_WITH_SQL[name]
    for data_dir, result in on_all_tables(query).items():
        assert_tables_equal(result, run_sql(get_query_sql(query), data_dir))
