"""Test each registered query against its DuckDB reference SQL."""

import pytest

from logtally.plans.index import all_queries, get_reference_sql
from tests.comparing import assert_matches_sql

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    query = QUERIES[name]
    assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    query = QUERIES[name]
    result_df = query(spark, empty_dir)
    if get_reference_sql(query):
        assert_matches_sql(result_df, get_reference_sql(query), empty_dir)
    else:
        assert result_df.count() == 0
