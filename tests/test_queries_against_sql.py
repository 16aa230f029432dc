"""Tests that each named query matches its reference SQL, where one is defined."""

import pytest

from linemill.named_queries import named_queries
from tests.support import assert_matches_sql

QUERIES = {name: query for name, query in named_queries().items() if query.sql}


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(spark, data_root, name):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(
        QUERIES[name].run(spark, str(data_dir)), data_dir, QUERIES[name].sql
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases_and_hot_keys(spark, odd_dir, as_if_large, name):
    assert_matches_sql(
        QUERIES[name].run(spark, str(odd_dir)), odd_dir, QUERIES[name].sql
    )


@pytest.mark.parametrize("name", named_queries())
def test_handles_empty_tables(spark, empty_dir, name):
    query = named_queries()[name]
    result_df = query.run(spark, str(empty_dir))
    if query.sql:
        assert_matches_sql(result_df, empty_dir, query.sql)
    else:
        assert result_df.collect() == []
