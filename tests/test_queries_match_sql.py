"""Tests that each query with reference SQL returns the same rows and uses a distributed plan."""

from importlib import import_module

import pytest

from reelrank.plans.registry import all_queries
from tests.support.plans import assert_distributed
from tests.support.tables import assert_rows_equal, on, run_sql

QUERY_SQL_CASES = [
    pytest.param(query, statement, id=name)
    for name, query in all_queries().items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
]
QUERIES_REQUIRING_RAW_FILE = {"ingest_rating_blocks", "start_up_options"}


def assert_query_matches_sql(spark, folder, query, statement):
    columns, expected = run_sql(folder, statement)
    result_df = query(spark, folder)
    assert result_df.columns == columns
    assert_distributed(result_df)
    assert_rows_equal(result_df, expected)


@on("medium", "awkward")
@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_sql(spark, folder, executed_plans, query, statement):
    assert_query_matches_sql(spark, folder, query, statement)


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_on_empty_tables(spark, empty, query, statement):
    if query.__name__ in QUERIES_REQUIRING_RAW_FILE:
        with pytest.raises(FileNotFoundError, match="no rating file"):
            query(spark, empty)
    else:
        assert_query_matches_sql(spark, empty, query, statement)
