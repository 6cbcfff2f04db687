"""Test the catalog queries against their equivalent SQL."""

import re

import pytest

from tests.support import assert_matches_sql, physical_plan
from viewledger.queries.catalog import get_all_queries, get_equivalent_sql

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_equivalent_sql(query)]


def assert_query_matches_sql(spark, name, export):
    result = QUERIES[name](spark, export)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result)
    )
    assert_matches_sql(result, export, get_equivalent_sql(QUERIES[name]))


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_realistic_export(spark, small_export, name):
    assert_query_matches_sql(spark, name, small_export)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_code_paths(spark, odd_export, name):
    assert_query_matches_sql(spark, name, odd_export)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(spark, empty_export, name):
    if name in WITH_SQL:
        assert_query_matches_sql(spark, name, empty_export)
    else:
        assert QUERIES[name](spark, empty_export).collect() == []
