"""Cross-check every query that can be expressed in SQL against DuckDB.

The tables deliberately contain edge cases, and broadcast joins are disabled so that the queries use the same
execution paths as on a cluster.
"""

import pytest

from tellerhouse.cli import available_queries
from tellerhouse.crosscheck import build_crosscheck_sql, find_sql_files
from tellerhouse.plans.queries import versioned_loan_overwrite
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = {
    name: query
    for name, query in available_queries().items()
    if name in find_sql_files()
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_duckdb(spark, hard_dir, no_broadcast, written_plans, name):
    result_df = QUERIES[name](spark, hard_dir)
    assert_matches_sql(result_df, build_crosscheck_sql(name), hard_dir)
    plans = "".join([*written_plans, get_physical_plan(result_df)])
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plans
    ]


def test_loan_versions_match_duckdb(spark, hard_dir):
    versions_df = versioned_loan_overwrite(spark, hard_dir).drop("committed_at")
    assert_matches_sql(
        versions_df, build_crosscheck_sql("loan_extract_totals"), hard_dir
    )
