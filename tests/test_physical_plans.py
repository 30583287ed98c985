"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tellerhouse.analytics import queries as analytics
from tellerhouse.operators.skew import Salting
from tellerhouse.plans import gold, reports, silver
from tellerhouse.plans import queries as plans
from tellerhouse.session import session_settings
from tellerhouse.sources.ledger import read_current_ledger
from tellerhouse.sources.tables import read_table
from tests.comparison import get_physical_plan


@pytest.fixture
def data_dir(spark, data_root):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield f"{data_root}/sf0.001"


def get_operators_from_scan(node, table_name):
    """Return the plan operators on the path from the scan of `table_name` up to `node`."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    child_path = next(
        filter(
            None, (get_operators_from_scan(child, table_name) for child in children)
        ),
        [],
    )
    return (
        [*child_path, node]
        if child_path or (not children and table_name in node.toString())
        else []
    )


def get_operators_above_raw_scan(df):
    return get_operators_from_scan(
        df._jdf.queryExecution().executedPlan().executedPlan(), "raw_txns"
    )


def column_names(expressions):
    return re.findall(r"(\w+)#", expressions.toString())


def test_duplicates_are_dropped_before_shuffle(spark, data_dir):
    plan = get_physical_plan(
        silver.first_copies(read_table(spark, data_dir, "raw_txns"))
    )
    assert re.search(
        r"Exchange hashpartitioning\(txn_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_feed_is_shuffled_once_by_txn_id_and_once_by_salted_account(
    spark, data_dir, no_broadcast
):
    silver_df = silver.silver_view(spark, data_dir)
    assert "Broadcast" not in get_physical_plan(silver_df)
    exchanges = [
        node
        for node in get_operators_above_raw_scan(silver_df)
        if node.nodeName() == "Exchange"
    ]
    assert [column_names(node.outputPartitioning()) for node in exchanges] == [
        ["txn_id"],
        ["account_id", "_salt"],
    ]


def test_mart_filters_rows_and_prunes_columns_before_label_and_account_joins(
    spark, data_dir, no_broadcast
):
    operators = get_operators_above_raw_scan(
        silver.silver_view(
            spark, data_dir, *gold.FRAUD_MART_INPUTS, successful_only=True
        )
    )
    plan_lines = [node.simpleString(100) for node in operators]
    label_join_index = next(
        i for i, line in enumerate(plan_lines) if "LeftOuter" in line
    )
    assert any("SUCCESS" in line for line in plan_lines[:label_join_index])
    assert (
        column_names(operators[label_join_index - 1].output())
        == "txn_id account_id txn_ts amount channel status".split()
    )
    assert not any(line.startswith("Generate") for line in plan_lines)


def test_hot_key_detection_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = (
        spark.range(5000)
        .selectExpr("least(id, 3000) AS key")
        .mapInArrow(count_rows, "key long")
    )
    salting = Salting.for_rows(df, "key")
    assert salting.scatter(df).columns == salting.replicate(df).columns
    assert (len(salting.salts), rows_read.value) == (1, 5000)


def test_small_master_data_is_broadcast(spark, data_dir):
    plan = get_physical_plan(silver.silver_view(spark, data_dir))
    assert "SortMergeJoin" not in plan and "_salt" not in plan


def test_loan_portfolio_uses_one_scan_and_no_joins(spark, data_dir):
    plan = get_physical_plan(
        gold.loan_portfolio(
            silver.with_asset_class(read_table(spark, data_dir, "loans"))
        )
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_reports_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(
        reports.top_cities(reports.city_spend(read_current_ledger(spark, data_dir)))
    )
    assert "TakeOrderedAndProject" in plan
    assert "IsNull(removed_snapshot_id)" in plan and "EqualTo(status,SUCCESS)" in plan
    assert (
        "ReadSchema: struct<amount:decimal(18,2),status:string,city:string,removed_snapshot_id:bigint>"
        in plan
    )


def test_time_travel_is_a_filtered_scan(spark, data_dir):
    plan = get_physical_plan(plans.time_travel_read(spark, data_dir))
    assert "Exchange" not in plan and "EqualTo(added_snapshot_id" in plan


def test_top_customers_per_branch_applies_group_limit_before_shuffle(spark, data_dir):
    plan = get_physical_plan(analytics.top_customers_per_branch(spark, data_dir))
    assert re.search(r"WindowGroupLimit \[branch_code.*Partial", plan)


def test_running_statement_plan_stays_small_with_many_shuffle_partitions(
    spark, data_dir
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        plan = get_physical_plan(analytics.account_running_statement(spark, data_dir))
    assert "hashpartitioning(_range" in plan and len(plan) < 100_000
