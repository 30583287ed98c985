"""Branch performance metrics computed from the silver transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.money import ratio, sum_or_zero
from tellerhouse.functions.text import UNKNOWN

# Rollup columns from coarsest to finest. GRAINS[n] labels a total grouped by the first n columns.
HIERARCHY = ("region", "state", "branch_code")
GRAINS = ("BANK", "REGION", "STATE", "BRANCH")


def deduplicate_branches(branches: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per branch code, resolving conflicts with each attribute's minimum non-null value."""
    valid_branches = branches.dropna(subset="branch_code")
    return valid_branches.groupBy("branch_code").agg(
        *[F.min(name).alias(name) for name in attributes]
    )


def build_scorecard(
    silver: DataFrame, accounts: DataFrame, branches: DataFrame
) -> DataFrame:
    """Summarize accounts, customers, deposits, successful transactions and fraud for each branch in ``branches``."""
    account_metrics = accounts.groupBy("branch_code").agg(
        F.count_distinct("account_id").alias("account_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        sum_or_zero("balance", where=rules.holds_deposits()).alias("deposits"),
    )
    txn_metrics = (
        silver.filter(rules.is_successful())
        .groupBy("branch_code")
        .agg(
            F.count("*").alias("txn_count"),
            sum_or_zero("amount").alias("txn_amount"),
            F.count_if("is_fraud").alias("fraud_count"),
        )
    )
    branch_dim = deduplicate_branches(branches, "branch_name", "region")
    return (
        branch_dim.join(account_metrics, "branch_code", "left")
        .join(txn_metrics, "branch_code", "left")
        .fillna(0)
    )


def build_spend_rollup(silver: DataFrame, branches: DataFrame) -> DataFrame:
    """Roll up successful transaction volume and distinct customers to branch, state, region and bank level.

    Transactions are pre-aggregated by branch and customer because the rollup replicates each row once per grain.
    """
    per_customer = (
        silver.filter(rules.is_successful())
        .groupBy("branch_code", "customer_id")
        .agg(F.count("*").alias("txns"), F.sum("amount").alias("amount"))
    )
    enriched = per_customer.join(
        deduplicate_branches(branches, "region", "state"), "branch_code", "left"
    )
    depth = len(HIERARCHY) - F.bit_count(F.grouping_id())
    totals = (
        enriched.fillna(UNKNOWN, subset=list(HIERARCHY))
        .rollup(*HIERARCHY)
        .agg(
            F.get(F.lit(list(GRAINS)), depth).alias("grain"),
            F.sum("txns").alias("txn_count"),
            sum_or_zero("amount").alias("txn_amount"),
            F.count_distinct("customer_id").alias("customer_count"),
        )
    )
    return totals.select(
        "grain", *HIERARCHY, "txn_count", "txn_amount", "customer_count"
    )


def get_top_customers(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each branch's ``top_n`` customers by spend, with their share of the branch's total payments.

    Each task keeps only its local top N per branch, so ranking never shuffles all of a large branch into one task.
    """
    payments = silver.filter(rules.is_payment()).dropna(subset="branch_code")
    per_customer = payments.groupBy("branch_code", "customer_id").agg(
        F.sum("amount").alias("debit_amount")
    )
    branch_totals = per_customer.groupBy("branch_code").agg(
        F.sum("debit_amount").alias("branch_amount")
    )
    rank_window = Window.partitionBy("branch_code").orderBy(
        F.desc("debit_amount"), "customer_id"
    )
    top_customers = per_customer.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    return top_customers.join(branch_totals, "branch_code").select(
        "branch_code",
        "place",
        "customer_id",
        "debit_amount",
        ratio("debit_amount", "branch_amount").alias("branch_share"),
    )
