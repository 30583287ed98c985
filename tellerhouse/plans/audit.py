"""Audit metrics for a load, and reconciliation of its row counts and amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.money import sum_or_zero
from tellerhouse.operators.figures import (
    compute_uniqueness_metric,
    compute_global_metrics,
    row_count,
    value_counts,
)
from tellerhouse.operators.joins import join_dimension, union_all
from tellerhouse.plans import gold
from tellerhouse.plans.silver import (
    SilverTransactions,
    TransactionFeeds,
    get_corrected_ids,
    first_copies,
    compute_silver_metrics,
)
from tellerhouse.sources.scratch import materialize

# Whether each stage adds to (+1) or subtracts from (-1) the row count and amount to be reconciled.
STAGE_SIGNS = {
    "RAW": 1,
    "DUPLICATE": -1,
    "SUPERSEDED": -1,
    "CORRECTION": 1,
    "MULTIPLIED": 1,
    "QUARANTINED": -1,
    "SILVER": -1,
}


class ReconciliationError(RuntimeError):
    """Raised when a load's stored outputs do not reconcile with its inputs."""


def compute_ingestion_metrics(raw_txns: DataFrame, txn_updates: DataFrame) -> DataFrame:
    """Count raw rows, removed duplicates and rows remaining after corrections. Reads only the transaction IDs."""
    txn_ids = raw_txns.select("txn_id", F.lit(True).alias("is_raw")).unionByName(
        txn_updates.select("txn_id", F.lit(False).alias("is_raw"))
    )
    counts_by_id = txn_ids.groupBy("txn_id").agg(
        F.count_if("is_raw").alias("copies"),
        F.count_if(~F.col("is_raw")).alias("corrections"),
    )
    has_raw_row = F.col("copies") > 0
    is_original_retained = has_raw_row & (
        (F.col("corrections") == 0) | F.col("txn_id").isNull()
    )
    return compute_global_metrics(
        counts_by_id,
        raw_rows=F.sum("copies"),
        duplicates_removed=F.sum("copies") - F.count_if(has_raw_row),
        rows_after_corrections=F.sum("corrections") + F.count_if(is_original_retained),
    ).fillna(0, subset="figure")


def silver_audit(
    feeds: TransactionFeeds,
    outputs: SilverTransactions,
    silver_metrics: DataFrame | None = None,
) -> DataFrame:
    """Compute audit metrics for the silver load: duplicates, rejects, statuses, fraud and key uniqueness.

    If the load has already recorded the result of :func:`~tellerhouse.plans.silver.compute_silver_metrics`, pass it
    as ``silver_metrics``.
    """
    silver_metrics = (
        compute_silver_metrics(outputs.silver)
        if silver_metrics is None
        else silver_metrics
    )
    reject_reasons = (rules.NEGATIVE_AMOUNT, rules.ORPHAN_ACCOUNT)
    reject_counts = {
        reason.lower(): F.count_if(F.col("bad_reason") == reason)
        for reason in reject_reasons
    }
    return union_all(
        [
            compute_ingestion_metrics(feeds.raw_txns, feeds.txn_updates),
            compute_global_metrics(outputs.quarantine, **reject_counts),
            silver_metrics.replace("rows", "silver_rows", subset="metric"),
            compute_uniqueness_metric(outputs.silver, "txn_id"),
        ]
    )


def mart_audit(
    bronze_txns: DataFrame,
    customers: DataFrame,
    loans: DataFrame,
    profiles: DataFrame,
    portfolio: DataFrame,
    fraud_mart: DataFrame,
) -> DataFrame:
    """Compute post-load audit metrics: category distributions, mart row counts, flagged customers and fraud totals."""
    return union_all(
        [
            value_counts(bronze_txns, "ingest_date"),
            value_counts(customers, "age_band"),
            value_counts(loans, "asset_class"),
            row_count(profiles, "profile_rows"),
            row_count(portfolio, "portfolio_rows"),
            row_count(fraud_mart, "fraud_daily_rows"),
            gold.compute_profile_metrics(profiles),
            gold.compute_fraud_mart_metrics(fraud_mart),
        ]
    )


def reconcile(feeds: TransactionFeeds, outputs: SilverTransactions) -> DataFrame:
    """Reconcile the load's outputs with its feeds and return the row count and amount for each stage.

    Expected totals are derived from key counts in the feeds, independently of the load's own joins.
    Raises :class:`ReconciliationError` unless the silver and quarantine rows match those totals exactly.
    """
    corrected_ids = get_corrected_ids(feeds.txn_updates).withColumn(
        "replaced", F.lit(True)
    )
    deduplicated_txns = materialize(
        first_copies(feeds.raw_txns, up_to="amount")
        .join(corrected_ids, "txn_id", "left")
        .select(
            "txn_id",
            "account_id",
            "amount",
            F.col("replaced").isNotNull().alias("replaced"),
        )
    )
    current_txns = deduplicated_txns.filter(~F.col("replaced")).unionByName(
        feeds.txn_updates, allowMissingColumns=True
    )
    raw_rows = _weight_rows_and_amounts(feeds.raw_txns)
    negated_deduplicated_rows = _weight_rows_and_amounts(deduplicated_txns, F.lit(-1))
    rows_by_stage = {
        "RAW": raw_rows,
        "DUPLICATE": raw_rows.unionByName(negated_deduplicated_rows),
        "SUPERSEDED": _weight_rows_and_amounts(deduplicated_txns.filter("replaced")),
        "CORRECTION": _weight_rows_and_amounts(feeds.txn_updates),
        "MULTIPLIED": _compute_join_fanout(
            current_txns, feeds.accounts, feeds.fraud_labels
        ),
        "QUARANTINED": _weight_rows_and_amounts(outputs.quarantine),
        "SILVER": _weight_rows_and_amounts(outputs.silver),
    }
    stage_totals = materialize(
        union_all(_stage_total(stage, df) for stage, df in rows_by_stage.items())
    )
    _assert_balanced(stage_totals)
    return stage_totals


def _weight_rows_and_amounts(
    txns: DataFrame, weight: Column | None = None
) -> DataFrame:
    weight = F.lit(1) if weight is None else weight
    return txns.select(weight.alias("rows"), (F.col("amount") * weight).alias("money"))


def _compute_join_fanout(
    txns: DataFrame, accounts: DataFrame, fraud_labels: DataFrame
) -> DataFrame:
    """Compute the rows and amounts added by duplicate account and label keys. Only valid rows are joined to labels."""
    duplicate_label_counts = (
        fraud_labels.groupBy("txn_id")
        .agg(F.count("*").alias("labels"))
        .filter(F.col("labels") > 1)
    )
    account_counts = accounts.groupBy("account_id").agg(
        F.count("*").alias("listed"), F.count("customer_id").alias("owned")
    )
    txn_groups = (
        join_dimension(
            txns.select("txn_id", "account_id", "amount"),
            duplicate_label_counts,
            "txn_id",
        )
        .groupBy("account_id", "labels", (F.col("amount") < 0).alias("negative"))
        .agg(F.count("*").alias("txns"), sum_or_zero("amount").alias("amount"))
        .join(account_counts, "account_id")
    )
    label_fanout = F.when(F.col("negative"), 0).otherwise(
        F.col("owned") * F.zeroifnull(F.col("labels") - 1)
    )
    extra_rows_per_txn = F.col("listed") - 1 + label_fanout
    return txn_groups.select(
        (F.col("txns") * extra_rows_per_txn).alias("rows"),
        (F.col("amount") * extra_rows_per_txn).alias("money"),
    )


def _stage_total(stage: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(stage).alias("stage"),
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        sum_or_zero("money").alias("amount"),
    )


def _assert_balanced(stage_totals: DataFrame) -> None:
    totals = stage_totals.collect()
    row_count_diff = sum(STAGE_SIGNS[total.stage] * total.row_count for total in totals)
    amount_diff = sum(STAGE_SIGNS[total.stage] * total.amount for total in totals)
    if row_count_diff or amount_diff:
        raise ReconciliationError(
            f"The load does not balance: {row_count_diff} rows and an amount of {amount_diff} are unaccounted for"
        )
