"""Intermediate results of each pipeline step, for debugging unexpected values in a mart.

Each function takes a Spark session and a directory of Parquet tables, and writes nothing.
"""

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.plans import audit, gold, history, reports, silver
from tellerhouse.plans.silver import silver_view
from tellerhouse.sources.ledger import Ledger, read_current_ledger
from tellerhouse.sources.tables import read_table, read_tables


def duplicates_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows delivered, dropped as duplicates and remaining after corrections."""
    return audit.compute_ingestion_metrics(
        *read_tables(spark, data_dir, "raw_txns", "txn_updates")
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated transactions with corrections applied, before any cleaning."""
    raw_txns, txn_updates = read_tables(spark, data_dir, "raw_txns", "txn_updates")
    return silver.apply_corrections(silver.first_copies(raw_txns), txn_updates)


def label_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions after correction and standardization, with their customer and any rejection reason."""
    raw_txns, accounts = read_tables(spark, data_dir, "raw_txns", "accounts")
    checked = silver.validate(
        apply_corrections(spark, data_dir), accounts, keys_like=raw_txns
    )
    return checked.select(
        *silver.QUARANTINE_COLUMNS, "channel", "merchant_category", "record_source"
    )


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account count and total balance per customer."""
    return gold.account_summary(read_table(spark, data_dir, "accounts"))


def channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, amounts and fraud by customer and channel, as used to choose the preferred channel."""
    return gold.channel_activity(silver_view(spark, data_dir, *gold.PROFILE_INPUTS))


def txn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction totals, preferred channel and fraud count per customer."""
    return gold.transaction_summary(silver_view(spark, data_dir, *gold.PROFILE_INPUTS))


def loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active loan count, outstanding balance, instalments and maximum arrears per customer."""
    return gold.loan_summary(read_table(spark, data_dir, "loans"))


def card_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active cards per customer."""
    return gold.card_summary(read_table(spark, data_dir, "cards"))


def loan_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active loans by product and asset class, including null-key groups the portfolio breakdown omits."""
    return gold.aggregate_loans_by_product_and_class(
        silver.with_asset_class(read_table(spark, data_dir, "loans"))
    )


def gnpa_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross non-performing asset (GNPA) ratio per product."""
    return gold.gnpa_by_product(
        gold.loan_portfolio(
            silver.with_asset_class(read_table(spark, data_dir, "loans"))
        )
    )


def channel_totals(
    spark: SparkSession, data_dir: str, channel: str = "UPI"
) -> DataFrame:
    """Return total fraud in the daily mart, plus one channel's volume and fraud across all dates."""
    txns = silver_view(spark, data_dir, *gold.FRAUD_MART_INPUTS, successful_only=True)
    return gold.compute_fraud_mart_metrics(gold.channel_fraud_daily(txns), channel)


def city_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend for every city in the published table, not only the top ten."""
    return reports.city_spend(read_current_ledger(spark, data_dir))


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published table's oldest snapshot id, with that snapshot's row count and the current one."""
    return history.snapshot_sizes(Ledger.in_folder(spark, data_dir))
