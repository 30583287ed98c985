"""Entry points for running warehouse jobs over a directory of Parquet tables.

Each function takes a Spark session and a data directory and returns the job's result. Jobs write to a new warehouse
in scratch space, so calls are isolated from each other.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.functions.times import parse_date
from tellerhouse.operators.dedup import deduplicate_with_counts
from tellerhouse.operators.joins import join_dimension
from tellerhouse.plans import audit, gold, history, loan_versions, reports, silver
from tellerhouse.plans.incremental import IncrementalLoad, diff_fraud_marts
from tellerhouse.plans.release import release_quarantine
from tellerhouse.plans.silver import TransactionFeeds, silver_view
from tellerhouse.plans.upsert import TransactionStore
from tellerhouse.plans.warehouse import Warehouse
from tellerhouse.schemas import TRANSACTIONS
from tellerhouse.session import run_concurrently
from tellerhouse.sources.catalog import run_sql
from tellerhouse.sources.feeds import parse_feed_lines, with_ingest_date
from tellerhouse.sources.ledger import Ledger, read_current_ledger
from tellerhouse.sources.scratch import materialize, new_scratch_path
from tellerhouse.sources.tables import read_table, read_tables

# Analyst query: stress metrics for active loans by relationship tier and product.
LOAN_STRESS_BY_TIER = """
WITH tiers AS (
    SELECT customer_id, relationship_tier, bool_or(attention_flag) AS flagged, bool_or(active_cards > 0) AS has_card
    FROM gold_customer_profile
    GROUP BY ALL
), borrowing AS (
    SELECT customer_id, product, count(*) AS loans, sum(outstanding) AS owed,
           sum(outstanding) FILTER (WHERE asset_class = 'NPA') AS npa_owed
    FROM silver_loans
    WHERE status = 'ACTIVE'
    GROUP BY ALL
)
SELECT relationship_tier, product, count(*) AS borrowers, count_if(flagged) AS flagged_borrowers,
       count_if(has_card) AS cardholders, sum(loans) AS loan_rows,
       CAST(coalesce(sum(owed), 0) AS DECIMAL(28, 2)) AS outstanding,
       CAST(coalesce(sum(npa_owed), 0) AS DECIMAL(28, 2)) AS npa_outstanding
FROM borrowing JOIN tiers USING (customer_id)
GROUP BY ALL
"""


def parse_txn_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse transactions from CSV lines, setting malformed fields to null."""
    return parse_feed_lines(read_table(spark, data_dir, "txn_csv_lines"), TRANSACTIONS)


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions, returning the first delivered record and the occurrence count for each ID."""
    return deduplicate_with_counts(
        read_table(spark, data_dir, "raw_txns"), "txn_id", silver.DEDUP_ORDER
    )


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and the quarantine; return the stored silver rows."""
    return silver.load_transactions(
        TransactionFeeds.in_folder(spark, data_dir), Warehouse.temporary(spark)
    ).silver


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the quarantine table; return the stored rows."""
    raw_txns, txn_updates, accounts = read_tables(
        spark, data_dir, "raw_txns", "txn_updates", "accounts"
    )
    return silver.load_quarantine(
        silver.build_quarantine(raw_txns, txn_updates, accounts),
        Warehouse.temporary(spark),
    )


def quarantine_release(
    spark: SparkSession, data_dir: str, opened_from: date = date(2026, 1, 1)
) -> DataFrame:
    """Load silver with recently opened accounts arriving late; return the released and still quarantined rows."""
    feeds = TransactionFeeds.in_folder(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    late_ids = (
        feeds.accounts.filter(parse_date("open_date") >= opened_from)
        .select("account_id")
        .distinct()
    )
    initial, late = (
        materialize(join_dimension(feeds.accounts, late_ids, "account_id", how))
        for how in ("left_anti", "left_semi")
    )
    silver.load_transactions(feeds._replace(accounts=initial), warehouse)
    released, quarantine = release_quarantine(
        warehouse, late, feeds.fraud_labels, "newest accounts"
    )
    outcomes = quarantine.withColumnRenamed("bad_reason", "outcome")
    return outcomes.unionByName(
        released.withColumn("outcome", F.lit("RELEASED")).select(*outcomes.columns)
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver customers; return the stored rows."""
    return silver.load_customers(
        read_table(spark, data_dir, "bank_customers"), Warehouse.temporary(spark)
    )


def silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the silver loans; return the stored rows."""
    return silver.load_loans(
        read_table(spark, data_dir, "loans"), Warehouse.temporary(spark)
    )


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit metrics for the silver load."""
    feeds = TransactionFeeds.in_folder(spark, data_dir)
    return audit.silver_audit(
        feeds, silver.split_transactions(feeds, ["txn_id", "status", "is_fraud"])
    )


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and amounts at each stage of the silver load; fail if they do not reconcile."""
    feeds = TransactionFeeds.in_folder(spark, data_dir)
    return audit.reconcile(feeds, silver.split_transactions(feeds, ["amount"]))


def gold_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer profiles; return the published table."""
    profiles = _build_profiles(
        spark, data_dir, silver_view(spark, data_dir, *gold.PROFILE_INPUTS)
    )
    return gold.publish_customer_profile(profiles, Warehouse.temporary(spark))


def gold_loan_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the matrix of loan products by asset class; return the published table."""
    return gold.publish_loan_portfolio(
        gold.loan_portfolio(_read_loans(spark, data_dir)), Warehouse.temporary(spark)
    )


def gold_channel_fraud_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily volume and fraud metrics per channel; return the published table."""
    mart = gold.channel_fraud_daily(
        silver_view(spark, data_dir, *gold.FRAUD_MART_INPUTS, successful_only=True)
    )
    return gold.publish_channel_fraud_daily(mart, Warehouse.temporary(spark))


def mart_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit metrics for the end-to-end load."""
    input_columns = dict.fromkeys([*gold.PROFILE_INPUTS, *gold.FRAUD_MART_INPUTS])
    txns = materialize(silver_view(spark, data_dir, *input_columns))
    loans = _read_loans(spark, data_dir)
    marts = [
        _build_profiles(spark, data_dir, txns),
        gold.loan_portfolio(loans),
        gold.channel_fraud_daily(txns),
    ]
    return audit.mart_audit(
        with_ingest_date(read_table(spark, data_dir, "raw_txns"), "file_name"),
        _read_customers(spark, data_dir),
        loans,
        *run_concurrently(spark, [partial(materialize, mart) for mart in marts]),
    )


def sql_over_marts(
    spark: SparkSession, data_dir: str, statement: str = LOAN_STRESS_BY_TIER
) -> DataFrame:
    """Run SQL over ``silver_loans`` and ``gold_customer_profile``."""
    datasets = {
        "silver_loans": _read_loans(spark, data_dir),
        "gold_customer_profile": _build_profiles(
            spark, data_dir, silver_view(spark, data_dir, *gold.PROFILE_INPUTS)
        ),
    }
    return run_sql(spark, statement, datasets)


def publish_silver_city_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish city-enriched transactions as ``silver.txns``; return spend per city from that table."""
    feeds = TransactionFeeds.in_folder(spark, data_dir)
    return reports.city_spend(
        silver.publish_for_reporting(feeds, Warehouse.temporary(spark))
    )


def catalog_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three master tables and the current transactions; return their catalog metadata."""
    warehouse = Warehouse.temporary(spark)
    tables = [
        ("bronze", name, read_table(spark, data_dir, name))
        for name in ("accounts", "loans", "cards")
    ]
    tables.append(("silver", "txns", read_current_ledger(spark, data_dir)))
    run_concurrently(spark, [partial(warehouse.publish, *table) for table in tables])
    return warehouse.inventory("bronze", "silver")


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the transactions, upsert the corrections as a second version, and return that version."""
    store = TransactionStore(spark, new_scratch_path(spark, "transactions"))
    store.load_originals(read_table(spark, data_dir, "raw_txns"))
    store.upsert(read_table(spark, data_dir, "txn_updates"), "txn_updates")
    return store.read()


def silver_incremental_load(
    spark: SparkSession,
    data_dir: str,
    first_until: str = "2026-01-15",
    second_until: str = "2026-01-28",
) -> DataFrame:
    """Load silver in three batches split by ingest date, applying corrections before the last batch."""
    feeds = TransactionFeeds.in_folder(spark, data_dir)
    raw_txns = with_ingest_date(feeds.raw_txns, "file_name")
    ingest_date = raw_txns["ingest_date"]
    loader = IncrementalLoad(
        new_scratch_path(spark, "incremental"), feeds.accounts, feeds.fraud_labels
    )
    loader.add_transactions(raw_txns.filter(ingest_date <= first_until))
    loader.add_transactions(
        raw_txns.filter((ingest_date > first_until) & (ingest_date <= second_until))
    )
    loader.add_corrections(feeds.txn_updates, "txn_updates")
    loader.add_transactions(
        raw_txns.filter((ingest_date > second_until) | ingest_date.isNull())
    )
    return loader.silver.read()


def correction_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud mart without the corrections, backfill them, and return the changed metrics."""
    feeds = TransactionFeeds.in_folder(spark, data_dir)
    loader = IncrementalLoad(
        new_scratch_path(spark, "backfill"), feeds.accounts, feeds.fraud_labels
    )
    loader.add_transactions(feeds.raw_txns)
    initial_mart = loader.refresh_fraud_mart()
    loader.add_corrections(feeds.txn_updates, "txn_updates")
    return diff_fraud_marts(initial_mart, loader.refresh_fraud_mart())


def versioned_loan_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the silver loans with each month's extract; return a summary of every version."""
    table = Warehouse.temporary(spark).silver("loans")
    loan_versions.load_extracts(read_table(spark, data_dir, "loan_extracts"), table)
    return loan_versions.summarize_versions(table)


def spend_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting job against the published table in ``data_dir``; return its summary row."""
    return reports.run_spend_reports(
        spark, data_dir, new_scratch_path(spark, "reports")
    )


def daily_channel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export spend per local date and channel; return the exported rows."""
    daily_spend = reports.daily_channel_spend(read_current_ledger(spark, data_dir))
    return reports.export_daily_spend(daily_spend, new_scratch_path(spark, "reports"))


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten cities with the highest spend as a CSV file; return them."""
    cities = materialize(
        reports.top_cities(reports.city_spend(read_current_ledger(spark, data_dir)))
    )
    reports.export_top_cities(cities, new_scratch_path(spark, "reports"))
    return reports.top_cities(cities)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published table's commits, with added, removed and total row counts."""
    return history.snapshot_history(Ledger.in_folder(spark, data_dir))


def time_travel_read(
    spark: SparkSession, data_dir: str, snapshot_id: int | None = None
) -> DataFrame:
    """Read the published table as of a snapshot, defaulting to the oldest retained one."""
    ledger = Ledger.in_folder(spark, data_dir)
    return ledger.as_of(ledger.oldest if snapshot_id is None else snapshot_id)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions that changed between the published table's oldest and latest snapshots."""
    ledger = Ledger.in_folder(spark, data_dir)
    return history.snapshot_diff(ledger, ledger.oldest, ledger.latest)


def spend_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily spend totals that changed after they were first published."""
    return history.spend_restatement(Ledger.in_folder(spark, data_dir))


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.with_age_band(read_table(spark, data_dir, "bank_customers"))


def _read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.with_asset_class(read_table(spark, data_dir, "loans"))


def _build_profiles(spark: SparkSession, data_dir: str, txns: DataFrame) -> DataFrame:
    accounts, cards = read_tables(spark, data_dir, "accounts", "cards")
    return gold.customer_profile(
        _read_customers(spark, data_dir),
        accounts,
        txns,
        _read_loans(spark, data_dir),
        cards,
    )
