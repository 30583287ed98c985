"""Analytics queries over a directory of Parquet tables.

Queries on the current month's feeds read the silver transactions; historical queries read the current rows of the
published ledger.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.analytics import (
    accounts,
    branches,
    credit,
    currency,
    customers,
    delinquency,
    identity,
    sketches,
    surveillance,
)
from tellerhouse.analytics.delinquency import LoanExtracts
from tellerhouse.plans.gold import FRAUD_MART_INPUTS, channel_fraud_daily
from tellerhouse.plans.silver import with_age_band, silver_view
from tellerhouse.sources.ledger import read_current_ledger
from tellerhouse.sources.scratch import new_scratch_path
from tellerhouse.sources.tables import (
    read_table,
    read_tables,
    row_position,
    store_dataset,
)


def branch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accounts, customers, deposits, transaction volume and fraud per branch."""
    txns = _read_successful_txns(spark, data_dir, "branch_code", "amount", "is_fraud")
    return branches.build_scorecard(
        txns, *read_tables(spark, data_dir, "accounts", "branches")
    )


def region_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and active customers from branch to state, region and bank level."""
    txns = _read_successful_txns(
        spark, data_dir, "branch_code", "customer_id", "amount"
    )
    return branches.build_spend_rollup(txns, read_table(spark, data_dir, "branches"))


def top_customers_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's top ten customers by spend, for its relationship managers."""
    return branches.get_top_customers(
        _read_successful_txns(
            spark, data_dir, "branch_code", "customer_id", "amount", "txn_type"
        )
    )


def segment_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by customer segment and age band, pivoted by channel."""
    banded_customers = with_age_band(read_table(spark, data_dir, "bank_customers"))
    return customers.compute_channel_mix(
        _read_successful_txns(
            spark, data_dir, "customer_id", "amount", "channel", "txn_type"
        ),
        banded_customers,
    )


def customer_monthly_cashflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly inflow, outflow and net flow per customer."""
    return customers.compute_monthly_cashflow(
        read_current_ledger(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each spending customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        read_current_ledger(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for customer cohorts defined by first active week."""
    return customers.build_retention_cohorts(
        read_current_ledger(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


def deposit_insurance_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute insured and uninsured balances per depositor, as required by the deposit insurer."""
    return customers.compute_insured_deposits(read_table(spark, data_dir, "accounts"))


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match customer IDs and sign-ups that belong to the same person, so that limits can apply per person."""
    existing_customers, signups = read_tables(
        spark, data_dir, "bank_customers", "customer_signups"
    )
    return identity.resolve_identities(
        existing_customers.unionByName(signups.drop("signup_id"))
    )


def base_currency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily spend and fraud losses per channel and currency, converted to rupees at the daily FX rate."""
    fx_rates, labels = read_tables(spark, data_dir, "fx_rates", "fraud_labels")
    return currency.compute_base_currency_spend(
        read_current_ledger(spark, data_dir), fx_rates, labels
    )


def account_running_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's statement lines with a running net total."""
    txns = read_current_ledger(spark, data_dir)
    return accounts.build_running_statement(txns, row_position(txns))


def average_daily_balance(
    spark: SparkSession, data_dir: str, month: date = date(2026, 1, 1)
) -> DataFrame:
    """Compute each account's min, max and mean end-of-day balance in a month, for interest and fee rules."""
    txns = _read_successful_txns(
        spark, data_dir, "account_id", "posting_date", "amount", "txn_type"
    )
    return accounts.summarize_daily_balances(
        txns, read_table(spark, data_dir, "accounts"), month
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 12, 31)
) -> DataFrame:
    """Find active accounts with no successful transaction in the last 60 days."""
    return accounts.find_dormant_accounts(
        read_table(spark, data_dir, "accounts"),
        read_current_ledger(spark, data_dir),
        as_of,
    )


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify monthly salaries, bills and subscriptions from their payment intervals."""
    return accounts.find_recurring_payments(read_current_ledger(spark, data_dir))


def loan_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan transition rates between asset classes across consecutive month ends."""
    return _read_loan_extracts(spark, data_dir).roll_rates()


def loan_class_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the periods each loan spent in each asset class, overwriting any existing table."""
    history = _read_loan_extracts(spark, data_dir).class_history()
    return store_dataset(
        history,
        f"{output_dir or new_scratch_path(spark, 'analytics')}/loan_class_history",
    )


def loan_class_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the number of current loans in each asset class over the next year."""
    return _read_loan_extracts(spark, data_dir).class_projection()


def loan_vintage_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delinquency by loan age for each product and disbursal quarter."""
    return delinquency.compute_vintage_curves(
        read_table(spark, data_dir, "loan_extracts")
    )


def borrower_level_npa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the NPA ratio per product, treating all of a borrower's loans as non-performing if any one is."""
    return credit.compute_borrower_npa(read_table(spark, data_dir, "loans"))


def credit_exposure_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all borrowers by exposure to measure credit concentration risk."""
    return credit.rank_exposures(*read_tables(spark, data_dir, "loans", "cards"))


def connected_borrower_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposure per group of customers linked by shared accounts, as lending limits apply per group."""
    return credit.compute_group_exposure(
        *read_tables(spark, data_dir, "loans", "cards", "accounts")
    )


def debt_service_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each borrower's instalments with their observed account income to find overleveraged borrowers."""
    return credit.compute_debt_service_ratio(
        read_table(spark, data_dir, "loans"), customer_monthly_cashflow(spark, data_dir)
    )


def loan_runoff_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly interest, repayments and outstanding balance of active loans over 30 years."""
    return credit.project_runoff(read_table(spark, data_dir, "loans"))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments charged twice under different IDs, which deduplication by ID misses."""
    return surveillance.detect_double_charges(read_current_ledger(spark, data_dir))


def pass_through_debits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect debits that withdraw nearly all of a credit within an hour of receipt."""
    return surveillance.detect_pass_through_debits(read_current_ledger(spark, data_dir))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect cards used in two cities within an hour, a common indicator of card cloning."""
    return surveillance.detect_impossible_travel(read_current_ledger(spark, data_dir))


def structuring_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which an account split a reportable sum into payments below the reporting threshold."""
    return surveillance.detect_structuring(read_current_ledger(spark, data_dir))


def merchant_compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where an unusually high number of card customers later became fraud victims."""
    labels = read_table(spark, data_dir, "fraud_labels")
    return surveillance.find_compromise_points(
        read_current_ledger(spark, data_dir), labels
    )


def card_compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants suspected of leaking card data, based on card switch payments and their disputes."""
    return surveillance.find_card_compromise_points(
        *read_tables(spark, data_dir, "card_txns", "card_fraud_labels")
    )


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each alert rule's precision and recall against confirmed fraud, to prioritize manual review."""
    txns = read_current_ledger(spark, data_dir)
    alerts = {
        "double_charge": surveillance.detect_double_charges(txns),
        "impossible_travel": surveillance.detect_impossible_travel(txns),
        "pass_through": surveillance.detect_pass_through_debits(txns).withColumnRenamed(
            "debit_txn_id", "txn_id"
        ),
    }
    return surveillance.backtest_alert_rules(
        alerts, txns, read_table(spark, data_dir, "fraud_labels")
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HLL sketches per day and channel, and use them to estimate daily, weekly and monthly active accounts."""
    daily_sketches = sketches.build_daily_account_sketches(
        read_current_ledger(spark, data_dir)
    )
    path = (
        f"{output_dir or new_scratch_path(spark, 'analytics')}/daily_account_sketches"
    )
    return sketches.estimate_active_accounts(store_dataset(daily_sketches, path))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per channel and merchant category, for setting limits and alerts."""
    return sketches.estimate_amount_quantiles(read_current_ledger(spark, data_dir))


def approx_heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payees that receive a large share of all payments, with approximate distinct payer counts."""
    return sketches.find_heavy_counterparties(read_current_ledger(spark, data_dir))


def _read_successful_txns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return silver_view(spark, data_dir, *columns, "status", successful_only=True)


def _read_loan_extracts(spark: SparkSession, data_dir: str) -> LoanExtracts:
    return LoanExtracts(read_table(spark, data_dir, "loan_extracts"))
