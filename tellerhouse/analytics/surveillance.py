"""Transaction monitoring rules for fraud and anti-money-laundering (AML) investigations."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.analytics.fraud import flag_fraud, fraudulent
from tellerhouse.functions import rules
from tellerhouse.functions.money import ratio
from tellerhouse.functions.text import normalize_code, null_if_blank
from tellerhouse.functions.times import local_date
from tellerhouse.operators.joins import join_dimension, union_all
from tellerhouse.operators.lookback import Lookback
from tellerhouse.operators.temporal import asof_join, find_successors_within
from tellerhouse.schemas import MONEY_TOTAL
from tellerhouse.sources.scratch import materialize

# Channels where the card is physically present, and channels that expose card details to a merchant.
CARD_PRESENT_CHANNELS = ("POS", "ATM")
MERCHANT_CARD_CHANNELS = ("POS", "ECOM")


def detect_double_charges(
    txns: DataFrame, max_gap: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Detect payments repeated within ``max_gap`` with the same account, counterparty and amount but a different ID."""
    match_keys = ["account_id", "counterparty_account", "amount"]
    charges = (
        txns.filter(rules.is_payment()).select("txn_id", *match_keys, "txn_ts").dropna()
    )
    return (
        find_successors_within(charges, match_keys, "txn_ts", max_gap)
        .filter(F.col("previous.txn_id") != F.col("txn_id"))
        .select(
            *charges.columns,
            F.col("previous.txn_id").alias("previous_txn_id"),
            F.col("previous.txn_ts").alias("previous_ts"),
        )
    )


def detect_pass_through_debits(
    txns: DataFrame, max_gap: timedelta = timedelta(hours=1), min_percent: int = 90
) -> DataFrame:
    """Detect debits that withdraw nearly all of an account's latest credit within ``max_gap``, a money mule pattern."""
    successful_txns = txns.filter(rules.is_successful() & (F.col("amount") > 0))
    debits, credits = (
        successful_txns.filter(side_filter)
        .select("account_id", "txn_id", "txn_ts", "amount")
        .toDF("account_id", f"{side}_txn_id", f"{side}_ts", f"{side}_amount")
        for side, side_filter in (
            ("debit", rules.is_debit()),
            ("credit", rules.is_credit()),
        )
    )
    tie_breakers = [F.desc("credit_amount"), F.asc_nulls_first("credit_txn_id")]
    joined = asof_join(
        debits,
        credits,
        "account_id",
        ("debit_ts", "credit_ts"),
        max_gap,
        preferred=tie_breakers,
    )
    debit_amount = F.col("debit_amount")
    credit_amount = F.col("credit_amount")
    return joined.filter(
        (debit_amount <= credit_amount)
        & (debit_amount * 100 >= credit_amount * min_percent)
    )


def detect_impossible_travel(
    txns: DataFrame, max_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Detect an account's card-present debits in different cities within ``max_gap``, including failed attempts."""
    card_debits = (
        txns.filter(rules.is_debit() & F.col("channel").isin(*CARD_PRESENT_CHANNELS))
        .select(
            "account_id",
            "txn_ts",
            "txn_id",
            null_if_blank(normalize_code("city")).alias("city"),
        )
        .dropna()
    )
    previous_cols = [
        F.col(f"previous.{name}").alias(f"previous_{name}")
        for name in card_debits.columns[1:]
    ]
    successors = find_successors_within(card_debits, ["account_id"], "txn_ts", max_gap)
    return successors.filter(F.col("city") != F.col("previous.city")).select(
        *card_debits.columns, *previous_cols
    )


def detect_structuring(
    txns: DataFrame, threshold: int = 50_000, min_payments: int = 3
) -> DataFrame:
    """Detect payments below ``threshold`` that together reach it in 24 hours; return peaks per account and local date.

    A timestamp triggers an alert if the payments at that time and in the preceding 24 hours number at least
    ``min_payments`` and total at least the threshold. The sliding window also catches payments split across
    midnight. Duplicate ledger rows are counted once.
    """
    window_duration = timedelta(hours=24)
    payment_totals = materialize(
        txns.filter(rules.is_payment() & (F.col("amount") < threshold))
        .select("account_id", "txn_ts", "txn_id", "amount")
        .distinct()
        .groupBy("account_id", "txn_ts")
        .agg(F.count("*").alias("count"), F.sum("amount").alias("amount"))
    )
    lookback = Lookback(
        "account_id",
        "txn_ts",
        {f"{name}_24h": (F.col(name), window_duration) for name in ("count", "amount")},
    )
    count = F.col("count_24h") + F.col("count")
    amount = (F.col("amount_24h") + F.col("amount")).cast(MONEY_TOTAL)
    return (
        lookback.apply(payment_totals)
        .filter((count >= min_payments) & (amount >= threshold))
        .groupBy("account_id", local_date("txn_ts").alias("txn_date"))
        .agg(
            F.min("txn_ts").alias("first_alert_ts"),
            F.max(count).alias("peak_pieces"),
            F.max(amount).alias("peak_amount"),
        )
    )


def find_compromise_points(
    txns: DataFrame,
    fraud_labels: DataFrame,
    lookback_days: int = 30,
    min_victims: int = 2,
) -> DataFrame:
    """Find merchants that multiple accounts paid by card in the ``lookback_days`` before their first confirmed fraud.

    A large merchant has many victims by chance alone. ``expected_victims`` is the count implied by the baseline rate
    across all merchants, and ``z_score`` is the number of standard deviations by which the observed count exceeds it.
    """
    fraud_txns = fraudulent(txns.select("txn_id", "account_id", "txn_ts"), fraud_labels)
    victims = materialize(
        fraud_txns.groupBy("account_id").agg(
            local_date(F.min("txn_ts")).alias("defrauded_on")
        )
    )
    card_payments = (
        txns.filter(rules.is_payment() & F.col("channel").isin(*MERCHANT_CARD_CHANNELS))
        .select(F.col("counterparty_account").alias("merchant"), "account_id", "txn_ts")
        .dropna()
    )
    in_lookback_window = F.datediff("defrauded_on", local_date("txn_ts")).between(
        1, lookback_days
    )
    merchant_stats = materialize(
        join_dimension(card_payments, victims, "account_id")
        .groupBy("merchant", "account_id")
        .agg(F.bool_or(in_lookback_window).alias("is_victim"))
        .groupBy("merchant")
        .agg(F.count("*").alias("accounts"), F.count_if("is_victim").alias("victims"))
    )
    baseline_rate = merchant_stats.agg(F.sum("victims") / F.sum("accounts")).scalar()
    expected = F.col("accounts") * baseline_rate
    z_score = F.try_divide(
        F.col("victims") - expected, F.sqrt(expected * (1 - baseline_rate))
    )
    candidates = merchant_stats.filter(F.col("victims") >= min_victims)
    return candidates.withColumns({"expected_victims": expected, "z_score": z_score})


def find_card_compromise_points(
    card_txns: DataFrame, card_fraud_labels: DataFrame
) -> DataFrame:
    """Run :func:`find_compromise_points` on the card switch feed, counting victims by card instead of account."""
    column_mapping = {
        "auth_id": "txn_id",
        "card_id": "account_id",
        "merchant_id": "counterparty_account",
    }
    payments = card_txns.withColumnsRenamed(column_mapping).withColumn(
        "txn_type", F.lit("DEBIT")
    )
    scored = find_compromise_points(
        payments, card_fraud_labels.withColumnsRenamed(column_mapping)
    )
    return scored.withColumnsRenamed({"merchant": "merchant_id", "accounts": "cards"})


def backtest_alert_rules(
    alerts: Mapping[str, DataFrame], txns: DataFrame, fraud_labels: DataFrame
) -> DataFrame:
    """Compute the precision and recall of each rule's flagged ``txn_id`` values against confirmed fraud in ``txns``.

    Alerts on unreported fraud count as false positives, so the precision is a lower bound.
    """
    fraud_txns = materialize(fraudulent(txns.select("txn_id"), fraud_labels).distinct())
    alert_count = F.count("*")
    true_positives = F.count_if("is_fraud")
    return union_all(
        flag_fraud(rule_alerts.select("txn_id").dropna().distinct(), fraud_txns).select(
            F.lit(rule).alias("rule"),
            alert_count.alias("alerts"),
            true_positives.alias("confirmed"),
            ratio(true_positives, alert_count).alias("precision"),
        )
        for rule, rule_alerts in alerts.items()
    ).withColumn("recall", ratio("confirmed", F.lit(fraud_txns.count())))
