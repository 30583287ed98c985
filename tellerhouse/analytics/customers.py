"""Customer-level spend, cash flow, retention and deposit analytics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.money import divide_half_up, ratio, sum_or_zero
from tellerhouse.functions.times import local_date
from tellerhouse.operators.joins import join_dimension
from tellerhouse.operators.running import with_quantile_scores
from tellerhouse.schemas import MONEY, MONEY_TOTAL
from tellerhouse.sources.scratch import materialize


def join_account_owners(per_account: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join each row to every distinct owner (``customer_id``) of its account, dropping rows with no owner.

    Aggregate transactions per account first to avoid join skew from high-volume accounts.
    """
    return per_account.join(
        accounts.select("account_id", "customer_id").dropna().distinct(), "account_id"
    )


def compute_channel_mix(
    silver: DataFrame, customers: DataFrame, channels: Sequence[str] = rules.CHANNELS
) -> DataFrame:
    """Sum successful debits by segment and age band, pivoted by channel. ``customers`` must include ``age_band``."""
    channel = F.col("channel")
    channel_filters = {f"{name.lower()}_amount": channel == name for name in channels}
    channel_filters["other_amount"] = channel.isNull() | ~channel.isin(*channels)
    per_customer = (
        silver.filter(rules.is_successful() & rules.is_debit())
        .groupBy("customer_id")
        .agg(
            *[
                sum_or_zero("amount", where=condition).alias(name)
                for name, condition in channel_filters.items()
            ]
        )
    )
    return (
        per_customer.join(
            customers.select("customer_id", "segment", "age_band").distinct(),
            "customer_id",
        )
        .groupBy("segment", "age_band")
        .agg(
            F.count("*").alias("customer_count"),
            *[sum_or_zero(name).alias(name) for name in channel_filters],
        )
    )


def compute_monthly_cashflow(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each customer's inflow, outflow and net flow per local month, with the month-over-month net change."""
    movements = txns.filter(
        rules.is_successful() & (rules.is_credit() | rules.is_debit())
    ).dropna(subset="txn_ts")
    per_account = movements.groupBy(
        "account_id", F.trunc(local_date("txn_ts"), "month").alias("month_start")
    ).agg(
        sum_or_zero("amount", where=rules.is_credit()).alias("inflow"),
        sum_or_zero("amount", where=rules.is_debit()).alias("outflow"),
    )
    monthly_totals = (
        join_account_owners(per_account, accounts)
        .groupBy("customer_id", "month_start")
        .agg(
            sum_or_zero("inflow").alias("inflow"),
            sum_or_zero("outflow").alias("outflow"),
        )
        .withColumn("net_flow", (F.col("inflow") - F.col("outflow")).cast(MONEY_TOTAL))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("month_start")
    is_consecutive = F.add_months(
        F.lag("month_start").over(customer_window), 1
    ) == F.col("month_start")
    net_change = F.col("net_flow") - F.lag("net_flow").over(customer_window)
    return monthly_totals.withColumn(
        "net_change", F.when(is_consecutive, net_change).cast(MONEY_TOTAL)
    )


def compute_rfm_scores(
    txns: DataFrame, accounts: DataFrame, num_quantiles: int = 5
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) quantile scores for every customer with a payment."""
    payments = txns.filter(rules.is_payment()).dropna(subset="txn_ts")
    per_account = payments.groupBy("account_id").agg(
        F.max("txn_ts").alias("last_ts"),
        F.count("*").alias("txns"),
        F.sum("amount").alias("amount"),
    )
    per_customer = (
        join_account_owners(per_account, accounts)
        .groupBy("customer_id")
        .agg(
            local_date(F.max("last_ts")).alias("last_txn_date"),
            F.sum("txns").alias("txn_count"),
            sum_or_zero("amount").alias("debit_amount"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_txn_date"),
        "frequency_score": F.col("txn_count"),
        "monetary_score": F.col("debit_amount"),
    }
    return with_quantile_scores(materialize(per_customer), measures, num_quantiles)


def build_retention_cohorts(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Group customers into cohorts by the local week of their first payment and compute weekly retention.

    Every cohort has a row for each week up to the last observed week, including weeks with no active customers.
    """
    payments = txns.filter(rules.is_payment()).dropna(subset="txn_ts")
    account_weeks = payments.select(
        "account_id", F.trunc(local_date("txn_ts"), "week").alias("week")
    ).distinct()
    cohort_activity = materialize(
        join_account_owners(account_weeks, accounts)
        .select("customer_id", "week")
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_customers"))
    )
    last_week = cohort_activity.agg(
        F.max(F.date_add("cohort_week", 7 * F.col("weeks_later")))
    ).scalar()
    cohorts = (
        cohort_activity.filter(F.col("weeks_later") == 0)
        .select(
            "cohort_week",
            (F.datediff(last_week, "cohort_week") / 7).cast("int").alias("weeks"),
        )
        .select(
            "cohort_week", F.explode(F.sequence(F.lit(0), "weeks")).alias("weeks_later")
        )
        .join(cohort_activity, ["cohort_week", "weeks_later"], "left")
        .fillna(0, subset="active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("retained_share", ratio("active_customers", cohort_size))


def compute_insured_deposits(
    accounts: DataFrame, coverage_limit: int = 500_000
) -> DataFrame:
    """Split each customer's total deposits in open accounts into insured and uninsured amounts at ``coverage_limit``.

    Accounts are deduplicated by taking the maximum balance. Joint holders get equal shares, rounded to the cent.
    Overdrawn accounts are excluded rather than netted against deposits.
    """
    holdings = (
        accounts.filter(rules.holds_deposits() & (F.col("balance") > 0))
        .dropna(subset=["account_id", "customer_id"])
        .groupBy("account_id", "customer_id")
        .agg(F.max("balance").alias("balance"))
    )
    holder_shares = holdings.groupBy("account_id").agg(
        divide_half_up(F.max("balance"), F.count("*")).cast(MONEY).alias("part")
    )
    deposits = F.sum("part")
    insured = F.least(deposits, F.lit(coverage_limit))
    return (
        join_dimension(
            holdings, holder_shares, "account_id", "inner", keys_like=accounts
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("account_count"),
            deposits.alias("deposits"),
            insured.alias("insured"),
            (deposits - insured).cast(MONEY_TOTAL).alias("uninsured"),
        )
    )
