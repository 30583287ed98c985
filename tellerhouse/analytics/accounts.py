"""Account-level statements, balances and activity patterns."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.money import divide_half_up, sum_or_zero
from tellerhouse.functions.times import local_date, parse_date, start_of_day
from tellerhouse.operators.running import with_running_totals
from tellerhouse.schemas import MONEY_TOTAL


def build_running_statement(
    txns: DataFrame, tiebreaker: Column | None = None
) -> DataFrame:
    """Return each account's successful credits and debits with a sequence number and a running net total.

    ``tiebreaker`` is any deterministic value that distinguishes identical rows. It does not affect the result, but
    lets large runs of duplicates be numbered across multiple tasks.
    """
    entries = (
        txns.withColumn("position", F.lit(0) if tiebreaker is None else tiebreaker)
        .filter(rules.is_successful())
        .select(
            "account_id",
            "txn_id",
            "txn_ts",
            rules.signed_amount().alias("signed_amount"),
            "position",
        )
        .dropna(subset=["account_id", "txn_ts", "signed_amount"])
    )
    statement_lines = with_running_totals(
        entries,
        order_by=["txn_ts", "txn_id", "signed_amount", "position"],
        totals={"entry_no": F.lit(1), "running_net": F.col("signed_amount")},
        group_by="account_id",
    )
    return statement_lines.select(
        "account_id",
        "entry_no",
        "txn_id",
        "txn_ts",
        "signed_amount",
        F.col("running_net").cast(MONEY_TOTAL),
    )


def summarize_daily_balances(
    silver: DataFrame, accounts: DataFrame, month: date
) -> DataFrame:
    """Compute each account's minimum, maximum and average end-of-day balance for the month containing ``month``.

    ``accounts`` must be the month-end snapshot. Balances are derived backwards from the closing balance by
    subtracting each day's net movement from all earlier days. They change only on days with movements, so no date
    spine is needed.
    """
    month_start = month.replace(day=1)
    days_in_month = calendar.monthrange(month.year, month.month)[1]
    days_before = F.col("days_before")
    daily_net = (
        silver.filter(rules.is_successful())
        .withColumn("days_before", F.datediff("posting_date", F.lit(month_start)))
        .groupBy("account_id", days_before)
        .agg(
            sum_or_zero(
                rules.signed_amount(), where=days_before.between(1, days_in_month - 1)
            ).alias("net")
        )
        .filter(F.col("net") != 0)
    )
    latest_first_window = Window.partitionBy("account_id").orderBy(days_before.desc())
    balance_adjustments = (
        daily_net.withColumn(
            "later_net", F.sum("net").over(latest_first_window).cast(MONEY_TOTAL)
        )
        .groupBy("account_id")
        .agg(
            F.max("later_net").alias("most"),
            F.min("later_net").alias("least"),
            sum_or_zero(F.col("net") * days_before).alias("over_all_days"),
        )
    )
    closing_balance = F.col("closing_balance")
    return (
        accounts.dropna(subset=["account_id", "balance"])
        .groupBy("account_id")
        .agg(F.max("balance").alias("closing_balance"))
        .join(balance_adjustments, "account_id", "left")
        .select(
            "account_id",
            closing_balance,
            (closing_balance - F.greatest("most", F.lit(0)))
            .cast(MONEY_TOTAL)
            .alias("min_balance"),
            (closing_balance - F.least("least", F.lit(0)))
            .cast(MONEY_TOTAL)
            .alias("max_balance"),
            divide_half_up(
                closing_balance * days_in_month - F.zeroifnull("over_all_days"),
                F.lit(days_in_month),
            )
            .cast(MONEY_TOTAL)
            .alias("avg_balance"),
        )
    )


def find_dormant_accounts(
    accounts: DataFrame, txns: DataFrame, as_of: date, lookback_days: int = 60
) -> DataFrame:
    """Find active accounts with no successful transaction in the lookback period ending on ``as_of``.

    Accounts known to have opened on or after the start of the period are excluded.
    """
    start_date = as_of - timedelta(days=lookback_days - 1)
    is_new_account = (parse_date("open_date") >= start_date).eqNullSafe(True)
    candidates = (
        accounts.filter(rules.is_active() & ~is_new_account)
        .dropna(subset="account_id")
        .groupBy("account_id")
        .agg(F.max("balance").alias("balance"))
    )
    last_activity = (
        txns.filter(
            rules.is_successful()
            & (F.col("txn_ts") < start_of_day(as_of + timedelta(days=1)))
        )
        .groupBy("account_id")
        .agg(local_date(F.max("txn_ts")).alias("last_txn_date"))
    )
    last_date = F.col("last_txn_date")
    dormant = candidates.join(last_activity, "account_id", "left").filter(
        last_date.isNull() | (last_date < start_date)
    )
    return dormant.select(
        "account_id",
        last_date,
        F.datediff(F.lit(as_of), last_date).alias("idle_days"),
        "balance",
    )


def find_recurring_payments(
    txns: DataFrame, min_days: int = 3, gap_days: tuple[int, int] = (26, 35)
) -> DataFrame:
    """Find same-amount payments between two parties, such as salaries or bills, with every gap within ``gap_days``.

    Only distinct dates are collected per series, so array size is bounded by the date range, not the row count.
    """
    series_keys = ["account_id", "counterparty_account", "txn_type", "amount"]
    series_dates = (
        txns.filter(rules.is_successful() & (F.col("amount") > 0))
        .dropna(subset=[*series_keys, "txn_ts"])
        .groupBy(*series_keys)
        .agg(F.sort_array(F.collect_set(local_date("txn_ts"))).alias("dates"))
    )
    date_count = F.size("dates")
    first_date = F.array_min("dates")
    last_date = F.array_max("dates")
    gaps = F.zip_with(
        F.slice("dates", 2, date_count - 1),
        F.slice("dates", 1, date_count - 1),
        F.datediff,
    )
    return series_dates.filter(
        (date_count >= min_days) & F.forall(gaps, lambda gap: gap.between(*gap_days))
    ).select(
        *series_keys,
        date_count.cast("bigint").alias("payment_days"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        F.try_divide(F.datediff(last_date, first_date), date_count - 1).alias(
            "mean_gap_days"
        ),
    )
