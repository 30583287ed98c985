"""Forecasting daily transaction counts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.times import local_date

_DAYS_OF_WEEK = range(7)
_LEVEL_WINDOW_DAYS = 28
# Transaction count at which a channel's own weekly seasonality has the same weight as the bank-wide seasonality.
_SEASONALITY_PRIOR_TXNS = 100


def count_daily_transactions(txns: DataFrame) -> DataFrame:
    """Count successful transactions per non-null ``channel`` and local ``txn_date`` as ``txns``."""
    valid_txns = txns.filter(rules.is_successful()).dropna(subset=["channel", "txn_ts"])
    return valid_txns.groupBy("channel", local_date("txn_ts").alias("txn_date")).agg(
        F.count("*").alias("txns")
    )


def forecast(counts: DataFrame, last_day: date, horizon_days: int = 14) -> DataFrame:
    """Return each channel's daily ``forecast_count`` for the ``horizon_days`` days after ``last_day``.

    Uses the output of :func:`count_daily_transactions` through ``last_day``. Each forecast is the channel's average
    weekly volume over the last four weeks times the weekday's share of weekly volume. Shares are estimated from the
    full history and shrunk towards the bank-wide shares for low-volume channels.
    """
    history = counts.filter(F.col("txn_date") <= last_day).withColumn(
        "weekday", F.weekday("txn_date")
    )
    global_stats = (
        history.groupBy("weekday")
        .agg(F.sum("txns"), F.count_distinct("txn_date"))
        .collect()
    )
    observed_days = {weekday: num_days for weekday, _, num_days in global_stats}
    global_means = {
        weekday: txn_count / num_days for weekday, txn_count, num_days in global_stats
    }
    global_weekly_volume = sum(global_means.values()) or 1
    global_shares = F.lit(
        [
            global_means.get(weekday, 0) / global_weekly_volume
            for weekday in _DAYS_OF_WEEK
        ]
    )

    weekday_means = [
        F.sum(F.when(F.col("weekday") == weekday, F.col("txns")).otherwise(0))
        / observed_days.get(weekday, 1)
        for weekday in _DAYS_OF_WEEK
    ]
    is_recent = F.datediff(F.lit(last_day), "txn_date") < _LEVEL_WINDOW_DAYS
    window_days = F.least(
        F.datediff(F.lit(last_day), F.min("txn_date")) + 1, F.lit(_LEVEL_WINDOW_DAYS)
    )
    channel_stats = history.groupBy("channel").agg(
        (
            F.sum(F.when(is_recent, F.col("txns")).otherwise(0))
            * len(_DAYS_OF_WEEK)
            / window_days
        ).alias("weekly_volume"),
        F.array(*[mean / sum(weekday_means) for mean in weekday_means]).alias("shares"),
        (F.sum("txns") / (F.sum("txns") + _SEASONALITY_PRIOR_TXNS)).alias("trust"),
    )
    forecast_date = F.explode(
        F.lit(
            [last_day + timedelta(days=offset) for offset in range(1, horizon_days + 1)]
        )
    )
    weekday = F.weekday("txn_date")
    channel_weight = F.col("trust")
    share = channel_weight * F.get("shares", weekday) + (1 - channel_weight) * F.get(
        global_shares, weekday
    )
    return channel_stats.withColumn("txn_date", forecast_date).select(
        "channel", "txn_date", (F.col("weekly_volume") * share).alias("forecast_count")
    )
