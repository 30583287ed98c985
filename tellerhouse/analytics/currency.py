"""Conversion of transaction amounts to the bank's base currency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.analytics.fraud import flag_fraud, fraud_cases
from tellerhouse.functions import rules
from tellerhouse.functions.times import local_date
from tellerhouse.operators.joins import join_dimension
from tellerhouse.sources.scratch import materialize

BASE_CURRENCY = "INR"


def get_effective_rates(rate_keys: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Return the as-of ``rate`` for each ``currency`` and ``txn_date``, omitting keys that have none.

    Positive rates are forward-filled with no staleness limit. Within a day, the latest published rate is used, with
    ties broken by the highest rate. Each currency has at most two rows per day, so the date range bounds the size
    of each window partition.
    """
    quotes = (
        fx_rates.filter(F.col("inr_per_unit") > 0)
        .groupBy("currency", F.col("rate_date").alias("txn_date"))
        .agg(
            F.max(F.struct("published_at", "inr_per_unit"))["inr_per_unit"].alias(
                "quote"
            )
        )
    )
    timeline = (
        rate_keys.distinct()
        .unionByName(quotes, allowMissingColumns=True)
        .dropna(subset=rate_keys.columns)
    )
    currency_window = Window.partitionBy("currency").orderBy("txn_date")
    forward_filled = timeline.withColumn(
        "rate", F.last("quote", ignorenulls=True).over(currency_window)
    )
    return forward_filled.filter(
        F.col("quote").isNull() & F.col("rate").isNotNull()
    ).drop("quote")


def with_base_currency_value(
    txns: DataFrame, rates: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add ``value``, the amount converted using rates from :func:`get_effective_rates` and rounded to the paisa.

    The value is null if the amount or the rate is missing.
    """
    rate = F.when(F.col("currency") == BASE_CURRENCY, 1).otherwise(F.col("rate"))
    txns_with_rates = join_dimension(
        txns, rates, ["currency", "txn_date"], keys_like=keys_like
    )
    return txns_with_rates.withColumn("value", F.round(F.col("amount") * rate, 2)).drop(
        "rate"
    )


def compute_base_currency_spend(
    txns: DataFrame, fx_rates: DataFrame, fraud_labels: DataFrame
) -> DataFrame:
    """Aggregate successful spend and fraud losses in INR by local date, channel and original currency."""
    spend = txns.filter(rules.is_successful()).select(
        "txn_id",
        local_date("txn_ts").alias("txn_date"),
        "channel",
        "currency",
        "amount",
    )
    rate_keys = spend.filter(F.col("currency") != BASE_CURRENCY).select(
        "currency", "txn_date"
    )
    rates = materialize(get_effective_rates(rate_keys, fx_rates))
    converted = with_base_currency_value(
        flag_fraud(spend, fraud_cases(fraud_labels)), rates, keys_like=spend
    )
    measures = {
        "spend_inr": F.col("value"),
        "fraud_loss_inr": F.when(F.col("is_fraud"), F.col("value")),
    }
    return converted.groupBy("txn_date", "channel", "currency").agg(
        F.count("*").alias("txn_count"),
        F.count_if(F.col("value").isNull()).alias("unvalued_count"),
        *[
            F.zeroifnull(F.sum(value)).cast("decimal(38,2)").alias(name)
            for name, value in measures.items()
        ],
    )
