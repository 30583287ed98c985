"""Approximate aggregations that use mergeable, bounded-size sketches to avoid shuffling every row."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.times import local_date
from tellerhouse.operators.skew import estimate_bucket_count
from tellerhouse.schemas import MONEY

# HyperLogLog sketches with 2 ** 14 registers use at most 16 KB and have a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# A KLL sketch of this size uses under 400 KB and has a normalized rank error below 0.0002 at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16_000
# This many counters per potential heavy hitter keeps the frequent-items error below 10% of the share threshold.
_COUNTERS_PER_HEAVY_HITTER = 50


def _accounts_sketch() -> Column:
    return F.hll_sketch_agg("account_id", _HLL_LG_CONFIG_K)


def _coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Coalesce many file splits per partition, so that the number of sketches to merge does not grow with the data."""
    return df.coalesce(estimate_bucket_count(df))


def build_daily_account_sketches(txns: DataFrame) -> DataFrame:
    """Count successful transactions and build an HLL sketch of their accounts per local date and channel."""
    successful_txns = txns.filter(rules.is_successful()).dropna(
        subset=["account_id", "txn_ts"]
    )
    return successful_txns.groupBy(
        local_date("txn_ts").alias("txn_date"), "channel"
    ).agg(F.count("*").alias("txn_count"), _accounts_sketch().alias("accounts"))


def estimate_active_accounts(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct accounts over trailing windows, using only :func:`build_daily_account_sketches` output."""
    day_offset = F.col("age")
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )
    estimates = exploded.groupBy(
        F.date_add("txn_date", day_offset).alias("txn_date"), "channel"
    ).agg(
        F.max(F.when(day_offset == 0, F.col("txn_count"))).alias("txn_count"),
        *[
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(day_offset < days, F.col("accounts")))
            ).alias(f"accounts_{days}d")
            for days in window_days
        ],
    )
    return estimates.dropna(subset="txn_count")


def estimate_amount_quantiles(
    txns: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of successful transaction amounts per channel and merchant category.

    The sketch stores integer cents, so every estimate exactly matches an amount in its group.
    """
    amount_sketches = (
        _coalesce_for_sketching(
            txns.filter(rules.is_successful() & F.col("amount").isNotNull())
        )
        .groupBy("channel", "merchant_category")
        .agg(
            F.count("*").alias("txn_count"),
            F.kll_sketch_agg_bigint(
                (F.col("amount") * 100).cast("bigint"), _QUANTILE_SKETCH_SIZE
            ).alias("cents"),
        )
    )

    def estimate_percentile(percentile: int) -> Column:
        cents = F.kll_sketch_get_quantile_bigint("cents", F.lit(percentile / 100))
        return (cents.cast("decimal(19,0)") / 100).cast(MONEY)

    return amount_sketches.withColumns(
        {f"p{p}_amount": estimate_percentile(p) for p in percentiles}
    ).drop("cents")


def find_heavy_counterparties(txns: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find payees that receive at least ``min_share`` of all successful debits, with estimated payer counts.

    A frequent-items sketch selects candidates without grouping by payee. Their number is on the order of
    ``1 / min_share``, so they are broadcast to a second pass that counts their debits and sketches their payers.
    """
    debits = txns.filter(
        rules.is_successful()
        & rules.is_debit()
        & F.col("counterparty_account").isNotNull()
    )
    max_heavy_hitters = math.ceil(1 / min_share)
    top_k = F.call_function(
        "approx_top_k",
        F.col("counterparty_account"),
        F.lit(2 * max_heavy_hitters),
        F.lit(_COUNTERS_PER_HEAVY_HITTER * max_heavy_hitters),
    )
    summary = _coalesce_for_sketching(debits).agg(
        top_k.alias("frequent"), F.count("*").alias("total_txn_count")
    )
    candidates = summary.select(
        F.explode("frequent.item").alias("counterparty_account"), "total_txn_count"
    )
    candidate_stats = (
        _coalesce_for_sketching(debits)
        .join(F.broadcast(candidates), "counterparty_account")
        .groupBy("counterparty_account")
        .agg(
            F.count("*").alias("est_txn_count"),
            F.hll_sketch_estimate(_accounts_sketch()).alias("est_payers"),
            F.max("total_txn_count").alias("total_txn_count"),
        )
    )
    return candidate_stats.filter(
        F.col("est_txn_count") / F.col("total_txn_count") >= min_share
    )
