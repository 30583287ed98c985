"""Customer behaviour models: inactivity prediction and segmentation by channel usage."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.analytics.customers import join_account_owners
from tellerhouse.functions import rules
from tellerhouse.functions.times import local_date, start_of_day
from tellerhouse.models.classifier import Classifier
from tellerhouse.models.features import round_to_multiple, log_magnitude
from tellerhouse.session import run_concurrently
from tellerhouse.sources.scratch import materialize

_INACTIVITY_FEATURES = ("activity", "spending", "weeks_idle", "accounts_used")
_CLUSTERING_SEEDS = (1, 2, 3)


def build_customer_month_features(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate successful transactions into one feature row per customer and local ``month``."""
    per_account = (
        txns.filter(rules.is_successful() & F.col("txn_ts").isNotNull())
        .groupBy("account_id", F.trunc(local_date("txn_ts"), "month").alias("month"))
        .agg(
            F.count("*").alias("txns"),
            F.count_if(rules.is_debit()).alias("debits"),
            F.max("txn_ts").alias("last_ts"),
        )
    )
    return (
        join_account_owners(per_account, accounts)
        .groupBy("customer_id", "month")
        .agg(
            round_to_multiple(log_magnitude(F.sum("txns")), step=0.1).alias("activity"),
            round_to_multiple(log_magnitude(F.sum("debits")), step=0.1).alias(
                "spending"
            ),
            (F.datediff(F.last_day("month"), local_date(F.max("last_ts"))) / 7).alias(
                "weeks_idle"
            ),
            round_to_multiple(F.log2(F.count("*")), step=0.1).alias("accounts_used"),
        )
    )


def predict_inactivity(txns: DataFrame, accounts: DataFrame, month: date) -> DataFrame:
    """Predict the probability that each customer active in the previous month is inactive throughout ``month``.

    Only data before ``month`` is read. Each training month is labelled by the customer's activity in the next one.
    """
    month = month.replace(day=1)
    previous_month = (month - timedelta(days=1)).replace(day=1)
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    is_retained = (
        F.lead("month").over(customer_window).eqNullSafe(F.add_months("month", 1))
    )
    history = txns.filter(F.col("txn_ts") < start_of_day(month))
    features = materialize(
        build_customer_month_features(history, accounts).withColumn(
            "returns", is_retained
        )
    )
    model = Classifier.fit(
        features.filter(F.col("month") < previous_month),
        _INACTIVITY_FEATURES,
        ~F.col("returns"),
    )
    scored = model.probability(
        features.filter(F.col("month") == previous_month), "inactive_probability"
    )
    return scored.select("customer_id", "inactive_probability")


def build_channel_profiles(
    txns: DataFrame, accounts: DataFrame, channels: Sequence[str] = rules.CHANNELS
) -> DataFrame:
    """Return each customer's successful transaction count on ``channels`` and an array of per-channel ``shares``."""
    per_account = (
        txns.filter(rules.is_successful() & F.col("channel").isin(*channels))
        .groupBy("account_id")
        .agg(
            F.array(*[F.count_if(F.col("channel") == name) for name in channels]).alias(
                "uses"
            )
        )
    )
    counts = [F.sum(F.col("uses")[i]) for i in range(len(channels))]
    return (
        join_account_owners(per_account, accounts)
        .groupBy("customer_id")
        .agg(
            sum(counts).alias("txn_count"),
            F.array(*[count / sum(counts) for count in counts]).alias("shares"),
        )
    )


def cluster_channel_profiles(profiles: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster the output of :func:`build_channel_profiles` with k-means, adding a zero-based ``segment_no``.

    Many customers have identical profiles, so the model is fitted on distinct profiles weighted by count. K-means
    is sensitive to initialization, so several seeds are tried and the model with the lowest training cost is kept.
    """
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment_no", F.lit(0))
    feature_vector = array_to_vector(F.col("shares"))
    weighted_profiles = materialize(profiles.groupBy("shares").count()).withColumn(
        "position", feature_vector
    )
    params = {
        "featuresCol": "position",
        "weightCol": "count",
        "predictionCol": "segment_no",
        "k": num_segments,
    }
    fit_jobs = [
        partial(KMeans(**params, seed=seed).fit, weighted_profiles)
        for seed in _CLUSTERING_SEEDS
    ]
    best_model = min(
        run_concurrently(profiles.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(profiles.withColumn("position", feature_vector)).drop(
        "position"
    )
