"""Transaction scoring: supervised fraud risk from confirmed cases, and unsupervised anomaly detection."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.analytics.fraud import flag_fraud, fraud_cases, with_velocity
from tellerhouse.functions.times import local_hour, start_of_day
from tellerhouse.models.classifier import Classifier
from tellerhouse.models.features import round_to_multiple, log_magnitude
from tellerhouse.operators.joins import join_dimension
from tellerhouse.sources.scratch import materialize

_NOVELTY_FEATURES = ("new_device", "new_city")
_DAYTIME_HOURS = (6, 22)
# An account number's letter prefix identifies it as belonging to this bank, another bank or a merchant.
_ACCOUNT_PREFIX_LENGTH = 2
# Transaction count at which an account's own baseline has the same weight as the bank-wide baseline.
_BASELINE_TXNS = 5


def _with_velocity_features(txns: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return transactions that have an id and a timestamp, with velocity features (null if there is no account)."""
    with_account = with_velocity(txns, *passthrough_cols)
    without_account = txns.filter(F.col("account_id").isNull())
    return with_account.unionByName(without_account, allowMissingColumns=True).dropna(
        subset=["txn_id", "txn_ts"]
    )


def _seconds_since_previous() -> Column:
    return (F.unix_micros("txn_ts") - F.unix_micros("previous_ts")) / 1e6


def build_risk_features(txns: DataFrame) -> DataFrame:
    """Return ``txn_id``, ``txn_ts`` and point-in-time features, using only each transaction and earlier rows."""
    counterparty_type = F.left("counterparty_account", F.lit(_ACCOUNT_PREFIX_LENGTH))
    hours_since_previous = _seconds_since_previous() / 3600
    return _with_velocity_features(
        txns, "txn_type", "channel", "merchant_category", "counterparty_account"
    ).select(
        "txn_id",
        "txn_ts",
        "txn_type",
        "channel",
        "merchant_category",
        *_NOVELTY_FEATURES,
        F.concat_ws("/", "txn_type", counterparty_type).alias("direction"),
        local_hour("txn_ts").between(*_DAYTIME_HOURS).alias("by_day"),
        round_to_multiple(log_magnitude("amount")).alias("size"),
        round_to_multiple(log_magnitude("count_24h"), step=1).alias("busyness"),
        (hours_since_previous < 1).alias("follows_closely"),
    )


def train_risk_model(
    features: DataFrame, fraud_labels: DataFrame, cutoff: date
) -> Classifier:
    """Train on transactions before ``cutoff``, using only fraud labels reported before that date."""
    known_cases = fraud_cases(fraud_labels).filter(F.col("reported_on") < cutoff)
    examples = flag_fraud(
        features.filter(F.col("txn_ts") < start_of_day(cutoff)), known_cases
    )
    return Classifier.fit(
        examples, features.drop("txn_id", "txn_ts").columns, F.col("is_fraud")
    )


def predict_risk_scores(
    model: Classifier, features: DataFrame, start_date: date
) -> DataFrame:
    """Score transactions on or after ``start_date``, returning the maximum ``fraud_probability`` per transaction id."""
    scored = model.probability(
        features.filter(F.col("txn_ts") >= start_of_day(start_date)), "probability"
    )
    return scored.groupBy("txn_id").agg(F.max("probability").alias("fraud_probability"))


def compute_anomaly_scores(txns: DataFrame) -> DataFrame:
    """Compute an unsupervised ``anomaly_score`` per transaction id; higher is more anomalous.

    The score sums the surprisal (negative log-likelihood) of four signals: the hour of day, an amount above the
    account's baseline, a much shorter gap between transactions than is usual for the account, and a device or city
    that the account has not used before.
    """
    valid_txns = txns.dropna(subset=["txn_id", "txn_ts"])
    log_amount = log_magnitude("amount")
    baselines = materialize(_compute_account_baselines(valid_txns))
    global_stats = baselines.agg(
        F.try_divide(F.sum("size_sum"), F.sum("sizes")),
        (F.sum("size_scatter") + 1) / (F.sum("sizes") + 1),
        F.max("last_second") - F.min("first_second") + 1,
    )
    global_mean, pooled_variance, period_seconds = (
        F.lit(value).cast("double") for value in global_stats.first()
    )

    smoothed_mean = (F.col("size_sum") + global_mean * _BASELINE_TXNS) / (
        F.col("sizes") + _BASELINE_TXNS
    )
    excess = F.greatest(log_amount - F.coalesce(smoothed_mean, global_mean), F.lit(0.0))
    surprisals = [
        _hour_surprisal(valid_txns),
        excess * excess / (2 * pooled_variance),
        -F.log(-F.expm1(-_seconds_since_previous() * F.col("txns") / period_seconds)),
        *[F.col(name).cast("double") for name in _NOVELTY_FEATURES],
    ]
    features = _with_velocity_features(valid_txns).select(
        "txn_id", "account_id", "txn_ts", "amount", "previous_ts", *_NOVELTY_FEATURES
    )
    enriched = join_dimension(features, baselines, "account_id", keys_like=valid_txns)
    return enriched.groupBy("txn_id").agg(
        F.max(sum(map(F.zeroifnull, surprisals))).alias("anomaly_score")
    )


def _compute_account_baselines(txns: DataFrame) -> DataFrame:
    log_amount = log_magnitude("amount")
    return txns.groupBy("account_id").agg(
        F.count("*").alias("txns"),
        F.count(log_amount).alias("sizes"),
        F.sum(log_amount).alias("size_sum"),
        (F.var_pop(log_amount) * F.count(log_amount)).alias("size_scatter"),
        F.min(F.unix_seconds("txn_ts")).alias("first_second"),
        F.max(F.unix_seconds("txn_ts")).alias("last_second"),
    )


def _hour_surprisal(txns: DataFrame) -> Column:
    hour = local_hour("txn_ts")
    counts = dict(txns.groupBy(hour).count().collect())
    smoothed_total = sum(counts.values()) + 24
    return -F.log(
        F.get(F.lit([(counts.get(h, 0) + 1) / smoothed_total for h in range(24)]), hour)
    )
