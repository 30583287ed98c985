"""Entry points that run the models on a directory of Parquet tables.

Each function trains on earlier data and predicts a later holdout period. Actual outcomes are joined afterwards for
evaluation and are never visible to the models.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.analytics.delinquency import LoanExtracts
from tellerhouse.functions.times import start_of_day
from tellerhouse.models import behaviour, fraud, lending, merchants, volume
from tellerhouse.sources.ledger import read_current_ledger
from tellerhouse.sources.scratch import materialize, new_scratch_path
from tellerhouse.sources.tables import read_table, read_tables

# First day of the holdout period for the transaction models.
HOLDOUT_FROM = date(2025, 12, 1)


def loan_delinquency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next month's delinquency probability for each loan with no arrears, for early collections work."""
    extracts, loans, customers = read_tables(
        spark, data_dir, "loan_extracts", "loans", "bank_customers"
    )
    delinquent = (
        lending.compute_max_arrears(loans)
        .filter(F.col("arrears") > 0)
        .select("loan_id")
    )
    return _with_outcome(
        lending.predict_delinquency(LoanExtracts(extracts), customers),
        delinquent,
        "slipped",
    )


def next_loan_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend two loan products for each customer who had no loan in the oldest extract."""
    extracts, loans, customers = read_tables(
        spark, data_dir, "loan_extracts", "loans", "bank_customers"
    )
    oldest = extracts.filter(
        F.col("extract_date").isin(LoanExtracts(extracts).dates[:1])
    )
    return _with_outcome(
        lending.recommend_products(customers, oldest),
        loans.select("customer_id", "product"),
        "taken",
    )


def customer_inactivity_model(
    spark: SparkSession, data_dir: str, month: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict each recently active customer's probability of not transacting in ``month``, for retention campaigns."""
    txns = read_current_ledger(spark, data_dir)
    accounts = read_table(spark, data_dir, "accounts")
    month = month.replace(day=1)
    predictions = behaviour.predict_inactivity(txns, accounts, month)
    holdout = behaviour.build_customer_month_features(
        txns.filter(F.col("txn_ts") >= start_of_day(month)), accounts
    )
    labelled = _with_outcome(
        predictions,
        holdout.filter(F.col("month") == month).select("customer_id"),
        "stayed",
    )
    return labelled.select(
        *predictions.columns, (~F.col("stayed")).alias("went_inactive")
    )


def customer_channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by channel usage."""
    profiles = behaviour.build_channel_profiles(
        read_current_ledger(spark, data_dir), read_table(spark, data_dir, "accounts")
    )
    return behaviour.cluster_channel_profiles(profiles).drop("shares")


def channel_volume_forecast(
    spark: SparkSession, data_dir: str, last_day: date = date(2025, 12, 17)
) -> DataFrame:
    """Forecast daily transaction counts per channel for the two weeks after ``last_day``, for capacity planning."""
    counts = materialize(
        volume.count_daily_transactions(read_current_ledger(spark, data_dir))
    )
    actuals = counts.withColumnRenamed("txns", "actual_count")
    return (
        volume.forecast(counts, last_day)
        .join(actuals, ["channel", "txn_date"], "left")
        .fillna(0, "actual_count")
    )


def merchant_category_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_FROM
) -> DataFrame:
    """Return the predicted and known category of each merchant payment on or after ``cutoff``."""
    payments = merchants.extract_merchant_payments(read_current_ledger(spark, data_dir))
    is_training = F.col("txn_ts") < start_of_day(cutoff)
    predictions = merchants.CategoryModel.fit(payments.filter(is_training)).predict(
        payments.filter(~is_training)
    )
    return predictions.groupBy("txn_id").agg(
        F.min("category").alias("known_category"),
        F.min("predicted_category").alias("predicted_category"),
    )


def _with_outcome(predictions: DataFrame, actuals: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each prediction's unique key appears in ``actuals``."""
    joined = predictions.join(
        actuals.distinct().withColumn(name, F.lit(True)), actuals.columns, "left"
    )
    return joined.select(*predictions.columns, F.col(name).isNotNull().alias(name))
