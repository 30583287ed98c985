"""Test model accuracy on held-out data and check for data leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellerhouse.models import behaviour, fraud, lending, merchants, queries, volume
from tellerhouse.sources.ledger import read_current_ledger
from tellerhouse.sources.tables import read_table, read_tables
from tests.builders import make_ledger_txn, make_table_df, make_df, table
from tests.comparison import assert_rows_equal, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def compute_roc_auc(rows):
    """Compute ROC AUC from (key, score, label) rows: the probability that a positive outranks a negative."""
    keys, scores, labels = map(np.array, zip(*rows))
    assert len(set(keys)) == len(keys) and np.isfinite(scores).all()
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize(
    ("model", "least"),
    [
        (queries.loan_delinquency_model, 0.68),
        (queries.customer_inactivity_model, 0.7),
    ],
)
def test_model_meets_minimum_roc_auc(spark, data_dir, model, least):
    assert compute_roc_auc(collect_sorted_rows(model(spark, data_dir))) >= least


def test_fraud_after_cutoff_does_not_leak_into_training(spark):
    cutoff = date(2025, 10, 2)
    txns = [
        make_ledger_txn("known"),
        make_ledger_txn("reported late", channel="ATM"),
        make_ledger_txn("later", 90_000, account_id=None),
    ]
    features_df = fraud.build_risk_features(table(spark, "ledger_txns", txns))
    training_labels = [("known", 1, "2025-10-01")]
    excluded_labels = [("reported late", 1, "2025-10-02"), ("later", 1, "2025-10-01")]
    scores = []
    for labels in (training_labels, training_labels + excluded_labels):
        labels_df = make_table_df(
            spark, "fraud_labels", "txn_id is_fraud reported_date", labels
        )
        scores.append(
            collect_sorted_rows(
                fraud.predict_risk_scores(
                    fraud.train_risk_model(features_df, labels_df, cutoff),
                    features_df,
                    cutoff,
                )
            )
        )
    assert [txn_id for txn_id, _ in scores[0]] == ["later"]
    assert_rows_equal(*scores)


def test_recommendations_outperform_popularity_baseline(spark, data_dir):
    offers_df = queries.next_loan_product(spark, data_dir)
    extracts_df, loans_df = read_tables(spark, data_dir, "loan_extracts", "loans")
    first_extract_df = extracts_df.filter(
        F.col("extract_date") == extracts_df.select(F.min("extract_date")).first()[0]
    )
    customer_counts = collect_sorted_rows(
        first_extract_df.dropna(subset="product")
        .groupBy("product")
        .agg(F.count_distinct("customer_id"))
    )
    top_products = [
        product for product, _ in sorted(customer_counts, key=lambda row: -row[1])[:2]
    ]
    actual_products = collect_sorted_rows(
        loans_df.join(offers_df, "customer_id", "left_semi")
        .select("customer_id", "product")
        .dropna()
        .distinct()
    )
    hits_over_baseline = offers_df.filter("taken").count() - sum(
        product in top_products for _, product in actual_products
    )
    assert hits_over_baseline / len(actual_products) >= 0.05


def test_recommendations_are_limited_to_available_products(spark):
    customers_df = make_table_df(
        spark,
        "bank_customers",
        "customer_id",
        [("borrower",), ("new",), ("new",), (None,)],
    )
    loans_df = make_table_df(
        spark,
        "loans",
        "customer_id product",
        [("borrower", None), ("unlisted", "HOME")],
    )
    assert collect_sorted_rows(lending.recommend_products(customers_df, loans_df)) == [
        ("new", 1, "HOME")
    ]


def test_clusters_are_compact_and_converged(spark, data_dir):
    profiles_df = behaviour.build_channel_profiles(
        read_current_ledger(spark, data_dir), read_table(spark, data_dir, "accounts")
    )
    segments, shares = map(
        np.array,
        zip(
            *collect_sorted_rows(
                behaviour.cluster_channel_profiles(profiles_df), "segment_no", "shares"
            )
        ),
    )
    assert set(segments) == set(range(5))
    centroids = np.stack(
        [shares[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == segments).mean() >= 0.95
    assert ((shares - centroids[segments]) ** 2).sum() <= 0.6 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_forecast_outperforms_mean_baseline(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    counts_df = volume.count_daily_transactions(read_current_ledger(spark, data_dir))
    recent_df = counts_df.filter("txn_date BETWEEN '2025-11-20' AND '2025-12-17'")
    baseline = dict(
        collect_sorted_rows(recent_df.groupBy("channel").agg(F.sum("txns") / 28))
    )
    rows = collect_sorted_rows(queries.channel_volume_forecast(spark, data_dir))
    total_abs_error = sum(abs(predicted - actual) for _, _, predicted, actual in rows)
    assert total_abs_error <= 0.7 * sum(
        abs(baseline[channel] - actual) for channel, _, _, actual in rows
    )


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(spark):
    cutoff = date(2025, 12, 17)
    days = [cutoff + timedelta(days=offset) for offset in range(-44, 15)]
    counts = [
        ("UPI", day, 100 + 10 * day.weekday() if day <= cutoff else 9999)
        for day in days
    ]
    forecast_df = volume.forecast(
        make_df(spark, "channel string, txn_date date, txns bigint", counts), cutoff
    )
    assert_rows_equal(
        collect_sorted_rows(forecast_df),
        [("UPI", day, 100.0 + 10 * day.weekday()) for day in days if day > cutoff],
    )


def test_merchant_category_model_meets_minimum_accuracy(spark, data_dir):
    rows = collect_sorted_rows(
        queries.merchant_category_model(spark, data_dir).dropna(subset="known_category")
    )
    assert sum(actual == predicted for _, actual, predicted in rows) >= 0.9 * len(rows)


def test_unseen_merchant_is_classified_from_similar_payments(spark):
    def make_payments_df(*rows):
        txns = [
            make_ledger_txn(
                "T",
                counterparty_account=merchant,
                amount=amount,
                merchant_category=category,
            )
            for merchant, amount, category in rows
        ]
        return merchants.extract_merchant_payments(table(spark, "ledger_txns", txns))

    train_df = make_payments_df(
        ("MX1", 10, "FUEL"),
        ("MX1", 10, "FUEL"),
        ("MX2", 9000, "TRAVEL"),
        ("MX2", 1, " "),
        ("MX2", 1, " "),
    )
    test_df = make_payments_df(("MX2", 10, "X"), ("MX3", 9000, "X"), ("MX4", 300, "X"))
    predictions = collect_sorted_rows(
        merchants.CategoryModel.fit(train_df).predict(test_df),
        "merchant",
        "predicted_category",
    )
    assert predictions == [("MX2", "TRAVEL"), ("MX3", "TRAVEL"), ("MX4", "FUEL")]
