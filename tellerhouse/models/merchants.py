"""Merchant category prediction, used to impute missing categories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.columns import most_frequent
from tellerhouse.functions.text import null_if_blank
from tellerhouse.models.features import round_to_multiple, log_magnitude
from tellerhouse.operators.joins import join_dimension
from tellerhouse.sources.scratch import materialize

# Account number prefix that identifies merchants.
MERCHANT_ACCOUNT_PREFIX = "MX"


def extract_merchant_payments(txns: DataFrame) -> DataFrame:
    """Return transactions with a ``merchant``, their ``category`` if known, and ``kind`` (channel and amount bin)."""
    merchant_txns = txns.filter(
        F.col("counterparty_account").startswith(MERCHANT_ACCOUNT_PREFIX)
    )
    return merchant_txns.dropna(subset=["txn_id", "txn_ts"]).select(
        "txn_id",
        "txn_ts",
        F.col("counterparty_account").alias("merchant"),
        F.concat_ws(
            "/", "channel", round_to_multiple(log_magnitude("amount"), step=1)
        ).alias("kind"),
        null_if_blank("merchant_category").alias("category"),
    )


@dataclass(frozen=True)
class CategoryModel:
    """Predicts a merchant's most frequent category.

    Unseen merchants fall back to the most frequent category for the same ``kind``, then to the most frequent overall.
    """

    votes: DataFrame

    @classmethod
    def fit(cls, payments: DataFrame) -> "CategoryModel":
        """Fit on the rows from :func:`extract_merchant_payments` that have a known category."""
        return cls(
            materialize(
                payments.dropna(subset="category")
                .groupBy("merchant", "kind", "category")
                .count()
            )
        )

    def predict(self, payments: DataFrame) -> DataFrame:
        """Add ``predicted_category`` without using the input's ``category`` column."""
        enriched = payments
        for key in ("merchant", "kind"):
            enriched = join_dimension(
                enriched,
                self._winners(key).toDF(key, f"by_{key}"),
                key,
                keys_like=payments,
            )
        prediction = F.coalesce("by_merchant", "by_kind", self._winners().scalar())
        return enriched.select(
            *payments.columns, prediction.alias("predicted_category")
        )

    def _winners(self, *group_cols: str) -> DataFrame:
        category_counts = self.votes.groupBy(*group_cols, "category").agg(
            F.sum("count").alias("tally")
        )
        return category_counts.groupBy(*group_cols).agg(
            most_frequent("category", "tally")
        )
