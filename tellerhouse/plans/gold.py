"""Gold layer: customer profiles, the loan portfolio and daily fraud metrics per channel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.columns import most_frequent
from tellerhouse.functions.money import (
    as_money,
    basis_points,
    money_sum,
    percentage,
    sum_or_zero,
)
from tellerhouse.operators.figures import compute_global_metrics, value_counts
from tellerhouse.operators.joins import join_features
from tellerhouse.plans.warehouse import Warehouse
from tellerhouse.schemas import MONEY

# Customer attributes and derived metrics in the profile, in output column order.
PROFILE_ATTRIBUTES = ("customer_id", "segment", "risk_rating", "kyc_status", "age_band")
PROFILE_METRICS = (
    "num_accounts",
    "total_balance",
    "txn_count",
    "debit_amount",
    "credit_amount",
    "preferred_channel",
    "active_loans",
    "loan_outstanding",
    "monthly_emi",
    "max_dpd",
    "active_cards",
    "fraud_txn_count",
)

FRAUD_MART_KEY = ("posting_date", "channel")
# Silver columns required by the profile and the fraud mart.
PROFILE_INPUTS = (
    "txn_id",
    "customer_id",
    "amount",
    "channel",
    "txn_type",
    "status",
    "is_fraud",
)
FRAUD_MART_INPUTS = (
    "txn_id",
    "posting_date",
    "amount",
    "channel",
    "status",
    "is_fraud",
)


def account_summary(accounts: DataFrame) -> DataFrame:
    """Return each customer's account count (any status) and total deposit balance."""
    return accounts.groupBy("customer_id").agg(
        F.count("account_id").alias("num_accounts"),
        money_sum("balance", where=rules.holds_deposits()).alias("total_balance"),
    )


def channel_activity(silver_txns: DataFrame) -> DataFrame:
    """Aggregate successful transaction counts and amounts, and fraud counts (any status), by customer and channel."""
    is_successful = rules.is_successful()
    return silver_txns.groupBy("customer_id", "channel").agg(
        F.bool_or(is_successful).alias("used"),
        F.count(F.when(is_successful, F.col("txn_id"))).alias("txns"),
        F.sum(F.when(is_successful & rules.is_debit(), F.col("amount"))).alias(
            "debits"
        ),
        F.sum(F.when(is_successful & rules.is_credit(), F.col("amount"))).alias(
            "credits"
        ),
        F.count(F.when(F.col("is_fraud"), F.col("txn_id"))).alias("frauds"),
    )


def transaction_summary(silver_txns: DataFrame) -> DataFrame:
    """Compute each customer's transaction totals, most used channel and fraud count in a single scan."""
    return (
        channel_activity(silver_txns)
        .groupBy("customer_id")
        .agg(
            F.sum("txns").alias("txn_count"),
            money_sum("debits").alias("debit_amount"),
            money_sum("credits").alias("credit_amount"),
            most_frequent("channel", "txns", among=F.col("used")).alias(
                "preferred_channel"
            ),
            F.sum("frauds").alias("fraud_txn_count"),
        )
    )


def loan_summary(loans: DataFrame) -> DataFrame:
    """Aggregate active loans by customer: count, outstanding balance, monthly instalments and max days past due."""
    return (
        loans.filter(rules.is_active())
        .groupBy("customer_id")
        .agg(
            F.count("loan_id").alias("active_loans"),
            money_sum("outstanding").alias("loan_outstanding"),
            money_sum("emi").alias("monthly_emi"),
            F.max("dpd").alias("max_dpd"),
        )
    )


def card_summary(cards: DataFrame) -> DataFrame:
    """Count active cards for each customer who has any."""
    return (
        cards.filter(rules.is_active())
        .groupBy("customer_id")
        .agg(F.count("card_id").alias("active_cards"))
    )


def customer_profile(
    customers: DataFrame,
    accounts: DataFrame,
    silver_txns: DataFrame,
    loans: DataFrame,
    cards: DataFrame,
) -> DataFrame:
    """Build one profile per customer row, with a relationship tier and an attention flag.

    ``customers`` must include ``age_band``. Numeric metrics default to 0 for customers without accounts, transactions,
    loans or cards. Only ``max_dpd`` stays null, because 0 would imply a loan that is up to date.
    """
    summaries = [
        account_summary(accounts),
        transaction_summary(silver_txns),
        loan_summary(loans),
        card_summary(cards),
    ]
    profiles = (
        join_features(customers.select(*PROFILE_ATTRIBUTES), summaries, "customer_id")
        .fillna(0, subset=[name for name in PROFILE_METRICS if name != "max_dpd"])
        .fillna(rules.NO_CHANNEL, subset="preferred_channel")
    )
    return profiles.select(
        *PROFILE_ATTRIBUTES,
        *PROFILE_METRICS,
        rules.relationship_tier("num_accounts", "total_balance", "segment").alias(
            "relationship_tier"
        ),
        rules.needs_attention("max_dpd", "fraud_txn_count", "kyc_status").alias(
            "attention_flag"
        ),
    )


def aggregate_loans_by_product_and_class(loans: DataFrame) -> DataFrame:
    """Return the count and outstanding balance of active loans for each observed product and asset class pair."""
    active_loans = loans.filter(rules.is_active())
    return active_loans.groupBy("product", "asset_class").agg(
        F.count("loan_id").alias("loans"), F.sum("outstanding").alias("owed")
    )


def loan_portfolio(
    loans: DataFrame, asset_classes: Sequence[str] = rules.ASSET_CLASS_NAMES
) -> DataFrame:
    """Build a dense matrix of the products and asset classes in active loans, with shares and the gross NPA ratio.

    The asset classes are a short fixed list, so each aggregated row is exploded across all of them. A second
    aggregation then fills in missing combinations and computes product totals without a join or a second scan.
    Loans with a null product or class count towards no cell, though the latter are included in their product's total.
    A sum that overflows its column is reported as 0, but percentages always use the actual sums.
    """
    exploded = aggregate_loans_by_product_and_class(loans).withColumnRenamed(
        "asset_class", "own_class"
    )
    exploded = exploded.withColumn(
        "asset_class", F.explode(F.lit([*asset_classes, None]))
    )
    has_product = F.col("product").isNotNull()
    matches_class = has_product & (F.col("own_class") == F.col("asset_class"))
    matrix = exploded.groupBy("product", "asset_class").agg(
        F.sum(F.when(matches_class, F.col("loans")).otherwise(0)).alias("loan_count"),
        sum_or_zero("owed", where=matches_class).alias("cell_owed"),
        sum_or_zero("owed", where=has_product).alias("product_owed"),
        sum_or_zero("owed", where=F.col("own_class") == rules.NPA).alias("npa_owed"),
        F.bool_or(F.col("own_class").eqNullSafe(F.col("asset_class"))).alias(
            "occupied"
        ),
    )
    flagged = matrix.withColumn(
        "class_seen", F.bool_or("occupied").over(Window.partitionBy("asset_class"))
    )
    return flagged.filter("class_seen").select(
        "product",
        "asset_class",
        "loan_count",
        F.zeroifnull(as_money("cell_owed")).cast(MONEY).alias("outstanding"),
        percentage("cell_owed", "product_owed").alias("share_pct"),
        percentage("npa_owed", "product_owed").alias("gnpa_pct"),
    )


def fraud_totals(silver_txns: DataFrame) -> DataFrame:
    """Aggregate successful transactions into additive volume and fraud metrics by posting date and channel.

    If the input has a ``sign`` column, rows with -1 are subtracted. The last three counts track whether a group still
    has rows, and whether its sums still have non-null inputs.
    """

    def signed_sum(value: Column) -> Column:
        return F.sum(
            F.when(F.col("sign") < 0, -value).otherwise(value)
            if "sign" in silver_txns.columns
            else value
        )

    fraud_amount = F.expr("if(is_fraud, amount, 0)")
    return (
        silver_txns.filter(rules.is_successful())
        .groupBy(*FRAUD_MART_KEY)
        .agg(
            signed_sum(F.isnotnull("txn_id").cast("int")).alias("txn_count"),
            signed_sum(F.col("amount")).alias("txn_amount"),
            signed_sum(F.col("is_fraud").cast("int")).alias("fraud_count"),
            signed_sum(fraud_amount).alias("fraud_amount"),
            signed_sum(F.lit(1)).alias("rows"),
            signed_sum(F.isnotnull("amount").cast("int")).alias("txn_amount_values"),
            signed_sum(F.isnotnull(fraud_amount).cast("int")).alias(
                "fraud_amount_values"
            ),
        )
    )


def merge_fraud_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum the :func:`fraud_totals` of two transaction batches."""
    metric_fields = [field for field in left.schema if field.name not in FRAUD_MART_KEY]
    grouped = left.unionByName(right).groupBy(*FRAUD_MART_KEY)
    return grouped.agg(
        *[
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in metric_fields
        ]
    )


def format_fraud_mart(totals: DataFrame) -> DataFrame:
    """Convert :func:`fraud_totals` output to the fraud mart schema, dropping empty groups."""
    sums = {
        name: F.when(F.col(f"{name}_values") > 0, F.col(name))
        for name in ("txn_amount", "fraud_amount")
    }
    non_empty_groups = totals.filter(F.col("rows") > 0).withColumns(sums)
    return with_fraud_rate(
        non_empty_groups.drop("rows", *[f"{name}_values" for name in sums])
    )


def with_fraud_rate(totals: DataFrame) -> DataFrame:
    """Cast amounts to the money type and add the fraud rate in basis points, rounded to one decimal place."""
    return totals.withColumns(
        {
            "txn_amount": as_money("txn_amount"),
            "fraud_amount": as_money("fraud_amount"),
            "fraud_rate_bps": F.round(basis_points("fraud_count", "txn_count"), 1),
        }
    )


def channel_fraud_daily(silver_txns: DataFrame) -> DataFrame:
    """Build the fraud mart: volume, fraud totals and fraud rate per posting date and channel."""
    return format_fraud_mart(fraud_totals(silver_txns))


def gnpa_by_product(portfolio: DataFrame) -> DataFrame:
    """Return each product's gross NPA ratio, which is repeated on all of its portfolio rows."""
    return portfolio.groupBy("product").agg(F.max("gnpa_pct").alias("gnpa_pct"))


def compute_profile_metrics(profiles: DataFrame) -> DataFrame:
    """Count profiles by tier and by preferred channel, plus those flagged for attention."""
    attention_metrics = compute_global_metrics(
        profiles, attention_rows=F.count_if("attention_flag")
    )
    return value_counts(profiles, "relationship_tier", "preferred_channel").unionByName(
        attention_metrics
    )


def compute_fraud_mart_metrics(mart: DataFrame, channel: str = "UPI") -> DataFrame:
    """Compute the total fraud count, plus one channel's transaction and fraud counts across all dates."""
    channel_metrics = {
        f"{channel.lower()}_{name}": F.sum(
            F.when(F.col("channel") == channel, F.col(name))
        )
        for name in ("txn_count", "fraud_count")
    }
    return compute_global_metrics(
        mart, fraud_total=F.sum("fraud_count"), **channel_metrics
    )


def publish_customer_profile(profiles: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace ``gold.customer_profile`` and return it."""
    published = warehouse.publish("gold", "customer_profile", profiles)
    warehouse.report(
        "gold", "customer_profile", published, compute_profile_metrics(published)
    )
    return published


def publish_loan_portfolio(portfolio: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace ``gold.loan_portfolio`` and return it. Its figures give each gross NPA ratio in basis points."""
    published = warehouse.publish("gold", "loan_portfolio", portfolio)
    ratios = gnpa_by_product(published).select(
        F.lit("gnpa_bps").alias("metric"),
        F.col("product").alias("label"),
        (F.col("gnpa_pct") * 100).try_cast("bigint").alias("figure"),
    )
    warehouse.report("gold", "loan_portfolio", published, ratios)
    return published


def publish_channel_fraud_daily(mart: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace ``gold.channel_fraud_daily`` and return it."""
    published = warehouse.publish("gold", "channel_fraud_daily", mart)
    warehouse.report(
        "gold", "channel_fraud_daily", published, compute_fraud_mart_metrics(published)
    )
    return published
