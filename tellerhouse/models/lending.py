"""Lending models: delinquency prediction and product recommendations for new borrowers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.analytics.delinquency import LoanExtracts
from tellerhouse.functions import rules
from tellerhouse.functions.text import normalize_code
from tellerhouse.models.classifier import Classifier
from tellerhouse.models.features import (
    CUSTOMER_FEATURES,
    round_to_multiple,
    build_customer_features,
)
from tellerhouse.operators.joins import join_dimension
from tellerhouse.sources.scratch import materialize

_DELINQUENCY_FEATURES = ("product", "rate_premium", "was_behind", "risk_rating")


def compute_max_arrears(loans: DataFrame) -> DataFrame:
    """Return the maximum days past due for each active loan as ``arrears``."""
    return (
        loans.filter(rules.is_active())
        .groupBy("loan_id")
        .agg(F.max("dpd").alias("arrears"))
    )


def build_loan_month_features(extracts: LoanExtracts) -> DataFrame:
    """Build one row per active loan and extract, with its attributes, arrears history and ``slips`` label.

    ``slips`` marks delinquency in the next extract. Missing attributes are forward-filled from earlier extracts.
    """
    attributes = {
        "customer_id": F.col("customer_id"),
        "product": normalize_code("product"),
        "rate": F.col("interest_rate").cast("double"),
    }
    loan_months = (
        extracts.rows.filter(rules.is_active() & F.col("loan_id").isNotNull())
        .groupBy("loan_id", extracts.extract_no().alias("extract_no"))
        .agg(
            F.max("dpd").alias("arrears"),
            *[F.min(value).alias(name) for name, value in attributes.items()]
        )
    )
    loan_window = Window.partitionBy("loan_id").orderBy("extract_no")
    in_next_extract = F.lead("extract_no").over(loan_window) == F.col("extract_no") + 1
    return loan_months.withColumns(
        {
            **{
                name: F.last(name, ignorenulls=True).over(loan_window)
                for name in attributes
            },
            "was_behind": F.max("arrears").over(loan_window) > 0,
            "slips": F.when(in_next_extract, F.lead("arrears").over(loan_window) > 0),
        }
    )


def predict_delinquency(extracts: LoanExtracts, customers: DataFrame) -> DataFrame:
    """Predict the probability that each loan with no arrears in the latest extract is delinquent a month later.

    The model trains on all loans that had no arrears in one extract and were still active in the next. Its features
    are the product, prior delinquency, the borrower's risk rating, and the loan's interest rate premium over the
    product average.
    """
    non_delinquent = materialize(
        build_loan_month_features(extracts).filter(F.col("arrears") == 0)
    )
    avg_rates = materialize(
        non_delinquent.groupBy("product").agg(F.avg("rate").alias("usual_rate"))
    )
    with_premium = join_dimension(non_delinquent, avg_rates, "product").withColumn(
        "rate_premium", round_to_multiple(F.col("rate") - F.col("usual_rate"), step=0.1)
    )
    features = join_dimension(
        with_premium,
        build_customer_features(customers),
        "customer_id",
        keys_like=non_delinquent,
    )

    model = Classifier.fit(
        features.dropna(subset="slips"), _DELINQUENCY_FEATURES, F.col("slips")
    )
    latest_features = features.filter(F.col("extract_no") == len(extracts.dates))
    return model.probability(latest_features, "slip_probability").select(
        "loan_id", "slip_probability"
    )


def recommend_products(
    customers: DataFrame, loans: DataFrame, top_k: int = 2, max_products: int = 50
) -> DataFrame:
    """For each customer not in ``loans``, recommend the ``top_k`` products most often held by similar borrowers.

    A single multinomial model scores every prospect, so the cost scales with customers rather than customer pairs.
    The catalogue is limited to the ``max_products`` codes with the most holders, so rare codes cannot bloat the model.
    """
    features = materialize(build_customer_features(customers))
    holdings = materialize(loans.select("customer_id", "product").distinct())
    product_counts = (
        holdings.dropna(subset="product")
        .groupBy("product")
        .count()
        .orderBy(F.desc("count"), "product")
    )
    products = sorted(name for name, _ in product_counts.take(max_products))
    catalogue = F.lit(products).cast("array<string>")

    examples = holdings.filter(F.col("product").isin(products)).join(
        features, "customer_id"
    )
    label = F.array_position(catalogue, F.col("product")) - 1
    model = Classifier.fit(
        examples, CUSTOMER_FEATURES, label, classes=max(len(products), 2)
    )

    prospects = model.probabilities(
        features.join(holdings, "customer_id", "left_anti"), "chances"
    )
    scored_products = F.transform(
        catalogue,
        lambda product, i: F.struct(
            (-F.get("chances", i)).alias("rank"), product.alias("product")
        ),
    )
    top_products = F.posexplode(
        F.slice(F.sort_array(scored_products)["product"], 1, top_k)
    )
    return prospects.select(
        "customer_id", top_products.alias("place", "product")
    ).withColumn("place", F.col("place") + 1)
