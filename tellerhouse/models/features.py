"""Feature engineering helpers shared across models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.columns import ColumnOrName
from tellerhouse.functions.text import normalize_code
from tellerhouse.operators.dedup import deduplicate
from tellerhouse.plans.silver import with_age_band

CUSTOMER_FEATURES = ("occupation", "income_band", "risk_rating", "segment", "age_band")


def log_magnitude(value: ColumnOrName) -> Column:
    """Log-scale a count or amount as ``log(1 + abs(value))``, so 0 maps to 0."""
    return F.log1p(F.abs(value))


def round_to_multiple(value: Column, step: float = 0.5) -> Column:
    """Round to the nearest multiple of ``step``, so that many training examples become identical."""
    return F.rint(value / step) * step


def build_customer_features(customers: DataFrame) -> DataFrame:
    """Return the :data:`CUSTOMER_FEATURES` columns, with one row per non-null customer id."""
    features = with_age_band(customers).select(
        "customer_id", *[normalize_code(name).alias(name) for name in CUSTOMER_FEATURES]
    )
    return deduplicate(
        features.dropna(subset="customer_id"), "customer_id", CUSTOMER_FEATURES
    )
