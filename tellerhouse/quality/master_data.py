"""Plausibility rules for master data. Ingestion does not reject violating records, so they distort the marts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.text import normalize_code
from tellerhouse.functions.times import parse_date

_PLAUSIBLE_AGES = (0, 110)


def _is_invalid_date(column: str) -> Column:
    return F.col(column).isNotNull() & parse_date(column).isNull()


def _is_unnormalized_code(column: str) -> Column:
    """Flag padded or wrongly cased codes. Comparisons are exact, so such codes silently match no rule."""
    return F.col(column) != normalize_code(column)


def plausibility_rules(as_of: date) -> dict[str, dict[str, Column]]:
    """Return the violation conditions for the ``as_of`` date, keyed by feed and rule name."""
    return {
        "bank_customers": {
            "IMPLAUSIBLE_AGE": ~rules.customer_age("dob_year", as_of.year).between(
                *_PLAUSIBLE_AGES
            ),
            "UNREADABLE_DATE": _is_invalid_date("onboarded_date"),
            "MISCASED_CODE": _is_unnormalized_code("kyc_status")
            | _is_unnormalized_code("segment"),
        },
        "accounts": {
            "CLOSED_WITH_BALANCE": rules.is_closed() & (F.col("balance") != 0),
            "UNREADABLE_DATE": _is_invalid_date("open_date"),
            "MISCASED_CODE": _is_unnormalized_code("status"),
        },
        "loans": {
            "NEGATIVE_ARREARS": F.col("dpd") < 0,
            "NEVER_REPAID": rules.is_active()
            & (F.col("emi") * 1200 < F.col("outstanding") * F.col("interest_rate")),
            "UNREADABLE_DATE": _is_invalid_date("disbursed_date"),
            "MISCASED_CODE": _is_unnormalized_code("status")
            | _is_unnormalized_code("product"),
        },
        "cards": {
            "ACTIVE_PAST_EXPIRY": rules.is_active()
            & (parse_date("expiry_date") < as_of),
            "UNREADABLE_DATE": _is_invalid_date("issue_date")
            | _is_invalid_date("expiry_date"),
            "MISCASED_CODE": _is_unnormalized_code("status"),
        },
    }


def find_violations(
    feed: str, df: DataFrame, checks: Mapping[str, Column]
) -> DataFrame:
    """Return one row per record key and violated rule, using a single scan. The key is the first column."""
    violated_rules = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    violations = df.select(
        F.lit(feed).alias("feed"),
        F.col(df.columns[0]).alias("record_key"),
        F.explode(violated_rules).alias("rule"),
    )
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("row_count"))
