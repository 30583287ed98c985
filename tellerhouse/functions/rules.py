"""The bank's business rules. Codes are matched exactly: ``success`` and ``SUCCESS `` do not match ``SUCCESS``."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerhouse.functions.columns import ColumnOrName, as_column

Band = tuple[str, int, int | None]

# Reference year for calculating customer ages.
AGE_REFERENCE_YEAR = 2026

# Age bands as (label, min age, max age). The default band covers all other ages, including minors and nulls.
AGE_BANDS: Sequence[Band] = (
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-59", 45, 59),
)
DEFAULT_AGE_BAND = "60+"

# Regulatory asset classes as (label, min, max) days past due. SMA is a special mention account and NPA a
# non-performing asset.
NPA = "NPA"
NPA_MIN_DPD = 91
ASSET_CLASSES: Sequence[Band] = (
    ("STANDARD", 0, 0),
    ("SMA-0", 1, 30),
    ("SMA-1", 31, 60),
    ("SMA-2", 61, 90),
    (NPA, NPA_MIN_DPD, None),
)
ASSET_CLASS_NAMES = tuple(label for label, _, _ in ASSET_CLASSES)

# Relationship tiers as (label, min total balance), highest first; the fallback tier; the tier for customers
# without an account; and the segment that gets the top tier regardless of balance.
BALANCE_TIERS = (("PLATINUM", 1_000_000), ("GOLD", 200_000))
BASE_TIER = "SILVER"
NO_ACCOUNT_TIER = "NO_ACCOUNT"
TOP_TIER_SEGMENT = "WEALTH"

# Reason codes for quarantined transactions.
NEGATIVE_AMOUNT = "NEGATIVE_AMOUNT"
ORPHAN_ACCOUNT = "ORPHAN_ACCOUNT"

# Standard payment channels, and the placeholder for customers with no preferred channel.
CHANNELS = ("UPI", "POS", "ECOM", "ATM", "IMPS", "NEFT", "RTGS")
NO_CHANNEL = "NONE"


def is_successful() -> Column:
    """Return whether a transaction succeeded."""
    return F.col("status") == "SUCCESS"


def is_debit() -> Column:
    """Return whether a transaction debits its account."""
    return F.col("txn_type") == "DEBIT"


def is_credit() -> Column:
    """Return whether a transaction credits its account."""
    return F.col("txn_type") == "CREDIT"


def is_payment() -> Column:
    """Return whether a transaction is a successful debit with a positive amount."""
    return is_successful() & is_debit() & (F.col("amount") > 0)


def is_active() -> Column:
    """Return whether an account, loan or card is active."""
    return F.col("status") == "ACTIVE"


def is_closed() -> Column:
    """Return whether an account or loan is closed; false for a null status."""
    return F.col("status").eqNullSafe("CLOSED")


def holds_deposits() -> Column:
    """Return whether an account's balance counts toward deposits: its status is neither null nor closed."""
    return F.col("status").isNotNull() & ~is_closed()


def signed_amount() -> Column:
    """Return the amount for a credit, the negated amount for a debit, and null for any other type."""
    return F.when(is_credit(), F.col("amount")).when(is_debit(), -F.col("amount"))


def is_fraud_label(label: ColumnOrName = "is_fraud") -> Column:
    """Return whether a dispute's label is 1 (confirmed fraud); never null."""
    return as_column(label).eqNullSafe(1)


def band_label(value: ColumnOrName, bands: Sequence[Band]) -> Column:
    """Return the label of the first band containing the value (bounds inclusive); null if none matches."""
    value = as_column(value)
    return F.coalesce(
        *[
            F.when(value >= low if high is None else value.between(low, high), label)
            for label, low, high in bands
        ]
    )


def customer_age(birth_year: ColumnOrName, year: int = AGE_REFERENCE_YEAR) -> Column:
    """Return the age a customer reaches in ``year``, without range validation."""
    return F.try_subtract(F.lit(year), as_column(birth_year))


def age_band(age: ColumnOrName) -> Column:
    """Map an age to its reporting band; never null."""
    return F.coalesce(band_label(age, AGE_BANDS), F.lit(DEFAULT_AGE_BAND))


def arrears_class(dpd: ColumnOrName = "dpd") -> Column:
    """Map days past due to an asset class; null for null or negative input."""
    return band_label(dpd, ASSET_CLASSES)


def asset_class() -> Column:
    """Return a loan's asset class: ``CLOSED`` for closed loans, otherwise based on days past due."""
    return F.when(is_closed(), F.col("status")).otherwise(arrears_class())


def is_non_performing(dpd: ColumnOrName = "dpd") -> Column:
    """Return whether days past due reach the NPA threshold; false for null input."""
    return (as_column(dpd) >= NPA_MIN_DPD).eqNullSafe(True)


def rejection_reason() -> Column:
    """Return the quarantine reason for a transaction enriched with ``customer_id``; null if it is valid."""
    violations = {
        NEGATIVE_AMOUNT: F.col("amount") < 0,
        ORPHAN_ACCOUNT: F.col("customer_id").isNull(),
    }
    return F.coalesce(
        *[F.when(condition, reason) for reason, condition in violations.items()]
    )


def relationship_tier(
    account_count: ColumnOrName, balance: ColumnOrName, segment: ColumnOrName
) -> Column:
    """Return a customer's service tier based on segment and total balance; ``NO_ACCOUNT`` if they have no account."""
    top_tier, _ = BALANCE_TIERS[0]
    return F.coalesce(
        F.when(as_column(account_count) == 0, NO_ACCOUNT_TIER),
        F.when(as_column(segment) == TOP_TIER_SEGMENT, top_tier),
        band_label(
            balance, [(tier, min_balance, None) for tier, min_balance in BALANCE_TIERS]
        ),
        F.lit(BASE_TIER),
    )


def needs_attention(
    max_dpd: ColumnOrName, fraud_count: ColumnOrName, kyc_status: ColumnOrName
) -> Column:
    """Flag customers with an NPA, fraud or unverified KYC; null if KYC status is null and nothing else applies."""
    return (
        is_non_performing(max_dpd)
        | (as_column(fraud_count) > 0)
        | (as_column(kyc_status) != "VERIFIED")
    )
