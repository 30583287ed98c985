"""Explicit schemas for the bank's feeds and tables. No schema is inferred, and every field is nullable."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def _build_schema(column_names: str, **types: DataType) -> StructType:
    """Build a schema from space-separated ``column_names``. Columns are strings unless overridden in ``types``."""
    return StructType(
        [
            StructField(name, types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


def _extend_schema(schema: StructType, **types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given column types, appending any columns that are new."""
    merged = {field.name: field.dataType for field in schema} | types
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


# CSV feed schemas. Column order matches the source system exports.
TRANSACTIONS = _build_schema(
    "txn_id account_id txn_ts amount currency channel merchant_category txn_type counterparty_account status "
    "device_id city",
    amount=MONEY,
)
ACCOUNTS = _build_schema(
    "account_id customer_id account_type branch_code open_date status balance currency",
    balance=MONEY,
)
CUSTOMERS = _build_schema(
    "customer_id full_name dob_year city state occupation income_band kyc_status risk_rating onboarded_date segment",
    dob_year=IntegerType(),
)
LOANS = _build_schema(
    "loan_id customer_id product principal interest_rate tenure_months emi disbursed_date outstanding dpd status",
    principal=MONEY,
    interest_rate=DecimalType(18, 2),
    tenure_months=IntegerType(),
    emi=MONEY,
    outstanding=MONEY,
    dpd=IntegerType(),
)
CARDS = _build_schema(
    "card_id customer_id account_id card_type network issue_date expiry_date status credit_limit",
    credit_limit=MONEY,
)
FRAUD_LABELS = _build_schema(
    "txn_id is_fraud reported_date fraud_type", is_fraud=IntegerType()
)
BRANCHES = _build_schema("branch_code branch_name city state region ifsc")

TXN_COLUMNS = tuple(TRANSACTIONS.names)
TXN_DETAILS = TXN_COLUMNS[1:]

MASTER_FEEDS = {
    "accounts": ACCOUNTS,
    "bank_customers": CUSTOMERS,
    "loans": LOANS,
    "cards": CARDS,
    "fraud_labels": FRAUD_LABELS,
    "branches": BRANCHES,
}
FEEDS = {"raw_txns": TRANSACTIONS, "txn_updates": TRANSACTIONS, **MASTER_FEEDS}

# Schemas of the Parquet tables in a data directory.
TABLES = {
    **FEEDS,
    "raw_txns": _extend_schema(TRANSACTIONS, file_name=StringType()),
    "txn_csv_lines": _build_schema("file_name line_no line_text", line_no=LongType()),
    "loan_extracts": _extend_schema(LOANS, extract_date=DateType()),
    "ledger_txns": _extend_schema(
        TRANSACTIONS,
        txn_ts=TimestampType(),
        added_snapshot_id=LongType(),
        removed_snapshot_id=LongType(),
    ),
    "ledger_snapshots": _build_schema(
        "snapshot_id committed_at operation",
        snapshot_id=LongType(),
        committed_at=TimestampType(),
    ),
    "fx_rates": _build_schema(
        "rate_date currency inr_per_unit published_at",
        rate_date=DateType(),
        inr_per_unit=DecimalType(18, 6),
        published_at=TimestampType(),
    ),
    "customer_signups": StructType([StructField("signup_id", LongType()), *CUSTOMERS]),
    "card_txns": _build_schema(
        "auth_id card_id merchant_id txn_ts amount channel status received_at",
        auth_id=LongType(),
        merchant_id=LongType(),
        txn_ts=TimestampType(),
        amount=MONEY,
        received_at=TimestampType(),
    ),
    "card_fraud_labels": _build_schema(
        "auth_id is_fraud fraud_type reported_at received_at",
        auth_id=LongType(),
        is_fraud=IntegerType(),
        reported_at=TimestampType(),
        received_at=TimestampType(),
    ),
}
