"""Deliberately corrupted copies of the sample tables, used as synthetic test data.

A third of all transactions are skewed to one account, and nulls, duplicate rows and duplicate keys are injected.
Extra rows are sampled from a small set of the rules' boundary values, so that ties and near misses are common.
"""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tellerhouse.schemas import TABLES
from tellerhouse.sources.tables import table_path

NON_NULL_COLUMNS = {"file_name", "extract_date", "added_snapshot_id"}
BOUNDARY_ROW_COUNTS = {
    "raw_txns": 700,
    "txn_updates": 90,
    "accounts": 34,
    "bank_customers": 30,
    "loans": 120,
    "loan_extracts": 260,
    "cards": 40,
    "fraud_labels": 70,
    "branches": 7,
    "ledger_txns": 2200,
    "fx_rates": 200,
    "card_txns": 900,
    "card_fraud_labels": 900,
}


def _ids(prefix: str, count: int) -> list[str]:
    """Generate IDs, including case and padding variants and two that sort differently by UTF-16 and code point."""
    edge_case_ids = [
        f"{prefix.lower()}1",
        f"{prefix}1 ",
        "",
        f"{prefix}\U0001f600",
        f"{prefix}￮",
    ]
    return [f"{prefix}{number}" for number in range(count)] + edge_case_ids


AMOUNTS = [
    *map(Decimal, "0 0.01 -5 -0.5 9 10 10 10 100 20000 200000 999999.99".split())
] * 50 + [Decimal(6 * 10**15)]
DATES = [
    "2025-07-31",
    "2025-08-01",
    "2025-10-01",
    "2025-10-31",
    "2025-11-01",
    "2025-11-02",
    "2025-02-30",
    "2025-1-5",
]
LOCAL_MIDNIGHT = datetime(2025, 9, 30, 18, 30, tzinfo=timezone.utc)
TIMESTAMPS = [
    LOCAL_MIDNIGHT + timedelta(days, seconds, microseconds)
    for days in (0, 0, 0, 26, 31, 32, 61, 91, 92)
    for seconds in (-60, 0, 60, 600, 1200, 1800, 3600, 7200, 86_400)
    for microseconds in (-1, 0, 0, 0, 1)
]
VALUES_BY_COLUMN = {
    "txn_id": _ids("T", 260),
    "account_id": _ids("AC", 22),
    "customer_id": _ids("C", 25),
    "loan_id": _ids("L", 40),
    "card_id": _ids("K", 30),
    "device_id": _ids("D", 20_000),
    "counterparty_account": _ids("AC", 22) + ["MX1", "MX2"] * 10,
    "branch_code": ["B1", "B2", "b1", "UNKNOWN", ""],
    "channel": [
        "UPI",
        "UPI",
        "POS",
        "ATM",
        "ECOM",
        " upi ",
        "",
        "  ",
        "UPI\t",
        "NONE",
        "é",
    ],
    "txn_type": ["DEBIT"] * 4 + ["CREDIT"] * 2 + ["FEE", "debit"],
    "txn_ts": [
        "2026-01-01",
        "2026-01-02T01:00:00+05:30",
        "2026-01-31T23:00:00-02:00",
        "2026-01-08 00:00:00",
        "N/A",
    ],
    "file_name": [
        "0resend.csv",
        "a/dt=2026-01-28.csv",
        "t/dt=2026-01-15.csv",
        "t/dt=2026-02-30.csv",
    ],
    "dob_year": [0, 1966, 1967, 2001, 2002, 2008, 2009, 2031],
    "auth_id": list(range(150)),
    "currency": ["INR"] * 4 + ["USD", "EUR", "usd", "CHF"],
    "inr_per_unit": [*map(Decimal, ("-1", "0", "0.5", "83.123455"))],
    "rate_date": [
        date(2025, 9, 30),
        date(2025, 10, 1),
        date(2025, 11, 1),
        date(2025, 11, 2),
    ],
    "dpd": [-1, 0, 0, 0, 1, 30, 31, 60, 61, 90, 91],
    "interest_rate": [*map(Decimal, ("-1", "0", "7.77", "12"))],
    "extract_date": [
        date(2025, 7, 31),
        date(2025, 8, 31),
        date(2025, 11, 30),
        date(2025, 12, 31),
    ],
}
UNKNOWN_SNAPSHOT_ID = 404


def _get_boundary_values(field: pa.Field, sample: pa.Table) -> list:
    if pa.types.is_timestamp(field.type):
        return TIMESTAMPS
    if field.name in VALUES_BY_COLUMN:
        return VALUES_BY_COLUMN[field.name]
    if pa.types.is_decimal(field.type):
        return AMOUNTS
    if field.name.endswith("_date"):
        return DATES
    sample_values = sample[field.name].to_pylist()
    edge_cases = (
        [UNKNOWN_SNAPSHOT_ID]
        if field.name.endswith("snapshot_id")
        else [""] * pa.types.is_string(field.type)
    )
    return sample_values + edge_cases * (len(sample_values) // 20)


def _build_edge_case_table(name: str, sample: pa.Table, rng: random.Random) -> pa.Table:
    rows, key_column = sample.to_pylist(), sample.column_names[0]
    if "txn_ts" in sample.column_names:
        for row in rng.sample(rows, len(rows) // 3):
            row["account_id"] = "AC0000000001"
    choices = {
        field.name: _get_boundary_values(field, sample) for field in sample.schema
    }
    rows += [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(BOUNDARY_ROW_COUNTS[name])
    ]
    rows += [dict(row) for row in rng.sample(rows, len(rows) // 20)]
    rows += [
        {**row, key_column: rng.choice(rows)[key_column]}
        for row in rng.sample(rows, len(rows) // 30)
    ]
    for row in rows:
        row.update(
            {
                column: None
                for column in row
                if column not in NON_NULL_COLUMNS and rng.random() < 0.02
            }
        )
    return pa.Table.from_pylist(rows, sample.schema)


def write_edge_case_tables(sample_dir: str, data_dir: str) -> None:
    """Copy the sample tables to ``data_dir``, injecting edge cases into those in ``BOUNDARY_ROW_COUNTS``."""
    rng = random.Random(1)
    for name in TABLES:
        sample = pq.read_table(table_path(sample_dir, name))
        pq.write_table(
            (
                _build_edge_case_table(name, sample, rng)
                if name in BOUNDARY_ROW_COUNTS
                else sample
            ),
            table_path(data_dir, name),
        )
