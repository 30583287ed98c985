"""Tests for the feed quality checks, using a small dataset with hand-computed expected results."""

from datetime import date

import pytest

from tellerhouse.quality import queries
from tests.builders import (
    HASH_COLLISION_ROWS,
    write_data_dir,
    make_raw_txn,
    make_records,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows

FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 2)


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("feeds"),
        raw_txns=[
            make_raw_txn("T1"),
            make_raw_txn("T1"),
            make_raw_txn("T2", city=" "),
            make_raw_txn(None, account_id="A9", city="Alpha"),
            make_raw_txn("T2", 2, txn_ts="2026-01-01 10:00:00", status="FAILED"),
            make_raw_txn("T3", 2, txn_ts="2026-01-01", account_id="A9", amount=500),
        ],
        txn_updates=[make_raw_txn("T1", amount=11, channel=None), make_raw_txn("T4")],
        accounts=make_records(
            "account_id customer_id branch_code status balance open_date",
            [
                ("A1", "C1", "B1", "CLOSED", 5, None),
                ("A1", "C9", None, "active", 0, "31/01/2026"),
            ],
        ),
        bank_customers=make_records(
            "customer_id dob_year", [("C1", 2031), ("C2", 1916)]
        ),
        loans=make_records(
            "loan_id status dpd emi outstanding interest_rate",
            [("L1", "ACTIVE", -1, 9, 1000, 12), ("L2", "ACTIVE", 0, 10, 1000, 12)],
        ),
        cards=make_records(
            "card_id status expiry_date", [("K1", "ACTIVE", "2026-01-30")] * 2
        ),
        fraud_labels=make_records("txn_id", [("T4",), ("T9",), (None,)]),
    )


def test_key_audit(spark, feeds):
    assert collect_sorted_rows(queries.feed_key_audit(spark, feeds)) == [
        ("accounts", 2, 0, 1, 1, 1, False),
        ("bank_customers", 2, 0, 2, 0, 0, True),
        ("branches", 0, 0, 0, 0, 0, True),
        ("cards", 2, 0, 1, 1, 0, False),
        ("fraud_labels", 3, 1, 3, 0, 0, True),
        ("loans", 2, 0, 2, 0, 0, True),
        ("raw_txns", 6, 1, 4, 2, 1, False),
        ("txn_updates", 2, 0, 2, 0, 0, True),
    ]


def test_orphan_keys(spark, feeds):
    assert collect_sorted_rows(queries.feed_orphan_keys(spark, feeds)) == [
        ("accounts", "branch_code", "B1", 1),
        ("accounts", "customer_id", "C9", 1),
        ("fraud_labels", "txn_id", "T9", 1),
        ("raw_txns", "account_id", "A9", 2),
    ]


def test_column_profile(spark, feeds):
    profile_df = queries.feed_column_profile(spark, feeds)
    assert profile_df.count() == 24
    assert collect_sorted_rows(
        profile_df.filter("column_name IN ('amount', 'city')")
    ) == [
        (FIRST, "amount", 4, 0, 0, 1, None),
        (FIRST, "city", 4, 2, 1, 2, 5),
        (SECOND, "amount", 2, 0, 0, 2, None),
        (SECOND, "city", 2, 2, 0, 0, None),
    ]


def test_value_drift(spark, feeds):
    drift_df = queries.feed_value_drift(spark, feeds).filter("drift > 0")
    expected_day1 = [
        (FIRST, "amount", 4, 1 / 6, "1e1"),
        (FIRST, "status", 4, 1 / 6, "SUCCESS"),
    ]
    expected_day2 = [
        (SECOND, "amount", 2, 1 / 3, "1e2"),
        (SECOND, "status", 2, 1 / 3, "FAILED"),
    ]
    assert_rows_equal(collect_sorted_rows(drift_df), expected_day1 + expected_day2)


def test_master_data_violations(spark, feeds):
    assert collect_sorted_rows(queries.master_data_violations(spark, feeds)) == [
        ("accounts", "A1", "CLOSED_WITH_BALANCE", 1),
        ("accounts", "A1", "MISCASED_CODE", 1),
        ("accounts", "A1", "UNREADABLE_DATE", 1),
        ("bank_customers", "C1", "IMPLAUSIBLE_AGE", 1),
        ("cards", "K1", "ACTIVE_PAST_EXPIRY", 2),
        ("loans", "L1", "NEGATIVE_ARREARS", 1),
        ("loans", "L1", "NEVER_REPAID", 1),
    ]


def test_duplicate_conflicts_exclude_exact_duplicates(spark, feeds):
    files = "transactions/dt=2026-01-01.csv", "transactions/dt=2026-01-02.csv"
    assert collect_sorted_rows(queries.duplicate_conflicts(spark, feeds)) == [
        ("T2", 2, 2, "status,city", *files)
    ]


def test_detects_conflicts_despite_hash_collision(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        raw_txns=[{**row, "file_name": "a.csv"} for row in HASH_COLLISION_ROWS],
    )
    conflicts_df = queries.duplicate_conflicts(spark, data_dir)
    assert collect_sorted_rows(conflicts_df, "variants", "differing_columns") == [
        (2, "account_id,amount")
    ]
    assert ("raw_txns", 1) in collect_sorted_rows(
        queries.feed_key_audit(spark, data_dir), "feed", "conflicting_keys"
    )


def test_late_arrivals(spark, feeds):
    assert collect_sorted_rows(queries.late_arrivals(spark, feeds)) == [
        (FIRST, 0, 3, 30, 0.75),
        (FIRST, 1, 1, 500, 1.0),
    ]


def test_correction_change_log(spark, feeds):
    expected = [("T1", "amount", "10.00", "11.00"), ("T1", "channel", "UPI", None)]
    assert collect_sorted_rows(queries.correction_change_log(spark, feeds)) == expected
