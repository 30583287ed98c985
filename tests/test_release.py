from itertools import product

import pytest

from tellerhouse.plans import silver
from tellerhouse.plans.release import release_quarantine
from tellerhouse.plans.warehouse import Warehouse
from tellerhouse.sources.versioned import VersionedTable
from tests.builders import make_table_df, make_raw_txn, table
from tests.comparison import collect_sorted_rows


def test_release_retry_is_idempotent_and_matches_full_load(spark, monkeypatch):
    account_rows = [
        ("A1", "C1", "B1"),
        ("A2", "C2", "B1"),
        ("A2", "C3", None),
        ("A2", None, None),
    ]
    txns = [
        ("T1", "A1", 1),
        ("T2", "A2", 2),
        ("T3", "A2", -3),
        ("T4", "A9", 4),
        ("T5", None, 5),
    ]
    feeds = silver.TransactionFeeds(
        table(
            spark,
            "raw_txns",
            [
                make_raw_txn(txn_id, account_id=account, amount=amount)
                for txn_id, account, amount in txns
            ],
        ),
        table(spark, "txn_updates"),
        make_table_df(
            spark, "accounts", "account_id customer_id branch_code", account_rows
        ),
        make_table_df(
            spark,
            "fraud_labels",
            "txn_id is_fraud",
            [("T2", 1), ("T2", 0), ("T3", 1), ("T3", 1)],
        ),
    )
    warehouse = Warehouse.temporary(spark)
    late_accounts_df = feeds.accounts.filter("account_id = 'A2'")
    silver.load_transactions(
        feeds._replace(accounts=feeds.accounts.filter("account_id = 'A1'")), warehouse
    )

    def fail_overwrite(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "overwrite", fail_overwrite)
        release_quarantine(warehouse, late_accounts_df, feeds.fraud_labels, "late")
    with pytest.raises(ValueError, match="Finish the release of late"):
        release_quarantine(warehouse, late_accounts_df, feeds.fraud_labels, "another")

    expected = silver.split_transactions(feeds)
    for _ in range(2):
        released_df, _ = release_quarantine(
            warehouse, late_accounts_df, feeds.fraud_labels, "late"
        )
        assert collect_sorted_rows(released_df, "customer_id", "is_fraud") == [
            *product(["C2", "C3"], [False, True])
        ]
        assert collect_sorted_rows(
            warehouse.silver("transactions").read()
        ) == collect_sorted_rows(expected.silver)
        assert collect_sorted_rows(
            spark.read.parquet(warehouse.quarantine_path)
        ) == collect_sorted_rows(expected.quarantine)
