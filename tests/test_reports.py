from datetime import date
from decimal import Decimal

import pytest

from tellerhouse.plans import history, reports
from tellerhouse.sources.ledger import Ledger
from tellerhouse.sources.tables import table_path
from tellerhouse.sources.versioned import UnknownSnapshot
from tests.builders import make_ledger_txn, make_table_df, make_timestamp, table
from tests.comparison import collect_sorted_rows

OLDEST, MERGE, LATEST, UNLISTED = 30, 10, 20, 99


def make_txn_version(txn_id, added_snapshot, removed_snapshot=None, **fields):
    return make_ledger_txn(
        txn_id,
        added_snapshot_id=added_snapshot,
        removed_snapshot_id=removed_snapshot,
        **fields
    )


@pytest.fixture
def ledger(spark):
    row_versions = [
        make_txn_version("kept", OLDEST),
        make_txn_version("repriced", OLDEST, MERGE),
        make_txn_version("repriced", MERGE, amount=15),
        make_txn_version("rewritten", OLDEST, MERGE),
        make_txn_version("rewritten", MERGE),
        make_txn_version(None, OLDEST, LATEST, channel=None),
        make_txn_version("late", LATEST, UNLISTED, channel="POS"),
        make_txn_version("never committed", UNLISTED),
        make_txn_version("removed before added", LATEST, MERGE),
    ]
    commits = [
        (OLDEST, make_timestamp(1), "append"),
        (LATEST, make_timestamp(2), "delete"),
        (MERGE, make_timestamp(2), "overwrite"),
    ]
    snapshots_df = make_table_df(
        spark, "ledger_snapshots", "snapshot_id committed_at operation", commits
    )
    return Ledger(table(spark, "ledger_txns", row_versions), snapshots_df)


def test_time_travel(ledger):
    assert ledger.snapshot_ids == [OLDEST, MERGE, LATEST]
    snapshot_rows = collect_sorted_rows(ledger.as_of(MERGE), "txn_id", "amount")
    assert snapshot_rows == [
        (None, 10),
        ("kept", 10),
        ("repriced", 15),
        ("rewritten", 10),
    ]
    with pytest.raises(UnknownSnapshot, match="Snapshot 99"):
        ledger.as_of(UNLISTED)


def test_history_counts_only_rows_visible_in_a_snapshot(ledger):
    counts = collect_sorted_rows(
        history.snapshot_history(ledger),
        "commit_no",
        "added_rows",
        "removed_rows",
        "total_rows",
    )
    assert counts == [(1, 4, 0, 4), (2, 2, 3, 4), (3, 2, 1, 4)]


def test_snapshot_diff_ignores_unchanged_rewritten_rows(ledger):
    diff_df = history.snapshot_diff(ledger, OLDEST, LATEST)
    changes = collect_sorted_rows(
        diff_df, "txn_id", "change_type", "old_amount", "new_amount"
    )
    assert changes == [
        (None, "DELETE", 10, None),
        ("late", "INSERT", None, 10),
        ("repriced", "UPDATE", 10, 15),
    ]


def test_snapshot_diff_detects_removed_duplicate(spark, ledger):
    rows = [
        make_txn_version("T", OLDEST),
        make_txn_version("T", OLDEST, MERGE),
        make_txn_version("U", OLDEST, MERGE, city="x"),
    ]
    updated_ledger = Ledger(
        table(
            spark, "ledger_txns", [*rows, make_txn_version("U", MERGE, device_id="x")]
        ),
        ledger.snapshots,
    )
    changes = collect_sorted_rows(
        history.snapshot_diff(updated_ledger, OLDEST, LATEST),
        "txn_id",
        "change_type",
        "old_rows",
        "new_rows",
    )
    assert changes == [("T", "UPDATE", 2, 1), ("U", "UPDATE", 1, 1)]


def test_spend_restatement(ledger):
    txn_date = date(2025, 10, 1)
    expected = [
        (txn_date, None, OLDEST, 1, 10, 0, 0),
        (txn_date, "UPI", OLDEST, 3, 30, 3, 35),
    ]
    assert collect_sorted_rows(history.spend_restatement(ledger)) == expected


def test_top_cities_breaks_ties_by_name_and_exports_single_csv(spark, tmp_path):
    city_amounts = [
        ("B", 5),
        ("A", 5),
        (None, 5),
        ("No amounts", None),
        (' "Port", East', "3.00"),
        (' "Port", East', "3.01"),
    ]
    spend_df = reports.city_spend(
        table(
            spark,
            "ledger_txns",
            [make_ledger_txn("T", city=c, amount=a) for c, a in city_amounts],
        )
    )
    exported_df = reports.export_top_cities(spend_df, str(tmp_path), count=3)
    (csv_file,) = tmp_path.glob("top_cities_csv/*.csv")
    assert csv_file.read_text().splitlines() == [
        "city,txn_count,total_amount,avg_amount",
        '" ""Port"", East",2,6.01,3.01',
        ",1,5.00,5.00",
        "A,1,5.00,5.00",
    ]
    assert collect_sorted_rows(exported_df) == collect_sorted_rows(
        reports.top_cities(spend_df, 3)
    )


def test_reporting_job_is_idempotent(spark, ledger, tmp_path):
    published_dir = str(tmp_path / "published")
    output_dir = str(tmp_path / "published reports")
    ledger.row_versions.write.parquet(table_path(published_dir, "ledger_txns"))
    ledger.snapshots.write.parquet(table_path(published_dir, "ledger_snapshots"))
    for _ in range(2):
        summary = collect_sorted_rows(
            reports.run_spend_reports(spark, published_dir, output_dir)
        )
        assert summary == [(3, OLDEST, 4, 4, 1, Decimal(45), 1, Decimal(45))]


def test_reporting_job_validates_input_and_output_paths(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not a published warehouse"):
        reports.run_spend_reports(
            spark, str(tmp_path / "missing"), str(tmp_path / "reports")
        )
    with pytest.raises(ValueError, match="must lie apart"):
        reports.run_spend_reports(
            spark,
            str(tmp_path / "published"),
            str(tmp_path / "other/../published/reports"),
        )
