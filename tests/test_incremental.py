from datetime import date

import pyarrow.parquet as pq
import pytest

from tellerhouse.plans import gold, loan_versions, silver
from tellerhouse.plans.bronze import RawFolder
from tellerhouse.plans.incremental import (
    IncrementalLoad,
    load_new_files,
    diff_fraud_marts,
)
from tellerhouse.plans.upsert import TransactionStore
from tellerhouse.sources.versioned import VersionedTable
from tests.builders import make_table_df, make_raw_txn, table
from tests.comparison import collect_sorted_rows


@pytest.fixture
def load(spark, tmp_path):
    accounts_df = make_table_df(
        spark, "accounts", "account_id customer_id", [("A1", "C1")]
    )
    return IncrementalLoad(
        str(tmp_path),
        accounts_df,
        make_table_df(spark, "fraud_labels", "txn_id is_fraud", [("T1", 1)]),
    )


def assert_equals_rebuild(spark, load, raw_txns, txn_updates):
    input_dfs = table(spark, "raw_txns", raw_txns), table(
        spark, "txn_updates", txn_updates
    )
    rebuilt = silver.split_transactions(
        silver.TransactionFeeds(*input_dfs, load.accounts, load.fraud_labels)
    )
    assert collect_sorted_rows(load.silver.read()) == collect_sorted_rows(
        rebuilt.silver
    )
    assert collect_sorted_rows(
        load.quarantine.read(), *silver.QUARANTINE_COLUMNS
    ) == collect_sorted_rows(rebuilt.quarantine)


def test_incremental_load_matches_full_rebuild(spark, load):
    day2_txns = [
        make_raw_txn("T1", 2, amount=-1),
        make_raw_txn("T2", 2),
        make_raw_txn("T3", 2),
        make_raw_txn(None, 2),
    ]
    load.add_transactions(table(spark, "raw_txns", day2_txns))

    corrections = [
        make_raw_txn("T3", 9, amount=-3),
        make_raw_txn("T4", 9),
        make_raw_txn(None, 9),
    ]
    assert load.add_corrections(table(spark, "txn_updates", corrections), "corrections")
    assert_equals_rebuild(spark, load, day2_txns, corrections)

    resent_txns = [
        make_raw_txn("T1", 3),
        make_raw_txn("T4", 3),
        make_raw_txn("T5", 3, txn_ts="2026-01-02"),
    ]
    late_txns = [
        make_raw_txn("T2", 1, account_id="A9"),
        make_raw_txn("T3", 1),
        make_raw_txn(None, 1),
    ]
    all_txns = day2_txns + resent_txns + late_txns
    assert load.add_transactions(table(spark, "raw_txns", all_txns)) == 2
    assert_equals_rebuild(spark, load, all_txns, corrections)

    assert load.add_transactions(table(spark, "raw_txns", all_txns)) == 0
    assert not load.add_corrections(
        table(spark, "txn_updates", corrections), "corrections"
    )
    assert load.silver.table.snapshot_ids() == [1, 2, 3]


def test_next_load_recovers_from_failure_between_table_writes(spark, load, monkeypatch):
    original_append = VersionedTable.append

    def fail_on_quarantine_append(self, *args):
        if self == load.quarantine.table:
            raise OSError("stopped")
        return original_append(self, *args)

    first_batch = [make_raw_txn("T1"), make_raw_txn("T2", amount=-1)]
    second_batch = [make_raw_txn("T2", 2), make_raw_txn("T3", 2)]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "append", fail_on_quarantine_append)
        load.add_transactions(table(spark, "raw_txns", first_batch))
    load.add_transactions(table(spark, "raw_txns", first_batch + second_batch))
    assert_equals_rebuild(spark, load, first_batch + second_batch, [])


def test_reads_only_new_files_from_raw_folder(spark, tmp_path):
    raw_dir = tmp_path / "raw feeds"
    root = str(tmp_path / "tables")
    (raw_dir / "transactions").mkdir(parents=True)

    def write_and_load(filename, *rows):
        (raw_dir / filename).write_text("\n".join(["header", *rows]))
        return collect_sorted_rows(
            load_new_files(spark, RawFolder(str(raw_dir)), root),
            "txn_count",
            "txn_amount",
            "fraud_count",
        )

    def make_csv_row(txn_id, amount):
        return f"{txn_id},A1,2026-01-01,{amount},INR,UPI,,DEBIT,,SUCCESS"

    (raw_dir / "accounts.csv").write_text("header\nA1,C1")
    (raw_dir / "fraud_labels.csv").write_text("header\nT2,1")
    assert write_and_load("transactions/dt=2026-01-01.csv", make_csv_row("T1", 1)) == [
        (1, 1, 0)
    ]
    assert write_and_load(
        "transactions/dt=2026-01-02.csv", make_csv_row("T1", 999), make_csv_row("T2", 2)
    ) == [(2, 3, 1)]
    assert write_and_load("txn_updates.csv", make_csv_row("T1", 5)) == [(2, 7, 1)]
    assert write_and_load(
        "transactions/dt=2026-01-01.csv", make_csv_row("never read", 100)
    ) == [(2, 7, 1)]


def test_small_update_across_all_dates_has_low_write_amplification(
    spark, load, tmp_path
):
    def count_rows_on_disk(subdir):
        return sum(
            pq.read_metadata(path).num_rows
            for path in (tmp_path / subdir).rglob("*.parquet")
        )

    originals_df = table(
        spark, "raw_txns", [make_raw_txn(f"T{i}", 1 + i // 100) for i in range(3000)]
    )
    corrections_df = table(
        spark,
        "txn_updates",
        [make_raw_txn(f"T{day}00", day + 1, amount=1) for day in range(30)],
    )
    store = TransactionStore(spark, str(tmp_path / "store"))
    store.load_originals(originals_df)
    store.upsert(corrections_df, "corrections")
    assert 3000 < count_rows_on_disk("store") <= 3060

    load.add_transactions(originals_df)
    load.refresh_fraud_mart()
    initial_row_count = count_rows_on_disk("")
    load.add_corrections(corrections_df, "corrections")
    assert collect_sorted_rows(load.refresh_fraud_mart()) == collect_sorted_rows(
        gold.channel_fraud_daily(load.silver.read())
    )
    assert (
        count_rows_on_disk("") - initial_row_count < 150
        and count_rows_on_disk("staged") == 0
    )


def test_backfill_resets_sum_to_null_when_all_amounts_are_retracted(spark, load):
    load.add_transactions(
        table(spark, "raw_txns", [make_raw_txn("T1"), make_raw_txn("T2", amount=None)])
    )
    load.refresh_fraud_mart()
    load.add_corrections(
        table(spark, "txn_updates", [make_raw_txn("T1", status="FAILED")]),
        "corrections",
    )
    load.silver.compact()
    assert collect_sorted_rows(load.refresh_fraud_mart()) == [
        (date(2026, 1, 1), "UPI", 1, None, 0, 0, 0.0)
    ]


def test_backfill_rewrites_only_affected_date_partitions(spark, load):
    originals = [
        make_raw_txn("T1"),
        make_raw_txn("T2", 2),
        make_raw_txn("T3", txn_ts="N/A"),
    ]
    load.add_transactions(table(spark, "raw_txns", originals))
    published_df = load.refresh_fraud_mart()
    load.add_corrections(
        table(spark, "txn_updates", [make_raw_txn("T1", 5), make_raw_txn("T3", 5)]),
        "corrections",
    )
    load.refresh_fraud_mart()
    backfilled_df = load.refresh_fraud_mart()
    totals_table = load.fraud_totals

    assert totals_table.snapshot_ids() == [1, 2]
    assert (
        totals_table.read(1, ["2026-01-02"]).inputFiles()
        == totals_table.read(2, ["2026-01-02"]).inputFiles()
        != []
    )
    assert collect_sorted_rows(backfilled_df) == collect_sorted_rows(
        gold.channel_fraud_daily(load.silver.read())
    )
    assert collect_sorted_rows(diff_fraud_marts(published_df, backfilled_df)) == [
        (None, "UPI", 1, None, 10, None, 0, None),
        (date(2026, 1, 1), "UPI", 1, None, 10, None, 1, None),
        (date(2026, 1, 5), "UPI", None, 2, None, 20, None, 1),
    ]


@pytest.fixture
def store(spark, tmp_path):
    txn_store = TransactionStore(spark, str(tmp_path))
    txn_store.load_originals(
        table(
            spark,
            "raw_txns",
            [make_raw_txn("T1"), make_raw_txn("T1", 2), make_raw_txn(None)],
        )
    )
    return txn_store


def read_store_rows(store, version=None):
    return collect_sorted_rows(store.read(version), "txn_id", "amount", "record_source")


def test_upsert_is_idempotent_per_corrections_file(spark, store):
    older_corrections = [
        make_raw_txn("T1", amount=1),
        make_raw_txn("T1", amount=1),
        make_raw_txn(None, amount=2),
    ]
    assert store.upsert(table(spark, "txn_updates", older_corrections), "older")
    assert read_store_rows(store).count(("T1", 1, "CORRECTION")) == 2
    assert store.upsert(
        table(spark, "txn_updates", [make_raw_txn("T1", amount=None)]), "newer"
    )
    assert not store.upsert(
        table(spark, "txn_updates", older_corrections[::-1]), "older"
    )
    assert read_store_rows(store) == [
        (None, 2, "CORRECTION"),
        (None, 10, "ORIGINAL"),
        ("T1", None, "CORRECTION"),
    ]
    assert read_store_rows(store, 1) == [(None, 10, "ORIGINAL"), ("T1", 10, "ORIGINAL")]


def test_compaction_reduces_stored_rows_without_changing_results(spark, store):
    for amount in (1, 2):
        store.supersede_originals(
            table(spark, "txn_updates", [make_raw_txn("T1", 3, amount=amount)])
        )
    expected = [
        (None, 10, "ORIGINAL"),
        ("T1", 1, "CORRECTION"),
        ("T1", 2, "CORRECTION"),
    ]
    assert read_store_rows(store) == expected and store.table.read().count() == 5
    store.rows.compact(withdrawn_share=0.5)
    assert store.table.read().count() == 5
    store.rows.compact(withdrawn_share=0.2)
    assert read_store_rows(store) == expected and store.table.read().count() == 3


def test_each_extract_creates_one_version(spark, tmp_path):
    july = date(2025, 7, 31)
    august = date(2025, 8, 31)
    rows = [
        (august, 91, "CLOSED", None),
        (july, 91, None, 5),
        (july, 91, None, 5),
        (july, 90, "ACTIVE", 1),
    ]
    extracts_df = make_table_df(
        spark, "loan_extracts", "extract_date dpd status outstanding", rows
    )
    loans_table = VersionedTable(spark, str(tmp_path))
    for _ in range(2):
        loan_versions.load_extracts(extracts_df, loans_table)
    first_version, second_version = collect_sorted_rows(
        loan_versions.summarize_versions(loans_table)
    )
    assert (first_version[:-1], second_version[:-1]) == (
        (1, july, 3, 2, 11),
        (2, august, 1, 0, 0),
    )
    assert first_version[-1] <= second_version[-1]
