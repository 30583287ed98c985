from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tellerhouse.schemas import TABLES, TRANSACTIONS
from tellerhouse.session import session_settings
from tellerhouse.sources.feeds import stream_feed
from tellerhouse.sources.ledger import change_feed
from tellerhouse.sources.versioned import VersionedTable
from tellerhouse.streaming import expiring, intake, monitors
from tellerhouse.streaming.jobs import file_stream
from tests.builders import (
    make_ledger_txn,
    make_table_df,
    make_raw_txn,
    make_timestamp,
    table,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def accounts(spark):
    return make_table_df(
        spark,
        "accounts",
        "account_id customer_id",
        [("A1", "C1"), ("A2", "C1"), ("A2", "C2")],
    )


@pytest.fixture
def feed(monkeypatch):
    """Return a helper that runs a micro-batch through a simulated failure and restart.

    The job fails after the table commit, before Spark checkpoints the batch as complete.
    """

    def run_batch_with_restart(job, batch_df):
        batch_df.coalesce(1).write.parquet(f"{job.root}/inbox", mode="append")
        stream_df = file_stream(job.spark, f"{job.root}/inbox", batch_df.schema)
        original_commit = VersionedTable._commit

        def commit_then_fail(*args):
            original_commit(*args)
            raise OSError("stopped")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(VersionedTable, "_commit", commit_then_fail)
            job.run_available(stream_df)
        job.run_available(stream_df)

    return run_batch_with_restart


def test_deduplicates_txn_ids_across_batches(spark, tmp_path, feed):
    job = intake.Deduplication(spark, str(tmp_path))
    feed(
        job,
        table(
            spark,
            "raw_txns",
            [
                make_raw_txn("T1", amount=9),
                make_raw_txn("T1", amount=None),
                make_raw_txn(None),
            ],
        ),
    )
    feed(
        job,
        table(
            spark,
            "raw_txns",
            [
                make_raw_txn("T1", 2),
                make_raw_txn(None, 2, amount=1),
                make_raw_txn("T2", 2),
            ],
        ),
    )
    assert collect_sorted_rows(job.result(), "txn_id", "amount") == [
        (None, 10),
        ("T1", None),
        ("T2", 10),
    ]


def test_job_streams_directly_from_csv_feed(spark, tmp_path):
    job = intake.Deduplication(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "transactions"
    input_dir.mkdir()
    for day, lines in ((1, "T1,first"), (2, "T1,again\nT2,first")):
        (input_dir / f"dt=2026-01-0{day}.csv").write_text(f"header\n{lines}\n")
        job.run_available(stream_feed(spark, str(input_dir), TRANSACTIONS))
    assert collect_sorted_rows(job.result(), "txn_id", "account_id") == [
        ("T1", "first"),
        ("T2", "first"),
    ]


def test_validation_writes_valid_and_quarantined_rows_exactly_once(
    spark, tmp_path, feed, accounts
):
    job = intake.ValidateAndRoute(spark, str(tmp_path), accounts)
    feed(
        job,
        table(
            spark,
            "raw_txns",
            [make_raw_txn("T1", account_id="A2"), make_raw_txn("T2", account_id=None)],
        ),
    )
    assert collect_sorted_rows(job.result(), "txn_id", "customer_id") == [
        ("T1", "C1"),
        ("T1", "C2"),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "txn_id", "bad_reason") == [
        ("T2", "ORPHAN_ACCOUNT")
    ]


def test_streamed_corrections_replace_only_original_rows(spark, tmp_path, feed):
    job = intake.CorrectionMerge(spark, str(tmp_path), batches_per_compaction=1)
    job.store.load_originals(
        table(spark, "raw_txns", [make_raw_txn("T1"), make_raw_txn(None)])
    )
    for _ in range(2):
        feed(
            job,
            table(
                spark,
                "txn_updates",
                [make_raw_txn("T1", amount=1), make_raw_txn(None, amount=2)],
            ),
        )
    assert collect_sorted_rows(job.result(), "txn_id", "amount") == [
        (None, 2),
        (None, 2),
        (None, 10),
        ("T1", 1),
        ("T1", 1),
    ]


def test_fraud_mart_aggregates_late_rows_by_event_date(spark, tmp_path, feed, accounts):
    corrections_df = table(spark, "txn_updates", [make_raw_txn("T2", amount=1)])
    labels_df = make_table_df(spark, "fraud_labels", "txn_id is_fraud", [("T3", 1)])
    job = intake.FraudMart(spark, str(tmp_path), corrections_df, accounts, labels_df)
    feed(job, table(spark, "raw_txns", [make_raw_txn("T1")]))
    duplicate_txn = make_raw_txn("T1", 2)
    corrected_txn = make_raw_txn("T2", 2)
    late_txn = make_raw_txn("T3", 2, txn_ts="2026-01-01")
    feed(job, table(spark, "raw_txns", [duplicate_txn, corrected_txn, late_txn]))
    assert collect_sorted_rows(job.result()) == [
        (date(2026, 1, 1), "UPI", 3, 21, 1, 10, 3333.3)
    ]


def test_preferred_channel_updates_across_batches(spark, tmp_path, feed, accounts):
    job = monitors.CustomerActivity(spark, str(tmp_path), accounts)
    joint_account_txn = make_ledger_txn("T1", 9, account_id="A2")
    feed(
        job,
        table(
            spark,
            "ledger_txns",
            [
                joint_account_txn,
                make_ledger_txn("T2"),
                make_ledger_txn("T3", channel="POS"),
            ],
        ),
    )
    feed(
        job,
        table(
            spark,
            "ledger_txns",
            [
                make_ledger_txn("T4", channel="POS", txn_type="CREDIT"),
                make_ledger_txn(None),
            ],
        ),
    )
    assert collect_sorted_rows(job.result()) == [
        ("C1", 4, 40, 10, "POS", make_timestamp(9)),
        ("C2", 1, 10, 0, "UPI", make_timestamp(9)),
    ]


def test_batch_writes_only_changed_customers(spark, tmp_path):
    accounts_df = make_table_df(
        spark,
        "accounts",
        "account_id customer_id",
        [(f"A{n}", f"C{n}") for n in range(500)],
    )
    job = monitors.CustomerActivity(spark, str(tmp_path), accounts_df)
    for batch_id, num_accounts in enumerate((500, 5)):
        batch_df = table(
            spark,
            "ledger_txns",
            [make_ledger_txn("T", account_id=f"A{n}") for n in range(num_accounts)],
        )
        job.commit(job.transform(batch_df), {"batch_id": batch_id})
    assert job.table.read_written_by(2).count() == 10
    assert collect_sorted_rows(job.result().groupBy("txn_count").count()) == [
        (1, 495),
        (2, 5),
    ]


def test_compaction_limits_append_stream_directory_count(spark, tmp_path):
    job = monitors.DebitBursts(spark, str(tmp_path / "job"), batches_per_compaction=2)
    input_dir = str(tmp_path / "inbox")
    for second in range(5):
        table(spark, "ledger_txns", [make_ledger_txn("T", second)]).coalesce(
            1
        ).write.parquet(input_dir, mode="append")
    job.run_available(
        file_stream(spark, input_dir, TABLES["ledger_txns"], batch_bytes=1)
    )
    assert (
        next(job.table.notes("batch_id")) == 4
        and len(job.table.snapshot().folders) == 2
    )
    assert collect_sorted_rows(job.result()) == [
        ("A1", make_timestamp(0), make_timestamp(4), 5, 50)
    ]


def test_deduplication_state_expires_after_horizon(spark, tmp_path, feed):
    job = expiring.HorizonDeduplication(spark, str(tmp_path))
    initial_txns = [
        make_raw_txn("T0", file_name="a.csv"),
        *[make_raw_txn("T1", day) for day in (1, 1, 3, 4)],
        make_raw_txn(None, 4),
    ]
    feed(job, table(spark, "raw_txns", initial_txns))
    later_txns = [
        make_raw_txn("T1", 4, file_name="transactions/dt=2026-01-04b.csv"),
        make_raw_txn("T1", 6),
        make_raw_txn(None, 6),
    ]
    feed(
        job,
        table(
            spark,
            "raw_txns",
            [
                *later_txns,
                make_raw_txn("T0", 7),
                make_raw_txn("T1", file_name="undated.csv"),
            ],
        ),
    )
    emitted_txns = [(None, 4), ("T0", 7), ("T1", 1), ("T1", 4), ("T1", 7)]
    expected = [
        ("T0", date(1970, 1, 1)),
        *[(txn_id, date(2026, 1, day)) for txn_id, day in emitted_txns],
    ]
    assert_rows_equal(
        collect_sorted_rows(job.result(), "txn_id", "stream_date"), expected
    )


def test_matches_on_time_disputes_in_stream_and_late_disputes_in_catch_up(
    spark, tmp_path
):
    job = expiring.BoundedFraudMatch(spark, str(tmp_path), salts=2)
    table_names = ("card_txns", "card_fraud_labels")

    def process_batch(txns, labels):
        """Process (auth_id, event_day, received_day) tuples, run catch-up and return the state store row count."""
        for name, event_time_col, rows in zip(
            table_names, ("txn_ts", "reported_at"), (txns, labels)
        ):
            records = [
                {
                    "auth_id": auth_id,
                    event_time_col: make_timestamp(days=event_day),
                    "received_at": make_timestamp(days=received_day),
                    "is_fraud": 1,
                }
                for auth_id, event_day, received_day in rows
            ]
            table(spark, name, records).write.parquet(
                str(tmp_path / name), mode="append"
            )
        streams = [
            file_stream(spark, str(tmp_path / name), TABLES[name])
            for name in table_names
        ]
        with session_settings(
            spark,
            {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"},
        ):
            query = job.start(*streams, availableNow=True)
        query.awaitTermination()
        for _ in range(2):
            job.catch_up()
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert (
        process_batch(
            [(1, 0, 0), (2, 0, 0), (3, 0, 0), (9, 5, 5)],
            [(4, 5, 5), (5, 1, 1), (2, 0, 4)],
        )
        == 8
    )
    process_batch([(4, 2, 5), (5, 0, 9)], [(1, 30, 33), (1, 30, 33), (3, 31, 31)])
    assert process_batch([(8, 90, 90)], [(7, 90, 90), (3, 1, 90)]) == 3
    stream_matches = [(1, 30, "STREAM"), (1, 30, "STREAM"), (4, 3, "STREAM")]
    catch_up_matches = [(2, 0, "CATCH_UP"), (3, 1, "CATCH_UP"), (5, 1, "CATCH_UP")]
    assert_rows_equal(
        collect_sorted_rows(job.result(), "auth_id", "delay_days", "matched_in"),
        stream_matches + catch_up_matches,
    )


def test_row_is_assigned_to_four_sliding_windows(spark, tmp_path, feed):
    job = monitors.ChannelHealth(spark, str(tmp_path))
    feed(
        job,
        table(
            spark,
            "ledger_txns",
            [
                make_ledger_txn("T1", 900, channel=None),
                make_ledger_txn("T2", txn_ts=None),
            ],
        ),
    )
    feed(
        job,
        table(
            spark,
            "ledger_txns",
            [make_ledger_txn("T3", 899, channel=None, status="FAILED")],
        ),
    )
    shared_windows = [(make_timestamp(start), 2, 0.5) for start in (-1800, -900, 0)]
    expected = [
        (make_timestamp(-2700), 1, 1.0),
        *shared_windows,
        (make_timestamp(900), 1, 0.0),
    ]
    assert (
        collect_sorted_rows(job.result(), "window_start", "attempts", "failure_rate")
        == expected
    )


def test_late_debit_merges_two_sessions(spark, tmp_path, feed):
    job = monitors.DebitBursts(spark, str(tmp_path))
    feed(
        job,
        table(
            spark,
            "ledger_txns",
            [make_ledger_txn("T", second) for second in (0, 0, 600, 1800, 2401)],
        ),
    )
    assert collect_sorted_rows(job.result()) == [
        ("A1", make_timestamp(0), make_timestamp(600), 3, 30)
    ]
    feed(job, table(spark, "ledger_txns", [make_ledger_txn("T", 1200, amount=None)]))
    assert collect_sorted_rows(job.result()) == [
        ("A1", make_timestamp(0), make_timestamp(1800), 5, 40)
    ]


def test_handles_retraction_arriving_before_insert(spark, tmp_path, feed):
    removed_txns = [
        make_ledger_txn("T1", removed_snapshot_id=2),
        make_ledger_txn("T2", channel="POS", removed_snapshot_id=2),
    ]
    changes_df = change_feed(
        table(spark, "ledger_txns", [*removed_txns, make_ledger_txn("T3", amount=None)])
    )
    job = monitors.SpendFromChanges(spark, str(tmp_path))
    for sign in (-1, 1):
        feed(job, changes_df.filter(changes_df["sign"] == sign))
    assert collect_sorted_rows(job.result()) == [(date(2025, 10, 1), "UPI", 1, None)]


def test_fraud_label_join_handles_either_arrival_order(spark, tmp_path):
    job = monitors.FraudLabelMatch(spark, str(tmp_path))
    early_labels = [
        ("T2", 1, "2025-10-31"),
        ("T2", 1, "2025-11-01"),
        (None, 1, "2025-10-02"),
    ]
    late_labels = [("T1", 1, "2025-10-01")] * 2 + [
        ("T1", 1, "2025-09-30"),
        ("T1", 0, "2025-10-02"),
    ]
    batches = [
        ([make_ledger_txn("T1")], early_labels),
        ([make_ledger_txn("T2"), make_ledger_txn(None)], late_labels),
    ]
    for txns, labels in batches:
        table(spark, "ledger_txns", txns).write.parquet(
            str(tmp_path / "ledger_txns"), mode="append"
        )
        labels_df = make_table_df(
            spark, "fraud_labels", "txn_id is_fraud reported_date", labels
        )
        labels_df.write.parquet(str(tmp_path / "fraud_labels"), mode="append")
        job.run_available(
            *[
                file_stream(spark, str(tmp_path / n), TABLES[n])
                for n in ("ledger_txns", "fraud_labels")
            ]
        )
    assert collect_sorted_rows(job.result(), "txn_id", "delay_days") == [
        ("T1", 0),
        ("T1", 0),
        ("T2", 30),
    ]


def test_running_job_ingests_new_files(spark, tmp_path):
    job = intake.BronzeIngest(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(
        file_stream(spark, str(input_dir), TABLES["raw_txns"], batch_bytes=2**20)
    )
    try:
        for row in (make_raw_txn("T1"), make_raw_txn("T1", file_name="resend.csv")):
            table(spark, "raw_txns", [row]).write.parquet(str(input_dir), mode="append")
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(job.result(), "txn_id", "ingest_date") == [
        ("T1", None),
        ("T1", date(2026, 1, 1)),
    ]
    assert Path(job.root, "bronze", "ingest_date=2026-01-01").is_dir()
