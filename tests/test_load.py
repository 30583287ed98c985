"""End-to-end load tests on a small bank dataset with hand-computed expected marts."""

import gzip
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tellerhouse import cli
from tellerhouse.plans import audit, bronze, gold, silver
from tellerhouse.plans.bronze import FEED_LOCATIONS, RawFolder
from tellerhouse.plans.refresh import full_refresh
from tellerhouse.plans.warehouse import Warehouse
from tellerhouse.schemas import FEEDS
from tests.builders import make_table_df, make_raw_txn, make_df, table
from tests.comparison import assert_rows_equal, collect_sorted_rows

DAY = date(2026, 1, 1)
TXN_HEADER = "txn_id account_id txn_ts amount channel txn_type status"
FIRST_DELIVERY = [
    ("T1", "A1", "2026-01-01 10:00:00", 100, " upi ", "DEBIT", "SUCCESS"),
    ("T2", "A1", "2026-01-01 11:00:00", -50, "POS", "CREDIT", "PENDING"),
    ("T3", "A9", "2026-01-01 12:00:00", -1, "ATM", "DEBIT", "SUCCESS"),
    ("T4", "A5", "2026-01-01 13:00:00", 5, "ATM", "DEBIT", "SUCCESS"),
    ("T5", "A2", "not-a-time", "", "", "DEBIT", "SUCCESS"),
    ("T6", "A2", "2026-01-01 14:00:00", 0, "UPI", "DEBIT", "SUCCESS"),
    ("T7", "A1", "2026-01-01 15:00:00", 70, "UPI", "DEBIT", "FAILED"),
]
RESENT_ROWS = [("T1", "A1", "2026-01-01 10:00:00", 1, " upi ", "DEBIT", "FAILED")]
OTHER_FEEDS = {
    "txn_updates": (
        TXN_HEADER,
        ("T2", "A1", "2026-01-01 11:00:00", 50, "POS", "CREDIT", "SUCCESS"),
        ("T8", "A6", "2026-01-01 16:00:00", 30, "UPI", "DEBIT", "SUCCESS"),
    ),
    "bank_customers": (
        "customer_id dob_year kyc_status segment",
        ("C1", 2002, "VERIFIED", "RETAIL"),
        ("C2", 2001, "VERIFIED", "RETAIL"),
        ("C3", 2010, "PENDING", "WEALTH"),
        ("C4", "", "", "RETAIL"),
        ("C5", 1967, "VERIFIED", "WEALTH"),
    ),
    "accounts": (
        "account_id customer_id status balance",
        ("A1", "C1", "ACTIVE", 1_000_000),
        ("A2", "C2", "DORMANT", 200_000),
        ("A3", "C2", "", 900_000),
        ("A4", "C4", "CLOSED", 5_000_000),
        ("A5", "", "ACTIVE", 10),
        ("A6", "C5", "ACTIVE", 0),
    ),
    "loans": (
        "loan_id customer_id product emi outstanding dpd status",
        ("L1", "C2", "HOME", 10, 600, 90, "ACTIVE"),
        ("L2", "C5", "HOME", 20, 300, 91, "ACTIVE"),
        ("L3", "C2", "HOME", 5, 100, "", "ACTIVE"),
        ("L4", "C1", "AUTO", 1, 0, 0, "ACTIVE"),
        ("L5", "C4", "AUTO", 9, 999, 200, "CLOSED"),
    ),
    "cards": (
        "card_id customer_id status",
        ("K1", "C1", "ACTIVE"),
        ("K2", "C2", "BLOCKED"),
    ),
    "fraud_labels": ("txn_id is_fraud", ("T1", 1), ("T6", 0), ("T7", 1)),
    "branches": ("branch_code",),
}


def write_feed(path, feed, header, *rows):
    records = [dict(zip(header.split(), row, strict=True)) for row in rows]
    lines = [
        FEEDS[feed].names,
        *[
            [str(record.get(name, "")) for name in FEEDS[feed].names]
            for record in records
        ],
    ]
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(",".join(fields) + "\n" for fields in lines))


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    raw_dir = tmp_path_factory.mktemp("raw")
    write_feed(
        raw_dir / "transactions/dt=2026-01-01.csv",
        "raw_txns",
        TXN_HEADER,
        *FIRST_DELIVERY,
    )
    write_feed(
        raw_dir / "transactions/dt=2026-01-02.csv", "raw_txns", TXN_HEADER, *RESENT_ROWS
    )
    for feed, content in OTHER_FEEDS.items():
        write_feed(raw_dir / FEED_LOCATIONS[feed], feed, *content)
    return RawFolder(str(raw_dir))


@pytest.fixture(scope="module")
def warehouse(spark, raw):
    """Return a warehouse refreshed twice, so every test using it also checks idempotency."""
    temp_warehouse = Warehouse.temporary(spark)
    first_run, second_run = (
        collect_sorted_rows(full_refresh(raw, temp_warehouse)) for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == 15
    assert {("bronze", "branches", 0, None), ("silver", "transactions", 6, 250)} < set(
        first_run
    )
    return temp_warehouse


def read_mart(warehouse, name):
    return warehouse.spark.table(f"{warehouse.namespace('gold')}.{name}")


def test_negative_amount_takes_precedence_as_reject_reason(spark, warehouse):
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(warehouse.quarantine_path), "txn_id", "bad_reason"
    )
    assert rejected_rows == [("T3", "NEGATIVE_AMOUNT"), ("T4", "ORPHAN_ACCOUNT")]


@pytest.mark.parametrize("version", [1, 2])
def test_silver_transactions(warehouse, version):
    columns = (
        "txn_id",
        "customer_id",
        "posting_date",
        "amount",
        "channel",
        "is_fraud",
        "record_source",
    )
    assert collect_sorted_rows(
        warehouse.silver("transactions").read(version), *columns
    ) == [
        ("T1", "C1", DAY, 100, "UPI", True, "ORIGINAL"),
        ("T2", "C1", DAY, 50, "POS", False, "CORRECTION"),
        ("T5", "C2", None, None, None, False, "ORIGINAL"),
        ("T6", "C2", DAY, 0, "UPI", False, "ORIGINAL"),
        ("T7", "C1", DAY, 70, "UPI", True, "ORIGINAL"),
        ("T8", "C5", DAY, 30, "UPI", False, "CORRECTION"),
    ]


def test_customer_profiles(warehouse):
    assert collect_sorted_rows(
        read_mart(warehouse, "customer_profile").drop(
            "segment", "risk_rating", "kyc_status"
        )
    ) == [
        (
            "C1",
            "18-24",
            1,
            1_000_000,
            2,
            100,
            50,
            "POS",
            1,
            0,
            1,
            0,
            1,
            2,
            "PLATINUM",
            True,
        ),
        (
            "C2",
            "25-34",
            2,
            200_000,
            2,
            0,
            0,
            "NONE",
            2,
            700,
            15,
            90,
            0,
            0,
            "GOLD",
            False,
        ),
        ("C3", "60+", 0, 0, 0, 0, 0, "NONE", 0, 0, 0, None, 0, 0, "NO_ACCOUNT", True),
        ("C4", "60+", 1, 0, 0, 0, 0, "NONE", 0, 0, 0, None, 0, 0, "SILVER", None),
        ("C5", "45-59", 1, 0, 1, 30, 0, "UPI", 1, 300, 20, 91, 0, 0, "PLATINUM", True),
    ]


def test_loan_portfolio(warehouse):
    assert collect_sorted_rows(read_mart(warehouse, "loan_portfolio")) == [
        ("AUTO", None, 0, 0, 0, 0),
        ("AUTO", "NPA", 0, 0, 0, 0),
        ("AUTO", "SMA-2", 0, 0, 0, 0),
        ("AUTO", "STANDARD", 1, 0, 0, 0),
        ("HOME", None, 0, 0, 0, 30),
        ("HOME", "NPA", 1, 300, 30, 30),
        ("HOME", "SMA-2", 1, 600, 60, 30),
        ("HOME", "STANDARD", 0, 0, 0, 30),
    ]


def test_portfolio_shares_are_correct_when_sums_overflow_money_type(spark):
    rows = [
        ("HOME", 0),
        ("HOME", 91),
        ("AUTO", 0),
        ("AUTO", 0),
        ("AUTO", 0),
        ("AUTO", 91),
    ]
    loans_df = make_table_df(
        spark,
        "loans",
        "product dpd outstanding status",
        [(*row, 6 * 10**15, "ACTIVE") for row in rows],
    )
    assert collect_sorted_rows(
        gold.loan_portfolio(silver.with_asset_class(loans_df)).drop("loan_count")
    ) == [
        ("AUTO", "NPA", 6 * 10**15, 25, 25),
        ("AUTO", "STANDARD", 0, 75, 25),
        ("HOME", "NPA", 6 * 10**15, 50, 50),
        ("HOME", "STANDARD", 6 * 10**15, 50, 50),
    ]


def test_silver_data_files_exclude_rejected_rows(spark, warehouse):
    stored_df = spark.read.parquet(f"{warehouse.silver('transactions').path}/data")
    assert (
        stored_df.count() == 12 and stored_df.filter("txn_id IN ('T3', 'T4')").isEmpty()
    )


def test_fraud_mart_counts_only_successful_fraud(warehouse):
    assert collect_sorted_rows(read_mart(warehouse, "channel_fraud_daily")) == [
        (None, None, 1, None, 0, 0, 0.0),
        (DAY, "POS", 1, 50, 0, 0, 0.0),
        (DAY, "UPI", 3, 130, 1, 100, 3333.3),
    ]


def test_fraud_rate_is_rounded_in_double_precision(spark):
    schema = "txn_count bigint, txn_amount int, fraud_count bigint, fraud_amount int"
    result_df = gold.with_fraud_rate(
        make_df(spark, schema, [(1600, 0, 57, 0), (0, 0, 1, 0)])
    )
    assert collect_sorted_rows(result_df, "fraud_rate_bps") == [(None,), (356.2,)]


def test_every_stage_reports_metrics(warehouse):
    metrics = set(collect_sorted_rows(warehouse.figures()))
    assert sum(metric == "rows" for _, _, metric, _, _ in metrics) == 15
    assert metrics > {
        ("audit", "transactions", "duplicates_removed", None, 1),
        ("audit", "transactions", "rows_after_corrections", None, 8),
        ("audit", "transactions", "txn_id_unique", None, 1),
        ("quarantine", "transactions", "bad_reason", "ORPHAN_ACCOUNT", 1),
        ("silver", "customers", "age_band", "60+", 2),
        ("silver", "loans", "asset_class", None, 1),
        ("gold", "customer_profile", "attention_rows", None, 3),
        ("gold", "loan_portfolio", "gnpa_bps", "HOME", 3000),
        ("gold", "channel_fraud_daily", "upi_txn_count", None, 3),
    }


def test_bronze_profile_includes_empty_feeds(spark, warehouse):
    bronze_dfs = {
        feed: spark.read.parquet(warehouse.bronze_path(feed))
        for feed in ("branches", "fraud_labels")
    }
    profile_rows = collect_sorted_rows(bronze.profile_bronze_feeds(bronze_dfs))
    assert len(profile_rows) == 10
    assert ("branches", "ifsc", 6, "string", 0, 0, 0) in profile_rows
    assert ("fraud_labels", "is_fraud", 2, "int", 3, 0, 2) in profile_rows


def test_reopened_warehouse_lists_marts_but_not_temp_views(spark, warehouse):
    spark.range(1).createOrReplaceTempView("scribble")
    inventory_df = Warehouse.existing(spark, warehouse.root, "_elsewhere").inventory(
        "gold", "missing"
    )
    assert set(
        collect_sorted_rows(inventory_df, "namespace_name", "table_name", "row_count")
    ) == {
        ("gold", "channel_fraud_daily", 3),
        ("gold", "customer_profile", 5),
        ("gold", "loan_portfolio", 8),
    }


def test_cli_queries_existing_warehouse(
    spark, warehouse, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    query = "SELECT loan_id FROM silver_loans JOIN gold.customer_profile USING (customer_id) WHERE attention_flag"
    cli.main(["sql", warehouse.root, query, "--output", str(tmp_path / "result")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("L2",),
        ("L4",),
    ]
    cli.main(["history", warehouse.root, "loans"])
    assert capsys.readouterr().out.count("overwrite") == 2
    with pytest.raises(SystemExit, match="There is no warehouse"):
        cli.main(["figures", str(tmp_path / "nowhere")])


def test_cli_runs_pipeline_from_raw_feeds_to_reports(spark, raw, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    root = str(tmp_path / "warehouse")
    reports_dir = tmp_path / "reports"

    def run_command(name, *args):
        cli.main(
            [
                name,
                *args,
                "--catalog",
                "spark_catalog",
                "--output",
                str(tmp_path / f"{name} result"),
            ]
        )
        return spark.read.parquet(str(tmp_path / f"{name} result"))

    shutil.copytree(
        raw.path, tmp_path / "early", ignore=shutil.ignore_patterns("txn_updates.csv")
    )
    assert run_command("refresh", str(tmp_path / "early"), root).count() == 15
    report_rows = collect_sorted_rows(
        run_command("run", raw.path, root, str(reports_dir))
    )
    assert report_rows == [
        ("CITY", None, None, 5, 180, 45),
        ("DAILY", None, None, 1, None, None),
        ("DAILY", "POS", DAY, 1, 50, None),
        ("DAILY", "UPI", DAY, 3, 130, None),
        ("SNAPSHOT", "LATEST", None, 6, 250, None),
        ("SNAPSHOT", "OLDEST", None, 4, 170, None),
        ("TABLE", "gold.channel_fraud_daily", None, 3, None, None),
        ("TABLE", "gold.customer_profile", None, 5, None, None),
        ("TABLE", "gold.loan_portfolio", None, 8, None, None),
        ("TABLE", "silver.txns", None, 6, None, None),
    ]
    assert len(list(reports_dir.glob("top_cities_csv/*.csv"))) == 1

    spark.sql("DROP TABLE silver.txns")
    assert ("silver", "txns", "city", 15, "string", 6) in collect_sorted_rows(
        run_command("catalog", root)
    )
    assert (
        collect_sorted_rows(run_command("warehouse-reports", root, str(reports_dir)))
        == report_rows
    )
    with pytest.raises(SystemExit, match="There is no catalog elsewhere"):
        cli.main(["catalog", "--catalog", "elsewhere"])

    write_feed(
        tmp_path / "late.csv", "accounts", "account_id customer_id", ("A9", "C1")
    )
    assert run_command("release", root, str(tmp_path / "late.csv")).isEmpty()
    assert ("T3", "C1") in collect_sorted_rows(
        spark.read.parquet(f"{root}/quarantine/transactions"), "txn_id", "customer_id"
    )


@pytest.fixture
def feeds_with_repeated_keys(spark):
    raw_txns = [
        make_raw_txn("T1"),
        make_raw_txn("T2", amount=-1),
        make_raw_txn(None),
        make_raw_txn(None, 2),
        make_raw_txn("T3"),
    ]
    account_rows = [("A1", "C1"), ("A1", None), ("A2", "C2"), (None, "C3")]
    return silver.TransactionFeeds(
        table(spark, "raw_txns", raw_txns),
        table(
            spark,
            "txn_updates",
            [make_raw_txn("T3", account_id="A2")] * 2
            + [make_raw_txn(None, account_id=None)],
        ),
        make_table_df(spark, "accounts", "account_id customer_id", account_rows),
        make_table_df(
            spark,
            "fraud_labels",
            "txn_id is_fraud",
            [("T1", 1), ("T1", 0), ("T2", 1), ("T2", 1), (None, 1)],
        ),
    )


def test_duplicate_labels_fan_out_silver_but_not_quarantine(
    feeds_with_repeated_keys, no_broadcast
):
    result = silver.split_transactions(feeds_with_repeated_keys)
    expected_silver = [
        (None, False),
        ("T1", False),
        ("T1", True),
        ("T3", False),
        ("T3", False),
    ]
    assert_rows_equal(
        collect_sorted_rows(result.silver, "txn_id", "is_fraud"), expected_silver
    )
    assert collect_sorted_rows(result.quarantine, "txn_id") == [
        (None,),
        (None,),
        ("T1",),
        ("T2",),
        ("T2",),
    ]


def test_loaded_rows_match_dry_run(spark, feeds_with_repeated_keys, no_broadcast):
    unique_txns_df = table(
        spark, "raw_txns", [make_raw_txn(f"S{i}", amount=i - 5) for i in range(50)]
    )
    feeds = feeds_with_repeated_keys._replace(
        raw_txns=feeds_with_repeated_keys.raw_txns.union(unique_txns_df)
    )
    result = silver.load_transactions(feeds, Warehouse.temporary(spark))
    for stored_df, expected_df in zip(result, silver.split_transactions(feeds)):
        assert_rows_equal(
            collect_sorted_rows(stored_df), collect_sorted_rows(expected_df)
        )


def test_large_load_shuffles_most_rows_only_for_account_join(
    spark, no_broadcast, written_plans, monkeypatch
):
    row_count = 10_000 * spark.sparkContext.defaultParallelism
    dedup_input_counts = []
    original_dedup = silver.first_copies

    def spy_on_dedup(df, up_to):
        dedup_input_counts.append(df.count())
        return original_dedup(df, up_to)

    monkeypatch.setattr(silver, "first_copies", spy_on_dedup)
    indexed_df = spark.range(row_count).crossJoin(
        F.broadcast(table(spark, "raw_txns", [make_raw_txn("T")]))
    )
    originals_df = indexed_df.withColumn("txn_id", F.concat("txn_id", "id")).drop("id")
    feeds = silver.TransactionFeeds(
        originals_df.unionByName(
            table(spark, "raw_txns", [make_raw_txn("T1", 2, amount=99)])
        ),
        table(spark, "txn_updates", [make_raw_txn("T2", amount=11)]),
        make_table_df(spark, "accounts", "account_id customer_id", [("A1", "C1")]),
        make_table_df(spark, "fraud_labels", "txn_id is_fraud", [("T3", 1)]),
    )
    silver_df = silver.load_transactions(feeds, Warehouse.temporary(spark)).silver
    assert collect_sorted_rows(
        silver_df.agg(F.count("*"), F.sum("amount"), F.count_if("is_fraud"))
    ) == [(row_count, 10 * row_count + 1, 1)]
    assert 4 <= sum(dedup_input_counts) < row_count / 20
    assert "REBALANCE" not in "".join(written_plans)


def test_load_writes_zstd_without_changing_session_config(spark, warehouse):
    footers = [
        pq.read_metadata(path) for path in Path(warehouse.root).rglob("part-*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"


def test_gzipped_feeds_require_explicit_file_pattern(spark, tmp_path):
    csv_path = tmp_path / "transactions/dt=2026-01-01.csv"
    write_feed(csv_path, "raw_txns", TXN_HEADER, *FIRST_DELIVERY)
    csv_path.with_suffix(".csv.gz").write_bytes(gzip.compress(csv_path.read_bytes()))
    expected = collect_sorted_rows(RawFolder(str(tmp_path)).read(spark, "raw_txns"))
    assert len(expected) == len(FIRST_DELIVERY)
    assert (
        collect_sorted_rows(
            RawFolder(str(tmp_path), pattern="*.csv.gz").read(spark, "raw_txns")
        )
        == expected
    )


def test_reconciliation_detects_missing_row(feeds_with_repeated_keys):
    result = silver.split_transactions(feeds_with_repeated_keys)
    assert ("MULTIPLIED", 4, 29) in collect_sorted_rows(
        audit.reconcile(feeds_with_repeated_keys, result)
    )
    with pytest.raises(
        audit.ReconciliationError, match="1 rows and an amount of 10.00"
    ):
        audit.reconcile(
            feeds_with_repeated_keys,
            result._replace(silver=result.silver.filter("NOT is_fraud")),
        )
