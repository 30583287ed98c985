from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tellerhouse.plans import bronze
from tellerhouse.plans.bronze import RawFolder
from tellerhouse.plans.warehouse import Warehouse
from tellerhouse.schemas import TRANSACTIONS
from tellerhouse.sources.feeds import parse_feed_lines, read_feed
from tests.builders import make_table_df
from tests.comparison import assert_rows_equal, collect_sorted_rows

# Synthetic CSV lines, deliberately malformed.
CSV_LINES = [
    "ID,ACCOUNT,WHEN,HOW_MUCH",
    "T1,A1,,1.005,INR, upi ",
    'T2,A1,,"1,200.00",INR,"a, \\"b\\""',
    "",
    "   ",
    "T3,A1,,INR 40.00,INR,POS",
    "T4,A1,,99999999999999999.97,INR,POS,,,,,," + ",extra" * 600_000,
    'T6,"A,1",,"2,000",INR,"a, \\"b\\""' + ',"stray,' * 30_000,
    "#T7,A1",
    'T5,""',
    ",,,",
]
EXPECTED_ROWS = [
    ("T1", "A1", Decimal("1.01"), " upi "),
    ("T2", "A1", 1200, 'a, "b"'),
    ("T3", "A1", None, "POS"),
    ("T4", "A1", None, "POS"),
    ("T6", "A,1", 2000, 'a, "b"'),
    ("#T7", "A1", None, None),
    ("T5", None, None, None),
    (None, None, None, None),
]
CHECKED_COLUMNS = ("txn_id", "account_id", "amount", "channel")


def write_feed_file(base_dir, relative_path, *lines):
    path = base_dir / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")


@pytest.mark.parametrize("multiline", [False, True])
def test_read_feed_sets_malformed_fields_to_null(any_session, tmp_path, multiline):
    write_feed_file(tmp_path, "feed.csv", *CSV_LINES)
    assert_rows_equal(
        collect_sorted_rows(
            read_feed(any_session, str(tmp_path / "*.csv"), TRANSACTIONS, multiline),
            *CHECKED_COLUMNS,
        ),
        EXPECTED_ROWS,
    )


def test_parse_feed_lines_sets_malformed_fields_to_null(any_session):
    numbered_lines = [
        ("dt=2026-02-01.csv", line_no, line)
        for line_no, line in enumerate(CSV_LINES, start=1)
    ]
    lines_df = make_table_df(
        any_session, "txn_csv_lines", "file_name line_no line_text", numbered_lines
    )
    parsed_df = parse_feed_lines(lines_df, TRANSACTIONS)
    assert_rows_equal(
        collect_sorted_rows(parsed_df, *CHECKED_COLUMNS, "ingest_date"),
        [(*row, date(2026, 2, 1)) for row in EXPECTED_ROWS],
    )


def test_multiline_option_preserves_quoted_line_breaks(spark, tmp_path):
    write_feed_file(tmp_path, "feed.csv", "header", 'T1,"two', 'lines"')
    feed_df = read_feed(spark, str(tmp_path), TRANSACTIONS, multiline=True)
    assert collect_sorted_rows(feed_df, "txn_id", "account_id") == [
        ("T1", "two\nlines")
    ]


def test_bronze_ingest_records_lineage_and_overwrites_table(spark, tmp_path):
    warehouse = Warehouse.temporary(spark)
    loaded_at = datetime(2026, 2, 1, 6, tzinfo=timezone.utc)
    write_feed_file(tmp_path, "old/transactions/dt=2025-12-31.csv", "header", "T0")
    bronze.ingest_transactions(RawFolder(str(tmp_path / "old")), warehouse)

    write_feed_file(
        tmp_path, "new/transactions/dt=2026-01-01_s0.csv", "header", "T1", "T1"
    )
    write_feed_file(tmp_path, "new/transactions/dt=2026-01-02/part.csv", "header", "T2")
    write_feed_file(tmp_path, "new/transactions/resend.csv", "header", "T3")
    write_feed_file(tmp_path, "new/transactions/manifest.txt", "header", "not a feed")
    bronze_df = bronze.ingest_transactions(
        RawFolder(str(tmp_path / "new")), warehouse, loaded_at
    )

    expected_dates = [
        ("T1", date(2026, 1, 1)),
        ("T1", date(2026, 1, 1)),
        ("T2", date(2026, 1, 2)),
        ("T3", None),
    ]
    assert collect_sorted_rows(bronze_df, "txn_id", "ingest_date") == expected_dates
    assert set(collect_sorted_rows(bronze_df, "ingest_ts")) == {
        (datetime(2026, 2, 1, 6),)
    }
    assert (
        bronze_df.filter("txn_id = 'T3'")
        .first()
        .source_file.endswith("transactions/resend.csv")
    )
    assert ("ingest_date", "2026-01-01", 2) in collect_sorted_rows(
        warehouse.figures(), "metric", "label", "figure"
    )


def test_error_lists_missing_feeds(spark, tmp_path):
    write_feed_file(tmp_path, "accounts.csv", "header")
    with pytest.raises(FileNotFoundError, match="lacks transactions, customers.csv"):
        RawFolder(str(tmp_path)).require_all_feeds(spark)
