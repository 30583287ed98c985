"""Tests that compare sketch-based estimates with exact results."""

from decimal import Decimal

import pytest

from tellerhouse.analytics import queries, sketches
from tellerhouse.crosscheck import build_crosscheck_sql
from tests.builders import make_ledger_txn, table
from tests.comparison import collect_sorted_rows, run_in_duckdb


@pytest.fixture(params=["sample", "hard"])
def data_dir(request, data_root, hard_dir):
    return hard_dir if request.param == "hard" else f"{data_root}/sf0.1"


def run_exact_query(sql, data_dir):
    successful_txns_sql = f"SELECT * FROM ({build_crosscheck_sql('live_ledger')}) WHERE status = 'SUCCESS'"
    _, rows = run_in_duckdb(f"WITH paid AS ({successful_txns_sql}) {sql}", data_dir)
    return rows


def test_active_account_estimates_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT d.txn_date, d.channel, count(*) FILTER (p.txn_date = d.txn_date),
               count(DISTINCT p.account_id) FILTER (p.txn_date = d.txn_date),
               count(DISTINCT p.account_id) FILTER (d.txn_date - p.txn_date < 7), count(DISTINCT p.account_id)
        FROM (SELECT DISTINCT txn_date, channel FROM paid WHERE account_id IS NOT NULL) d
        JOIN paid p ON p.channel IS NOT DISTINCT FROM d.channel AND d.txn_date - p.txn_date BETWEEN 0 AND 29
        WHERE p.account_id IS NOT NULL
        GROUP BY d.txn_date, d.channel
    """
    expected = {row[:2]: row[2:] for row in run_exact_query(sql, data_dir)}
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_active_accounts(spark, data_dir))
    }
    assert estimates.keys() == expected.keys()
    for key, (txn_count, *exact_counts) in expected.items():
        assert estimates[key][0] == txn_count
        assert all(
            abs(estimate - exact) <= max(3, 0.05 * exact)
            for estimate, exact in zip(estimates[key][1:], exact_counts)
        )


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    sql = "SELECT channel, merchant_category, list(amount) FROM paid WHERE amount IS NOT NULL GROUP BY ALL"
    amounts_by_group = {
        row[:2]: sorted(row[2]) for row in run_exact_query(sql, data_dir)
    }
    estimates = collect_sorted_rows(queries.approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == len(amounts_by_group)
    for channel, category, count, *quantiles in estimates:
        amounts = amounts_by_group[channel, category]
        assert count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, amount in enumerate(amounts, start=1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def test_quantiles_preserve_decimal_precision_for_extreme_amounts(spark):
    amounts = ["-9999999999999999.99", "99999999999999.99", "9999999999999999.99"]
    txns_df = table(
        spark,
        "ledger_txns",
        [make_ledger_txn("T", amount=amount, channel=amount) for amount in amounts],
    )
    assert collect_sorted_rows(sketches.estimate_amount_quantiles(txns_df)) == [
        (amount, None, 1, *[Decimal(amount)] * 3) for amount in amounts
    ]


def test_heavy_hitter_counterparties_match_exact_query(spark, data_dir):
    sql = """
        SELECT counterparty_account, count(*) AS txns, count(DISTINCT account_id), sum(count(*)) OVER () AS total
        FROM paid WHERE txn_type = 'DEBIT' AND counterparty_account IS NOT NULL
        GROUP BY counterparty_account QUALIFY txns * 200 >= total ORDER BY counterparty_account
    """
    expected = run_exact_query(sql, data_dir)
    estimates = collect_sorted_rows(
        queries.approx_heavy_counterparties(spark, data_dir)
    )
    assert expected
    for (payee, txn_count, payer_count, total_txns), estimate in zip(
        expected, estimates, strict=True
    ):
        assert (estimate[0], estimate[1], estimate[3]) == (payee, txn_count, total_txns)
        assert abs(estimate[2] - payer_count) <= max(3, 0.05 * payer_count)
