"""Tests for analytics edge cases that the sample tables do not cover."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

from tellerhouse.analytics import accounts, credit, currency, customers, surveillance
from tellerhouse.analytics.delinquency import LoanExtracts
from tests.builders import (
    make_ledger_txn,
    make_table_df,
    make_df,
    make_timestamp,
    table,
)
from tests.comparison import assert_rows_equal, collect_sorted_rows

SECONDS_PER_DAY = 86_400


def make_ledger_df(spark, *rows):
    return table(spark, "ledger_txns", rows)


def test_runoff_is_exact_beyond_64_bits(spark):
    loans = [
        ("HOME", "1000.01", 90, "7.77"),
        (None, 500, 1, 12),
        ("HUGE", 9 * 10**15, 10**15, 99),
        ("FREE", 10, 3, 0),
    ]
    expected = []
    with localcontext(prec=50):
        for product, *terms in loans:
            balance, instalment, rate = map(Decimal, terms)
            for month_no in range(1, 25):
                if balance:
                    interest = (balance * rate / 1200).quantize(
                        Decimal("0.01"), ROUND_HALF_UP
                    )
                    principal_paid = min(max(instalment - interest, 0), balance)
                    balance -= principal_paid
                    expected.append(
                        (product, month_no, 1, interest, principal_paid, balance)
                    )
    rows = [("ACTIVE", *loan) for loan in loans] + [
        ("CLOSED", "HOME", 5, 5, 5),
        ("ACTIVE", "HOME", 5, None, 5),
    ]
    loans_df = make_table_df(
        spark, "loans", "status product outstanding emi interest_rate", rows
    )
    for partitioned_df in (loans_df.coalesce(1), loans_df.repartition(4)):
        assert_rows_equal(
            collect_sorted_rows(credit.project_runoff(partitioned_df, months=24)),
            expected,
        )


def test_loan_missing_from_one_extract_exits_and_reenters(spark):
    extract_dates = [date(2025, month, 28) for month in (7, 8, 9, 10)]
    rows = [
        ("L1", extract_dates[0], 5),
        ("L1", extract_dates[2], 9),
        ("L1", extract_dates[3], 20),
        ("L1", extract_dates[3], 0),
        ("L2", extract_dates[1], -1),
    ]
    active_rows = [(*row, "ACTIVE") for row in rows]
    extracts = LoanExtracts(
        make_table_df(
            spark, "loan_extracts", "loan_id extract_date dpd status", active_rows
        )
    )
    assert collect_sorted_rows(extracts.class_history()) == [
        ("L1", extract_dates[0], extract_dates[1], "SMA-0", 5, False),
        ("L1", extract_dates[2], None, "SMA-0", 20, True),
    ]
    transitions = collect_sorted_rows(
        extracts.roll_rates(), "from_date", "from_class", "to_class"
    )
    assert transitions == [
        (extract_dates[0], "SMA-0", "OUT"),
        (extract_dates[1], "OUT", "SMA-0"),
        (extract_dates[2], "SMA-0", "SMA-0"),
    ]
    projection_df = extracts.class_projection(months=2).filter("expected_loans > 0")
    assert collect_sorted_rows(projection_df) == [
        (1, "OUT", 0.5),
        (1, "SMA-0", 0.5),
        (2, "OUT", 0.75),
        (2, "SMA-0", 0.25),
    ]


def test_daily_balances_in_short_month(spark):
    postings = [
        (date(2026, 2, 1), "CREDIT", 999),
        (date(2026, 2, 15), "DEBIT", 28),
        (date(2026, 3, 1), "DEBIT", 5),
    ]
    schema = "account_id string, status string, posting_date date, txn_type string, amount decimal(18,2)"
    silver_df = make_df(
        spark, schema, [("A1", "SUCCESS", *posting) for posting in postings]
    )
    balances_df = make_table_df(
        spark,
        "accounts",
        "account_id balance",
        [("A1", 100), ("A1", 1), ("A2", -5), ("A3", None)],
    )
    actual = collect_sorted_rows(
        accounts.summarize_daily_balances(silver_df, balances_df, date(2026, 2, 10))
    )
    assert actual == [("A1", 100, 100, 128, 114), ("A2", -5, -5, -5, -5)]


def test_recurring_payments_exclude_series_with_irregular_gap(spark):
    days_by_payee = {
        "steady": (0, 0, 26, 61),
        "late": (0, 30, 66),
        "twice": (0, 30),
        "once": (0,),
    }
    rows = [
        make_ledger_txn("T", day * SECONDS_PER_DAY, counterparty_account=payee)
        for payee, days in days_by_payee.items()
        for day in days
    ]
    recurring_df = accounts.find_recurring_payments(make_ledger_df(spark, *rows))
    assert collect_sorted_rows(
        recurring_df, "counterparty_account", "payment_days", "mean_gap_days"
    ) == [("steady", 3, 30.5)]


def test_double_charge_window_is_one_minute(spark):
    charges = [("T1", 570), ("T1", 570), ("T2", 630), ("T3", 630), ("T4", 690.5)]
    rows = [make_ledger_txn(*charge, counterparty_account="M") for charge in charges]
    alerts_df = surveillance.detect_double_charges(make_ledger_df(spark, *rows))
    assert collect_sorted_rows(alerts_df, "txn_id", "previous_txn_id") == [
        ("T2", "T1"),
        ("T3", "T2"),
    ]


def test_pass_through_debits_match_only_latest_credit(spark):
    credits = [("early", 0, 50), ("small", 10, 50), ("named", 10, 100), (None, 10, 100)]
    debits = [
        ("at once", 10, 100),
        ("least", 20, 90),
        ("less", 20, "89.99"),
        ("half", 20, 50),
        ("last", 3610, 100),
    ]
    rows = [
        make_ledger_txn(txn_id, second, amount=amount, txn_type="CREDIT")
        for txn_id, second, amount in credits
    ]
    rows += [
        make_ledger_txn(txn_id, second, amount=amount)
        for txn_id, second, amount in [*debits, ("too late", 3611, 100)]
    ]
    alerts_df = surveillance.detect_pass_through_debits(make_ledger_df(spark, *rows))
    assert collect_sorted_rows(alerts_df, "debit_txn_id", "credit_txn_id") == [
        ("last", None),
        ("least", None),
    ]


def test_impossible_travel_normalizes_city_names(spark):
    txns = [
        ("T1", 0, "Alpha"),
        ("T2", 60, " ALPHA"),
        ("T3", 120, None),
        ("T4", 3660, "Beta"),
        ("T5", 7261, "Alpha"),
    ]
    rows = [
        make_ledger_txn(txn_id, second, city=city, channel="POS")
        for txn_id, second, city in txns
    ]
    assert collect_sorted_rows(
        surveillance.detect_impossible_travel(make_ledger_df(spark, *rows)),
        "txn_id",
        "previous_txn_id",
    ) == [("T4", "T2")]


def test_structuring_is_detected_across_midnight(spark):
    payments = [
        (0, 20_000),
        (100, 50_000),
        (SECONDS_PER_DAY - 1, 20_000),
        (SECONDS_PER_DAY, 10_000),
    ]
    rows = [make_ledger_txn("T", second, amount=amount) for second, amount in payments]
    alerts_df = surveillance.detect_structuring(make_ledger_df(spark, *rows))
    assert collect_sorted_rows(alerts_df) == [
        ("A1", date(2025, 10, 2), make_timestamp(SECONDS_PER_DAY), 3, 50_000)
    ]


def test_structuring_counts_simultaneous_payments_but_not_duplicates(spark):
    simultaneous_txns = [
        make_ledger_txn(f"T{number}", amount=20_000) for number in range(5)
    ]
    txns_with_duplicate = [
        make_ledger_txn(*payment, account_id="A2", amount=20_000)
        for payment in (("U", 0), ("U", 0), ("V", 9))
    ]
    alerts_df = surveillance.detect_structuring(
        make_ledger_df(spark, *simultaneous_txns, *txns_with_duplicate)
    )
    assert collect_sorted_rows(alerts_df) == [
        ("A1", date(2025, 10, 1), make_timestamp(), 5, 100_000)
    ]


def test_compromised_merchant_outranks_larger_merchant_with_more_victims(spark):
    payers_by_merchant = {
        "chain": range(100),
        "leaky shop": range(8),
        "honest shop": range(6, 30),
    }
    rows = [
        make_ledger_txn(
            f"{merchant} {n}",
            account_id=f"A{n}",
            channel="POS",
            counterparty_account=merchant,
        )
        for merchant, payer_ids in payers_by_merchant.items()
        for n in payer_ids
    ]
    victims = [*range(8), 50, 51]
    rows += [
        make_ledger_txn(f"F{n}", 5 * SECONDS_PER_DAY, account_id=f"A{n}")
        for n in victims
    ]
    labels_df = make_table_df(
        spark, "fraud_labels", "txn_id is_fraud", [(f"F{n}", 1) for n in victims]
    )
    merchant_scores = collect_sorted_rows(
        surveillance.find_compromise_points(make_ledger_df(spark, *rows), labels_df),
        "z_score",
        "merchant",
        "victims",
    )
    assert [row[1:] for row in merchant_scores] == [
        ("chain", 10),
        ("honest shop", 2),
        ("leaky shop", 8),
    ]


def test_card_compromise_points_count_only_fraud_after_purchase(spark):
    purchases = (
        [(card, 1, 0) for card in "abcd"]
        + [(card, 2, 1) for card in "ab"]
        + [(card, 3, 9) for card in "ab"]
    )
    rows = [
        (n, card, merchant, make_timestamp(days=day), 5, "POS", "SUCCESS")
        for n, (card, merchant, day) in enumerate(purchases)
    ]
    payments_df = make_table_df(
        spark,
        "card_txns",
        "auth_id card_id merchant_id txn_ts amount channel status",
        rows,
    )
    labels_df = make_table_df(
        spark, "card_fraud_labels", "auth_id is_fraud", [(6, 1), (7, 1), (2, 0)]
    )
    assert_rows_equal(
        collect_sorted_rows(
            surveillance.find_card_compromise_points(payments_df, labels_df)
        ),
        [(1, 4, 2, 2, 0), (2, 2, 2, 1, 2**0.5)],
    )


def test_currency_conversion_uses_latest_valid_rate(spark):
    quotes = [
        (date(2025, 10, 2), "USD", "80.5", make_timestamp(2)),
        (date(2025, 10, 2), "USD", "80.4", make_timestamp(2)),
        (date(2025, 10, 2), "USD", 98, make_timestamp(1)),
        (date(2025, 10, 2), "USD", 99, None),
        (date(2025, 10, 3), "USD", 0, make_timestamp(3)),
        (None, "USD", 7, None),
        (date(2025, 10, 1), "INR", 2, None),
    ]
    payments = [
        ("early", 0, "USD", 1),
        ("half", 1, "USD", "0.01"),
        ("stale", 9, "USD", "-0.01"),
        ("own", 9, "INR", 3),
    ]
    txns_df = make_ledger_df(
        spark,
        *[
            make_ledger_txn(txn_id, day * SECONDS_PER_DAY, currency=code, amount=amount)
            for txn_id, day, code, amount in payments
        ],
    )
    rates_df = make_table_df(
        spark, "fx_rates", "rate_date currency inr_per_unit published_at", quotes
    )
    labels_df = make_table_df(
        spark, "fraud_labels", "txn_id is_fraud", [("half", 1), ("half", 1), ("own", 2)]
    )
    assert collect_sorted_rows(
        currency.compute_base_currency_spend(txns_df, rates_df, labels_df).drop(
            "channel"
        )
    ) == [
        (date(2025, 10, 1), "USD", 1, 1, 0, 0),
        (date(2025, 10, 2), "USD", 1, 0, Decimal("0.81"), Decimal("0.81")),
        (date(2025, 10, 10), "INR", 1, 0, 3, 0),
        (date(2025, 10, 10), "USD", 1, 0, Decimal("-0.81"), 0),
    ]


def test_insured_deposits_split_joint_account_between_holders(spark):
    rows = [
        ("A1", "C1", 900_000),
        ("A1", "C1", 900_000),
        ("A1", "C2", 1),
        ("A2", "C1", 60_000),
        ("A3", "C2", -9),
    ]
    accounts_df = make_table_df(
        spark,
        "accounts",
        "status account_id customer_id balance",
        [("ACTIVE", *row) for row in rows],
    )
    expected = [("C1", 2, 510_000, 500_000, 10_000), ("C2", 1, 450_000, 450_000, 0)]
    assert (
        collect_sorted_rows(customers.compute_insured_deposits(accounts_df)) == expected
    )
