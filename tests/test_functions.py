from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tellerhouse.functions import money, rules, text, times
from tellerhouse.functions.columns import most_frequent
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_sorted_rows


def assert_expression_results(spark, schema, expression, cases):
    """Check `expression` against each case, a tuple of input column values followed by the expected result."""
    input_df = make_df(spark, schema, [case[:-1] for case in cases])
    assert_rows_equal(
        collect_sorted_rows(input_df.withColumn("result", expression)), cases
    )


def test_parse_timestamp_accepts_supported_formats(any_session):
    expected_ts = datetime(2026, 3, 8, 10)
    cases = [
        ("2026-03-08 10:00:00", expected_ts),
        ("2026-03-08T10:00:00", expected_ts),
        ("  2026-03-08 10:00:00 ", expected_ts),
        ("2026-03-08T10:00:00Z", expected_ts),
        ("2026-03-08T15:30:00+05:30", expected_ts),
        ("2026-03-08 02:00:00-08:00", expected_ts),
        ("2026-03-08 10:00:00.25", expected_ts.replace(microsecond=250_000)),
        ("2026-03-08", datetime(2026, 3, 8)),
        ("1969-12-31 23:59:59", datetime(1969, 12, 31, 23, 59, 59)),
    ]
    assert_expression_results(
        any_session, "t string", times.parse_timestamp("t"), cases
    )


def test_timestamp_in_session_timezone_dst_gap_is_parsed_as_utc(spark):
    assert_expression_results(
        spark,
        "t string",
        times.parse_timestamp("t"),
        [("2026-03-08 02:30:00", datetime(2026, 3, 8, 2, 30))],
    )


def test_parse_timestamp_returns_null_for_malformed_input(any_session):
    # Synthetic timestamps, deliberately malformed.
    malformed = [
        None,
        "",
        "N/A",
        "31/01/2026 10:00",
        "2026-02-30 10:00:00",
        "2026-01-01 25:00:00",
        "2026",
        "2026-1-5",
    ]
    malformed += [
        "10:00:00",
        "0000-01-01",
        "2026-01-01 10:00",
        "2026-01-01 10:00:00 UTC",
        "\t2026-01-01",
        "today",
    ]
    assert_expression_results(
        any_session,
        "t string",
        times.parse_timestamp("t"),
        [(value, None) for value in malformed],
    )


def test_parse_date_accepts_only_valid_iso_dates(any_session):
    cases = [("2024-02-29", date(2024, 2, 29))]
    cases += [
        (value, None)
        for value in (
            "2026-02-30",
            "0000-00-00",
            "31/01/2026",
            "2026-01",
            "2026-01-01x",
            None,
        )
    ]
    assert_expression_results(any_session, "d string", times.parse_date("d"), cases)


def test_delivery_date_uses_first_date_in_path(any_session):
    cases = [
        ("in/dt=2026-01-05_s0.csv", date(2026, 1, 5)),
        ("dt=x/dt=2026-01-05/dt=2026-01-06.csv", date(2026, 1, 5)),
        ("dt=2026-02-30/dt=2026-01-06.csv", None),
        ("dt=0000-01-01/dt=2026-01-06.csv", None),
        ("resend.csv", None),
    ]
    assert_expression_results(
        any_session, "path string", times.delivery_date("path"), cases
    )


def test_reporting_day_starts_at_1830_utc(any_session):
    cases = [
        (datetime(2026, 1, 1, 18, 29, 59, 999_999), date(2026, 1, 1)),
        (datetime(2026, 1, 1, 18, 30), date(2026, 1, 2)),
        (datetime(1969, 12, 31, 1), date(1969, 12, 31)),
        (None, None),
    ]
    assert_expression_results(any_session, "t timestamp", times.local_date("t"), cases)
    day_start_cases = [(ts, day and day >= date(2026, 1, 2)) for ts, day in cases]
    assert_expression_results(
        any_session,
        "t timestamp",
        F.col("t") >= times.start_of_day(date(2026, 1, 2)),
        day_start_cases,
    )


def test_normalize_code_trims_spaces_but_not_tabs(spark):
    cases = [(" upi ", "UPI"), ("upi\t", "UPI\t"), ("  ", ""), (None, None)]
    assert_expression_results(spark, "c string", text.normalize_code("c"), cases)


def test_default_replaces_only_null_or_blank_text(spark):
    cases = [
        (None, "UNKNOWN"),
        ("", "UNKNOWN"),
        ("  ", "UNKNOWN"),
        (" FUEL ", " FUEL "),
        ("\t", "\t"),
    ]
    assert_expression_results(spark, "c string", text.default_if_blank("c"), cases)


def test_age_bands(spark):
    cases = [
        (17, "60+"),
        (18, "18-24"),
        (24, "18-24"),
        (25, "25-34"),
        (34, "25-34"),
        (35, "35-44"),
        (44, "35-44"),
    ]
    cases += [(45, "45-59"), (59, "45-59"), (60, "60+"), (None, "60+")]
    assert_expression_results(spark, "age int", rules.age_band("age"), cases)


def test_asset_classes(spark):
    class_by_dpd = {
        None: None,
        -1: None,
        0: "STANDARD",
        1: "SMA-0",
        30: "SMA-0",
        31: "SMA-1",
        60: "SMA-1",
        61: "SMA-2",
    }
    cases = [
        ("ACTIVE", dpd, label)
        for dpd, label in (class_by_dpd | {90: "SMA-2", 91: "NPA"}).items()
    ]
    cases += [
        ("CLOSED", 200, "CLOSED"),
        ("CLOSED", None, "CLOSED"),
        ("closed", 200, "NPA"),
        (None, 0, "STANDARD"),
    ]
    assert_expression_results(
        spark, "status string, dpd int", rules.asset_class(), cases
    )


def test_relationship_tiers(spark):
    cases = [
        (0, 2_000_000, "WEALTH", "NO_ACCOUNT"),
        (1, 0, "WEALTH", "PLATINUM"),
        (1, 1_000_000, None, "PLATINUM"),
        (1, 999_999, "Wealth", "GOLD"),
        (1, 200_000, None, "GOLD"),
        (1, 199_999, None, "SILVER"),
    ]
    assert_expression_results(
        spark, "n int, b int, s string", rules.relationship_tier("n", "b", "s"), cases
    )


def test_needs_attention_is_null_only_when_undetermined(spark):
    cases = [
        (91, 0, None, True),
        (None, 1, None, True),
        (None, 0, "PENDING", True),
        (90, 0, None, None),
        (None, 0, "VERIFIED", False),
    ]
    assert_expression_results(
        spark, "d int, f int, k string", rules.needs_attention("d", "f", "k"), cases
    )


def test_only_label_one_is_fraud(spark):
    assert_expression_results(
        spark,
        "is_fraud int",
        rules.is_fraud_label(),
        [(1, True), (0, False), (2, False), (None, False)],
    )


def test_money_sum_returns_null_on_overflow(any_session):
    amounts_df = make_df(any_session, "a decimal(18,2)", [(6 * 10**15,), (4 * 10**15,)])
    assert collect_sorted_rows(
        amounts_df.select(money.money_sum("a"), money.sum_or_zero("a"))
    ) == [(None, 10**16)]


def test_percentage_avoids_double_rounding(any_session):
    below_midpoint_case = (Decimal("49999999999999.99"), Decimal(10**18), Decimal(0))
    cases = [
        (1, 3, Decimal("33.33")),
        (1, 800, Decimal("0.13")),
        (1, 0, 0),
        (None, 5, 0),
        below_midpoint_case,
    ]
    assert_expression_results(
        any_session,
        "p decimal(28,2), w decimal(28,2)",
        money.percentage("p", "w"),
        cases,
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**24), 10**24), st.integers(-400, 400).filter(bool)),
        min_size=30,
    )
)
def test_divide_half_up_matches_exact_arithmetic(spark, pairs):
    with localcontext(prec=60):
        operands = [(Decimal(cents) / 100, divisor) for cents, divisor in pairs]
        cases = [
            (a, b, (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for a, b in operands
        ]
    assert_expression_results(
        spark, "a decimal(28,2), b bigint", money.divide_half_up("a", "b"), cases
    )


def test_most_frequent_breaks_ties_with_nulls_first(spark):
    counts_df = make_df(
        spark,
        "g int, v string, n int",
        [(1, "b", 2), (1, "a", 2), (1, None, 1), (2, "a", 1), (2, None, 1)],
    )
    assert collect_sorted_rows(counts_df.groupBy("g").agg(most_frequent("v", "n"))) == [
        (1, "a"),
        (2, None),
    ]
