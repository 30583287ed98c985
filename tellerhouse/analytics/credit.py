"""Credit risk metrics for the current loan book: non-performing assets, debt service, concentration and runoff."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.money import divide_half_up, percentage, ratio, sum_or_zero
from tellerhouse.operators import graph
from tellerhouse.operators.figures import compute_scalar
from tellerhouse.operators.running import with_running_totals
from tellerhouse.plans.gold import loan_summary
from tellerhouse.schemas import MONEY_TOTAL
from tellerhouse.sources.scratch import materialize

_RUNOFF_AMOUNT_COLUMNS = ("interest_due", "principal_repaid", "closing_balance")
# Converts an annual rate in basis points to a monthly rate.
_RATE_DIVISOR = 100 * 100 * 12


def compute_borrower_npa(loans: DataFrame) -> DataFrame:
    """Compute each product's non-performing asset (NPA) ratio at loan level and at borrower level.

    At borrower level, one non-performing loan makes all of that borrower's loans count as non-performing.
    """
    is_npa = rules.is_non_performing()
    borrower_balances = (
        loans.filter(rules.is_active())
        .groupBy("customer_id", "product")
        .agg(
            sum_or_zero("outstanding").alias("owed"),
            sum_or_zero("outstanding", where=is_npa).alias("npa_owed"),
            F.bool_or(is_npa).alias("has_npa"),
        )
    )
    borrower_has_npa = F.col("customer_id").isNotNull() & F.bool_or("has_npa").over(
        Window.partitionBy("customer_id")
    )
    product_totals = (
        borrower_balances.withColumn("tainted", borrower_has_npa)
        .groupBy("product")
        .agg(
            sum_or_zero("owed").alias("outstanding"),
            sum_or_zero("npa_owed").alias("npa_outstanding"),
            sum_or_zero(
                F.when(F.col("tainted"), F.col("owed")).otherwise(F.col("npa_owed"))
            ).alias("tainted_outstanding"),
            F.count_if("tainted").alias("tainted_borrowers"),
        )
    )
    return product_totals.withColumns(
        {
            "gnpa_pct": percentage("npa_outstanding", "outstanding"),
            "borrower_gnpa_pct": percentage("tainted_outstanding", "outstanding"),
        }
    )


def compute_exposures(loans: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute each borrower's active loan balances, active card limits, and their sum as ``exposure``."""

    def select_active_amounts(df: DataFrame, amount_col: str) -> DataFrame:
        return (
            df.filter(rules.is_active() & (F.col(amount_col) > 0))
            .select("customer_id", amount_col)
            .dropna()
        )

    return (
        select_active_amounts(loans, "outstanding")
        .unionByName(
            select_active_amounts(cards, "credit_limit"), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            sum_or_zero("outstanding").alias("loan_exposure"),
            sum_or_zero("credit_limit").alias("card_exposure"),
        )
        .withColumn(
            "exposure",
            (F.col("loan_exposure") + F.col("card_exposure")).cast(MONEY_TOTAL),
        )
    )


def rank_exposures(loans: DataFrame, cards: DataFrame) -> DataFrame:
    """Rank borrowers from :func:`compute_exposures` by descending exposure, with the cumulative share of the total."""
    borrowers = materialize(compute_exposures(loans, cards))
    total_exposure = borrowers.agg(F.sum("exposure")).scalar()
    ranked = with_running_totals(
        borrowers.withColumn("descending", -F.col("exposure")),
        order_by=["descending", "customer_id"],
        totals={"place": F.lit(1), "so_far": F.col("exposure")},
    )
    return ranked.select(
        *borrowers.columns,
        "place",
        ratio("so_far", total_exposure).alias("cumulative_share"),
    )


def compute_group_exposure(
    loans: DataFrame, cards: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the exposure to each group of connected customers, which lending limits treat as one borrower.

    Groups are the connected components of customers who own, or hold a card on, the same account. The group ID is
    the minimum customer ID. Only groups in which at least one member has an exposure are returned.
    """
    links = accounts.select("customer_id", "account_id").unionByName(
        cards.select("customer_id", "account_id")
    )
    components = graph.connected_components(
        graph.build_shared_attribute_edges(links, "customer_id", "account_id")
    )
    groups = (
        components.withColumnRenamed("node", "customer_id")
        .join(compute_exposures(loans, cards), "customer_id", "left")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("group_id"),
            F.count("*").alias("members"),
            F.count("exposure").alias("borrowers"),
            sum_or_zero("exposure").alias("exposure"),
            F.max("exposure").alias("largest_exposure"),
        )
    )
    return groups.filter(F.col("borrowers") > 0).drop("component")


def compute_debt_service_ratio(
    loans: DataFrame, cashflow: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Compute each active borrower's instalments as a share of their mean monthly inflow (``burden``).

    The mean covers the full month range of ``cashflow`` across all customers, so months without transactions count
    as zero income. A borrower is ``overstretched`` if the ratio exceeds ``threshold``. Both columns are null for
    borrowers with no observed income.
    """
    inflows = materialize(cashflow.select("customer_id", "month_start", "inflow"))
    months = (
        compute_scalar(
            inflows,
            F.months_between(F.max("month_start"), F.min("month_start")).cast("int")
            + 1,
        )
        or 1
    )
    monthly_inflow = divide_half_up(F.sum("inflow"), F.lit(months)).cast(
        "decimal(19,2)"
    )
    income = inflows.groupBy("customer_id").agg(monthly_inflow.alias("monthly_inflow"))
    debt_service_ratio = F.when(
        F.col("monthly_inflow") > 0, ratio("monthly_emi", "monthly_inflow")
    )
    borrowers = (
        loan_summary(loans)
        .dropna(subset="customer_id")
        .select("customer_id", "monthly_emi", "max_dpd")
    )
    return borrowers.join(income, "customer_id", "left").withColumns(
        {"burden": debt_service_ratio, "overstretched": debt_service_ratio > threshold}
    )


def project_runoff(loans: DataFrame, months: int = 360) -> DataFrame:
    """Project interest, principal repayments and remaining balance of active loans per product and future month.

    Interest is rounded to the cent every month, so the schedule has no closed form. Each task amortizes a batch of
    loans month by month in integer cents and emits only partial aggregates, never a row per instalment.
    """
    numeric_cols = ("outstanding", "emi", "interest_rate")
    eligible_loans = loans.filter(
        rules.is_active()
        & (F.col("outstanding") > 0)
        & (F.col("emi") > 0)
        & (F.col("interest_rate") >= 0)
    ).select(
        "product",
        *[(F.col(name) * 100).cast("bigint").alias(name) for name in numeric_cols],
    )
    amounts_ddl = ", ".join(f"{name} decimal(38,0)" for name in _RUNOFF_AMOUNT_COLUMNS)
    partial_totals = eligible_loans.mapInArrow(
        _make_amortizer(months),
        f"product string, month_no int, loan_count bigint, {amounts_ddl}",
    )
    return partial_totals.groupBy("product", "month_no").agg(
        F.sum("loan_count").alias("loan_count"),
        *[
            (F.sum(name) / 100).cast(MONEY_TOTAL).alias(name)
            for name in _RUNOFF_AMOUNT_COLUMNS
        ],
    )


def _make_amortizer(
    months: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function for :func:`project_runoff`.

    It is a closure so that executors do not need this package installed.
    """
    cents_type = pa.decimal128(38, 0)
    output_schema = pa.schema(
        {"product": pa.string(), "month_no": pa.int32(), "loan_count": pa.int64()}
        | dict.fromkeys(_RUNOFF_AMOUNT_COLUMNS, cents_type)
    )

    def iter_monthly_totals(batch: pa.RecordBatch) -> Iterator[tuple]:
        batch = batch.sort_by("product")
        products = batch["product"].dictionary_encode(null_encoding="encode")
        product_names = products.dictionary.to_pylist()
        offsets = np.unique(products.indices, return_index=True)[1]
        balance, instalment, rate = (column.to_numpy() for column in batch.columns[1:])
        if sum(balance.tolist()) * (int(rate.max()) + 1) >= 2**62:
            balance, instalment, rate = (
                values.astype(object) for values in (balance, instalment, rate)
            )
        for month_no in range(1, months + 1):
            has_balance = (balance > 0).astype(np.int64)
            if not has_balance.any():
                return
            interest = (balance * rate + _RATE_DIVISOR // 2) // _RATE_DIVISOR
            repaid = np.minimum(np.maximum(instalment - interest, 0), balance)
            balance = balance - repaid
            sums = (
                np.add.reduceat(values, offsets).tolist()
                for values in (has_balance, interest, repaid, balance)
            )
            yield from (
                (name, month_no, *totals)
                for name, *totals in zip(product_names, *sums)
                if totals[0]
            )

    def amortize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if columns := list(zip(*iter_monthly_totals(batch))):
                yield pa.record_batch(columns, schema=output_schema)

    return amortize
