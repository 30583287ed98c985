"""Loan transitions between asset classes, computed from month-end extracts of the loan book."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.money import ratio, sum_or_zero
from tellerhouse.functions.times import parse_date

# State of a loan that is not active with known days past due in an extract: not yet opened, closed or missing.
OUT = "OUT"
STATES = (*rules.ASSET_CLASS_NAMES, OUT)


@dataclass(frozen=True)
class LoanExtracts:
    """A series of loan extracts. Loans are deduplicated per extract first, which bounds per-loan window partitions."""

    rows: DataFrame

    @cached_property
    def dates(self) -> list[date]:
        """The distinct extract dates in ascending order."""
        return sorted(
            day for (day,) in self.rows.select("extract_date").distinct().collect()
        )

    def extract_no(self) -> Column:
        """Return the 1-based index of a row's extract in the series."""
        return F.array_position(
            F.lit(self.dates).cast("array<date>"), F.col("extract_date")
        ).cast("int")

    def classes(self) -> DataFrame:
        """Return each active loan's maximum days past due and asset class per ``extract_no``."""
        return (
            self.rows.filter(
                rules.is_active() & (F.col("dpd") >= 0) & F.col("loan_id").isNotNull()
            )
            .groupBy("loan_id", self.extract_no().alias("extract_no"))
            .agg(F.max("dpd").alias("dpd"))
            .withColumn("asset_class", rules.arrears_class())
        )

    def roll_rates(self) -> DataFrame:
        """Compute the loan count and roll rate for each class transition between consecutive extracts."""
        transitions = self._moves().filter(F.col("extract_no") < len(self.dates))
        from_class_total = F.sum("loan_count").over(
            Window.partitionBy("extract_no", "from_class")
        )
        return transitions.select(
            self._date_of(F.col("extract_no")).alias("from_date"),
            self._date_of(F.col("extract_no") + 1).alias("to_date"),
            "from_class",
            "to_class",
            "loan_count",
            ratio("loan_count", from_class_total).alias("roll_rate"),
        )

    def class_history(self) -> DataFrame:
        """Build an SCD Type 2 history with one row per contiguous period that a loan spent in one asset class.

        ``valid_to`` is exclusive: it is the date of the first extract after the period.
        """
        # Gaps and islands: extract_no minus the row number is constant within a period, so it identifies the period.
        class_row_number = F.row_number().over(
            Window.partitionBy("loan_id", "asset_class").orderBy("extract_no")
        )
        periods = (
            self.classes()
            .withColumn("period", F.col("extract_no") - class_row_number)
            .groupBy("loan_id", "asset_class", "period")
            .agg(
                self._date_of(F.min("extract_no")).alias("valid_from"),
                self._date_of(F.max("extract_no") + 1).alias("valid_to"),
                F.max("dpd").alias("peak_dpd"),
            )
        )
        is_current = F.col("valid_to").isNull().alias("is_current")
        return periods.select(
            "loan_id", "valid_from", "valid_to", "asset_class", "peak_dpd", is_current
        )

    def class_projection(self, months: int = 12) -> DataFrame:
        """Project expected loan counts per asset class from the latest extract using a Markov chain.

        The transition matrix is estimated from historical transition counts and applied once per month. A state
        with no observed outgoing transitions is treated as absorbing.
        """
        is_latest = F.col("extract_no") == len(self.dates)

        def count_loans(source: str, condition: Column) -> Column:
            matching_count = F.when(
                (F.col("from_class") == source) & condition, F.col("loan_count")
            ).otherwise(0)
            return F.zeroifnull(F.sum(matching_count)).cast("double")

        def count_transitions_from(source: str) -> Column:
            return F.array(
                *[
                    count_loans(source, ~is_latest & (F.col("to_class") == target))
                    for target in STATES
                ]
            )

        markov_chain = (
            self._moves()
            .filter(F.col("from_class") != OUT)
            .agg(
                F.array(*[count_loans(state, is_latest) for state in STATES]).alias(
                    "today"
                ),
                F.array(*map(count_transitions_from, STATES)).alias("moves"),
            )
            .select(
                "today", F.transform("moves", _transition_probabilities).alias("matrix")
            )
            .withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
        )
        expected_counts = F.aggregate(
            F.sequence(F.lit(1), "months_ahead"),
            "today",
            lambda counts, _: _multiply_vector_matrix(counts, F.col("matrix")),
        )
        counts_by_state = F.inline(F.arrays_zip(F.lit(list(STATES)), expected_counts))
        return markov_chain.select(
            "months_ahead", counts_by_state.alias("asset_class", "expected_loans")
        )

    def _date_of(self, extract_no: Column) -> Column:
        return F.get(F.lit(self.dates).cast("array<date>"), extract_no - 1)

    def _moves(self) -> DataFrame:
        """Count class transitions from each extract to the next. Loans in the latest extract all map to ``OUT``."""
        loan_window = Window.partitionBy("loan_id").orderBy("extract_no")
        extract_no = F.col("extract_no")
        is_in_next_extract = F.lead("extract_no").over(loan_window) == extract_no + 1
        loan_states = self.classes().withColumns(
            {
                "next_class": F.when(
                    is_in_next_extract, F.lead("asset_class").over(loan_window)
                ).otherwise(OUT),
                "enters": F.lag("extract_no", default=0).over(loan_window)
                < extract_no - 1,
            }
        )
        outgoing = F.struct("extract_no", "asset_class", "next_class")
        incoming = F.struct(
            F.when(F.col("enters"), extract_no - 1), F.lit(OUT), "asset_class"
        )
        schema = "struct<extract_no:int, from_class:string, to_class:string>"
        transitions = loan_states.select(
            F.inline(F.array(outgoing.cast(schema), incoming.cast(schema)))
        )
        return (
            transitions.dropna(subset="extract_no")
            .groupBy(*transitions.columns)
            .agg(F.count("*").alias("loan_count"))
        )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _transition_probabilities(moves: Column, source: Column) -> Column:
    """Normalize the transition counts from the state at index ``source`` into one row of the transition matrix."""
    return F.transform(
        moves,
        lambda count, target: F.coalesce(
            F.try_divide(count, _array_sum(moves)), (source == target).cast("double")
        ),
    )


def _multiply_vector_matrix(vector: Column, matrix: Column) -> Column:
    return F.transform(
        vector,
        lambda _, j: _array_sum(
            F.zip_with(vector, matrix, lambda count, row: count * row[j])
        ),
    )


def compute_vintage_curves(extracts: DataFrame, dpd_threshold: int = 30) -> DataFrame:
    """Compute delinquent loans and their share of disbursed principal by product, vintage quarter and months on book."""
    disbursed = F.col("disbursed")
    extracted = F.col("extract_date")
    is_delinquent = (F.col("dpd") > dpd_threshold) & ~rules.is_closed()
    months_on_book = (
        (F.year(extracted) - F.year(disbursed)) * 12
        + F.month(extracted)
        - F.month(disbursed)
    )
    return (
        extracts.withColumn("disbursed", parse_date("disbursed_date"))
        .filter(disbursed <= extracted)
        .groupBy(
            "product",
            F.trunc(disbursed, "quarter").alias("vintage"),
            months_on_book.alias("months_on_book"),
        )
        .agg(
            F.count("*").alias("loan_rows"),
            sum_or_zero("principal").alias("principal"),
            F.count_if(is_delinquent).alias("late_rows"),
            sum_or_zero("outstanding", where=is_delinquent).alias("late_outstanding"),
        )
        .withColumn("late_share", ratio("late_outstanding", "principal"))
    )
