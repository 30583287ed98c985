"""Exact sums, means and ratios of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerhouse.functions.columns import ColumnOrName, as_column
from tellerhouse.schemas import MONEY, MONEY_TOTAL


def sum_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate: sum the rows matching ``where`` as ``decimal(28,2)``; 0 if there are no non-null values."""
    filtered_amount = amount if where is None else F.when(where, as_column(amount))
    return F.coalesce(F.sum(filtered_amount), F.lit(0)).cast(MONEY_TOTAL)


def as_money(amount: ColumnOrName) -> Column:
    """Cast the amount to ``decimal(18,2)``, the type used in published marts; null on overflow."""
    return as_column(amount).try_cast(MONEY)


def money_sum(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate: sum the rows matching ``where`` as ``decimal(18,2)``; null on empty input or overflow."""
    return as_money(
        F.sum(amount if where is None else F.when(where, as_column(amount)))
    )


def divide_half_up(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide to two decimal places, rounding half away from zero; null if the divisor is 0.

    Decimal division already rounds at a fixed scale, and double rounding can be off by a cent. Subtracting the
    remainder first makes the division exact.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    numerator = F.abs(dividend) * 200 + F.abs(divisor)
    denominator = F.when(divisor != 0, F.abs(divisor) * 2)
    hundredths = (numerator - numerator % denominator) / denominator
    return (
        F.when((dividend < 0) == (divisor < 0), hundredths).otherwise(-hundredths) / 100
    )


def mean_amount(amount: ColumnOrName) -> Column:
    """Aggregate: return the mean of the non-null amounts, rounded half-up to two decimal places."""
    return divide_half_up(F.sum(amount), F.count(amount)).cast("decimal(19,2)")


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-up to two decimal places; 0 if undefined."""
    return F.coalesce(divide_half_up(as_column(part) * 100, total), F.lit(0)).cast(
        "decimal(25,2)"
    )


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double; null if the divisor is 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def basis_points(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part / total`` in basis points, unrounded; null if ``total`` is 0."""
    return ratio(part, total) * 10_000
