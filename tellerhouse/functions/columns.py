"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def most_frequent(
    value: ColumnOrName, count: ColumnOrName, among: Column | None = None
) -> Column:
    """Aggregate: return the ``value`` with the highest ``count``, breaking ties by smallest value, nulls first."""
    sort_key = F.struct(
        (-as_column(count)).alias("rank"), as_column(value).alias("value")
    )
    return F.min(sort_key if among is None else F.when(among, sort_key))["value"]
