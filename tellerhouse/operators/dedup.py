"""Deduplication by key. Null keys are treated as a single key, and nulls sort first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row per key in ascending ``order_by`` order.

    Spark applies the one-row-per-key limit both before and after the shuffle, so each task emits at most one row
    per key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that appear in more than one row. No other column is read or shuffled."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select(key)
    )


def deduplicate_with_counts(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key in ascending ``order_by`` order, adding the key's original row count as ``copies``."""
    other_cols = [name for name in df.columns if name != key and name not in order_by]
    per_key = df.groupBy(key).agg(
        F.min(F.struct(*order_by, *other_cols)).alias("_row"),
        F.count("*").alias("copies"),
    )
    return per_key.select(key, "_row.*", "copies").select(*df.columns, "copies")
