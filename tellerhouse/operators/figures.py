"""DataFrame-level metrics. Control metrics share the columns ``metric``, ``label`` and ``figure``."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_scalar(df: DataFrame, aggregate: Column) -> Any:
    """Eagerly evaluate a single aggregate over all rows and return its value."""
    (value,) = df.agg(aggregate).first()
    return value


def compute_global_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute the named aggregates in a single pass, returning one metric row with a null label for each."""
    aggregated = df.agg(
        *[value.cast("bigint").alias(metric) for metric, value in aggregates.items()]
    )
    metrics = aggregated.unpivot([], list(aggregates), "metric", "figure")
    return metrics.select("metric", F.lit(None).cast("string").alias("label"), "figure")


def row_count(df: DataFrame, metric: str = "rows") -> DataFrame:
    """Return the row count as a single metric."""
    return compute_global_metrics(df, **{metric: F.count("*")})


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows per value of each column, including nulls, in a single pass. The metric name is the column name."""
    as_strings = df.select(*[F.col(name).cast("string") for name in columns])
    unpivoted = as_strings.unpivot([], list(columns), "metric", "label")
    return unpivoted.groupBy("metric", "label").agg(F.count("*").alias("figure"))


def compute_uniqueness_metric(df: DataFrame, key: str) -> DataFrame:
    """Compute the ``<key>_unique`` metric: 1 if there are no duplicate keys, otherwise 0. Null counts as a key."""
    return compute_global_metrics(
        df.groupBy(key).count(),
        **{f"{key}_unique": F.count_if(F.col("count") > 1) == 0},
    )
