"""Column profiling with exact statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_column_metadata(df: DataFrame) -> Column:
    """Return an expression that emits one row per column: ``column_name``, 1-based ``column_no`` and ``data_type``."""
    column_structs = [
        F.struct(F.lit(name.lower()), F.lit(position), F.lit(data_type))
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return F.inline(F.array(*column_structs)).alias(
        "column_name", "column_no", "data_type"
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute row, null, blank and distinct counts and the maximum string length for each group and column.

    Rows are first counted by value, which distributes large groups across tasks and partially aggregates frequent
    values before the shuffle. Blank counts and lengths apply to string columns only.
    """
    string_df = df.select(*group_by, *[F.col(name).cast("string") for name in columns])
    unpivoted = string_df.unpivot(list(group_by), list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy(*group_by, "column_name", "value").agg(
        F.count("*").alias("rows")
    )

    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    return value_counts.groupBy(*group_by, "column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias(
            "null_count"
        ),
        F.sum(F.when(F.trim("value") == "", F.col("rows")).otherwise(0)).alias(
            "blank_count"
        ),
        F.count("value").alias("distinct_count"),
        F.max(F.when(F.col("column_name").isin(string_cols), F.length("value"))).alias(
            "max_length"
        ),
    )
