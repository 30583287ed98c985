"""Running totals, row numbers, previous rows and quantile scores over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.operators.skew import build_range_partitioner
from tellerhouse.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    group_by: str | None = None,
) -> DataFrame:
    """Add a running total, including the current row, for each entry in ``totals``. Use ``lit(1)`` for row numbers.

    Rows are sorted by ``order_by`` ascending, nulls first, within each non-null ``group_by`` value or across the whole
    DataFrame. A plain window would sort the largest group in one task, so rows are range partitioned and each range
    is summed independently. Groups that cross a range boundary are offset by their total from earlier ranges. The
    input is read more than once, so materialize it first if it is expensive to compute.
    """
    group_cols = [group_by] if group_by else []
    partitioner = build_range_partitioner(df, [*group_cols, *order_by])
    partitioned = partitioner.numbered(df, "_range")

    boundary_group_rows = partitioned
    if group_by:
        boundary_groups = partitioner.cuts.select(
            F.explode(f"cuts.{group_by}").alias(group_by)
        )
        boundary_group_rows = partitioner.numbered(
            df.join(F.broadcast(boundary_groups), group_by, "left_semi"), "_range"
        )
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = boundary_group_rows.groupBy("_range", *group_cols).agg(
        *[
            F.sum(F.sum(value)).over(offset_window).alias(f"_before_{name}")
            for name, value in totals.items()
        ]
    )

    # Only the groups at a range's two boundaries can extend beyond it, so at most two rows per range are broadcast.
    joined = partitioned.join(F.broadcast(offsets), ["_range", *group_cols], "left")
    running_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.select(
        *df.columns,
        *[
            (
                F.zeroifnull(F.sum(value).over(running_window))
                + F.zeroifnull(f"_before_{name}")
            ).alias(name)
            for name, value in totals.items()
        ],
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the preceding row's ``order_by`` values as the struct ``previous``.

    The first row of each key is dropped, as are columns outside ``keys`` and ``order_by``.

    Rows are range partitioned. ``lag`` cannot cross a range boundary, so each boundary row is also copied to the end
    of the preceding range. The input is read more than once.
    """
    partitioner = build_range_partitioner(df, [*keys, *order_by])
    boundary_rows = partitioner.cuts.select(
        F.posexplode("cuts").alias("_range", "row")
    ).select("row.*", "_range")
    window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    return (
        partitioner.numbered(df.select(*partitioner.columns), "_range")
        .unionByName(boundary_rows)
        .select(
            *partitioner.columns,
            F.lag(F.struct(*order_by)).over(window).alias("previous"),
        )
        .filter(F.col("previous").isNotNull())
    )


def with_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], levels: int
) -> DataFrame:
    """Add a quantile score from 1 to ``levels`` per measure, based on the exact fraction of rows with a smaller value.

    Measures must be non-null numbers with at most two decimal places. Ties get the same score. Only the quantile
    thresholds are computed, so input rows are never ranked or joined. The input is read more than once.
    """
    values = df.select(
        *[
            measure.cast("decimal(38,2)").alias(name)
            for name, measure in measures.items()
        ]
    )
    value_counts = materialize(
        values.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    row_count = df.count()
    cumulative_counts = with_running_totals(
        value_counts, ["value"], {"at_most": F.col("count")}, group_by="measure"
    )
    threshold_exprs = [
        F.min(F.when(F.col("at_most") * levels >= level * row_count, F.col("value")))
        for level in range(1, levels)
    ]
    thresholds = dict(
        cumulative_counts.groupBy("measure").agg(F.array(*threshold_exprs)).collect()
    )
    return df.withColumns(
        {
            name: sum(
                (
                    (measure > F.lit(threshold)).cast("int")
                    for threshold in thresholds.get(name, [])
                ),
                F.lit(1),
            )
            for name, measure in measures.items()
        }
    )
