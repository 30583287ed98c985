"""Temporal operators: as-of joins, consecutive event matching and sessionization.

A hot key can account for a large share of all rows, even within one hour, so no window spans all rows of a key. Rows
are either range partitioned or pre-aggregated to one row per time bucket before sorting.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.functions.columns import ColumnOrName
from tellerhouse.functions.times import to_micros, time_bucket
from tellerhouse.operators.running import with_previous_row
from tellerhouse.operators.skew import build_range_partitioner
from tellerhouse.sources.scratch import materialize

_AFTER_ALL_LEFT_ROWS = 2**31 - 1


def _is_within_span(
    start_ts: ColumnOrName, end_ts: ColumnOrName, max_gap: timedelta
) -> Column:
    return F.unix_micros(end_ts) - F.unix_micros(start_ts) <= to_micros(max_gap)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_cols: tuple[str, str],
    tolerance: timedelta,
    preferred: Sequence[Column] = (),
) -> DataFrame:
    """Join each left row to the latest strictly earlier right row with the same key, within ``tolerance``.

    ``time_cols`` names the left and right timestamp columns, and ``key`` must be the only column on both sides. Ties
    between right rows are broken by taking the first in ``preferred`` order. Unmatched left rows are dropped.

    Both sides are range partitioned and sorted together, and the last right row before each range boundary is
    carried forward across it.
    """
    left_time_col, right_time_col = time_cols
    tiebreak_window = Window.partitionBy(key, right_time_col).orderBy(
        *preferred, F.lit(0)
    )
    right_rows = right.dropna(subset=[key, right_time_col]).withColumn(
        "_place", F.row_number().over(tiebreak_window)
    )
    right_rows = materialize(
        right_rows.filter("_place = 1").select(
            key,
            F.col(right_time_col).alias("_instant"),
            F.lit(_AFTER_ALL_LEFT_ROWS).alias("_turn"),
            F.struct(*right.drop(key).columns).alias("_partner"),
        )
    )
    # The order of tied left rows does not matter, so use the partition ID to split even identical rows across ranges.
    left_rows = left.dropna(subset=[key, left_time_col]).withColumns(
        {"_instant": F.col(left_time_col), "_turn": F.spark_partition_id()}
    )
    unioned = left_rows.unionByName(right_rows, allowMissingColumns=True)
    partitioner = build_range_partitioner(unioned, [key, "_instant", "_turn"])

    # This unpartitioned window processes only one row per range.
    next_range_with_right_rows = F.lead("_range", default=partitioner.parts).over(
        Window.orderBy("_range")
    )
    carried_forward = (
        partitioner.numbered(right_rows, "_range")
        .groupBy("_range")
        .agg(
            F.max(F.struct(*right_rows.columns)).alias("last"),
            next_range_with_right_rows.alias("until"),
        )
        .select(
            "last.*",
            F.explode(F.sequence(F.col("_range") + 1, "until")).alias("_range"),
        )
    )
    range_window = Window.partitionBy("_range", key).orderBy("_instant", "_turn")
    latest_right_row = F.last("_partner", ignorenulls=True).over(
        range_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioner.numbered(unioned, "_range")
        .unionByName(carried_forward, allowMissingColumns=True)
        .withColumn("_partner", latest_right_row)
        .filter(_is_within_span(f"_partner.{right_time_col}", left_time_col, tolerance))
        .select(*left.columns, "_partner.*")
    )


def find_successors_within(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Return distinct rows within ``max_gap`` of their key's preceding row, with that row as ``previous``.

    Rows are ordered by ``time_col``, then by their remaining columns.
    """
    lagged = with_previous_row(
        materialize(df.distinct()), keys, [time_col, *df.drop(*keys, time_col).columns]
    )
    return lagged.filter(_is_within_span(f"previous.{time_col}", time_col, max_gap))


def sessionize_by_slot(
    events: DataFrame,
    key: str,
    time_col: str,
    max_gap: timedelta,
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events into one partial session per key and time bucket of length ``max_gap``.

    A key's events within one bucket always belong to the same session. Each partial session has ``first_ts``,
    ``last_ts`` and the given aggregations. Use :func:`merge_sessions` to combine adjacent ones.
    """
    buckets = events.groupBy(key, time_bucket(time_col, max_gap).alias("_slot"))
    return buckets.agg(
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    ).drop("_slot")


def merge_sessions(sessions: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``max_gap`` apart, summing their other columns."""
    sum_fields = [
        field
        for field in sessions.schema
        if field.name not in (key, "first_ts", "last_ts")
    ]
    window = Window.partitionBy(key).orderBy("first_ts")
    previous_end_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_breaks", ~_is_within_span(previous_end_ts, "first_ts", max_gap)
        )
        .withColumn("_run", F.count_if("_breaks").over(window))
        .groupBy(key, "_run")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *[
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in sum_fields
            ],
        )
        .drop("_run")
    )
