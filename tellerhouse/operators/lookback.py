"""Point-in-time features per key: trailing sums, the previous timestamp and first-seen flags.

A trailing sum is the difference of two running totals, so its cost is independent of the number of rows in the window.
Most keys use window functions. Rows with hot keys are materialized once and summed over balanced range partitions, so
the number of tasks per key scales with its row count, even if all of its rows fall within a short period.

Each task holds one sorted copy of its rows per window at the same time, so the task count is based on the row count.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tellerhouse.functions.times import to_micros
from tellerhouse.operators.joins import join_dimension
from tellerhouse.operators.running import with_running_totals, with_previous_row
from tellerhouse.operators.skew import Salting, estimate_task_count
from tellerhouse.sources.scratch import materialize, delete_materialized


def _trailing_sum(value: Column, window: WindowSpec, duration: int) -> Column:
    """Sum ``value`` over rows that precede the current row by 1 to ``duration`` units of the window's sort key."""
    running_sums = [
        F.sum(value).over(window.rangeBetween(Window.unboundedPreceding, -offset))
        for offset in (1, duration + 1)
    ]
    return F.zeroifnull(running_sums[0]) - F.zeroifnull(running_sums[1])


@dataclass(frozen=True)
class Lookback:
    """Features derived from a row's history: rows with the same key and a strictly earlier timestamp.

    ``totals`` maps each output column to a value to sum and a lookback duration. ``novelties`` maps each first-seen
    flag to its source column; the flag is true if the value is absent from the history, and null if the value is null.
    ``previous_ts``, the latest timestamp in the history, is always added.
    """

    key: str
    time: str
    totals: Mapping[str, tuple[Column, timedelta]]
    novelties: Mapping[str, str] = field(default_factory=dict)

    def apply(self, events: DataFrame) -> DataFrame:
        """Add the feature columns, dropping events with a null key or timestamp. Pass only the columns needed."""
        events = events.dropna(subset=[self.key, self.time])
        output_cols = [*events.columns, *self.totals, "previous_ts", *self.novelties]
        num_tasks = estimate_task_count(events)
        salting = Salting.for_rows(events, self.key, fewest_parts=num_tasks)
        if not salting.salts:
            return self._for_quiet_keys(events, num_tasks).select(*output_cols)
        regular_key_features = self._for_quiet_keys(
            events.filter(~salting.is_hot()), num_tasks
        )
        hot_key_features = self._for_hot_keys(
            materialize(events.filter(salting.is_hot()))
        )
        return regular_key_features.select(*output_cols).unionByName(
            hot_key_features.select(*output_cols)
        )

    def _for_quiet_keys(self, events: DataFrame, num_tasks: int) -> DataFrame:
        window = Window.partitionBy(self.key).orderBy("_micros")
        features = {
            name: _trailing_sum(value, window, to_micros(duration))
            for name, (value, duration) in self.totals.items()
        }
        features["previous_ts"] = F.max(self.time).over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        for name, source_col in self.novelties.items():
            first_seen_ts = F.min(self.time).over(
                Window.partitionBy(self.key, source_col)
            )
            features[name] = F.when(
                F.col(source_col).isNotNull(), F.col(self.time) == first_seen_ts
            )
        return (
            events.repartition(num_tasks, self.key)
            .withColumn("_micros", F.unix_micros(self.time))
            .withColumns(features)
        )

    def _for_hot_keys(self, events: DataFrame) -> DataFrame:
        """Compute features once per key and timestamp and join them back, since tied rows share the same history."""
        sums = [F.sum(value).alias(name) for name, (value, _) in self.totals.items()]
        totals_by_ts = materialize(events.groupBy(self.key, self.time).agg(*sums))
        enriched = join_dimension(
            events, materialize(self._histories(totals_by_ts)), [self.key, self.time]
        )
        delete_materialized(totals_by_ts)
        for name, source_col in self.novelties.items():
            first_seen = events.groupBy(self.key, source_col).agg(
                F.min(self.time).alias(name)
            )
            enriched = join_dimension(
                enriched, first_seen, [self.key, source_col], keys_like=events
            )
            enriched = enriched.withColumn(name, F.col(self.time) == F.col(name))
        return enriched

    def _histories(self, totals_by_ts: DataFrame) -> DataFrame:
        """Compute the trailing sums and ``previous_ts`` for each key and timestamp.

        A marker row at the start of each lookback window captures the running total to subtract.
        """
        durations = {
            name: to_micros(duration) for name, (_, duration) in self.totals.items()
        }
        is_event_row = F.col("_shift") == 0
        with_markers = totals_by_ts.withColumn(
            "_shift",
            F.explode(
                F.lit([-duration for duration in sorted({0, *durations.values()})])
            ),
        )
        running_totals = with_running_totals(
            with_markers.withColumn("_at", F.unix_micros(self.time) + F.col("_shift")),
            order_by=["_at", "_shift"],
            totals={
                f"_up_to_{name}": F.when(is_event_row, F.col(name))
                for name in durations
            },
            group_by=self.key,
        )

        def sum_over_lookback(name: str) -> Column:
            running_total = F.col(f"_up_to_{name}")
            total_before_window = F.max(
                F.when(F.col("_shift") == -durations[name], running_total)
            )
            return (
                F.max(F.when(is_event_row, running_total - F.zeroifnull(name)))
                - total_before_window
            ).alias(name)

        lagged = with_previous_row(
            totals_by_ts.select(self.key, self.time), [self.key], [self.time]
        )
        grouped = running_totals.unionByName(lagged, allowMissingColumns=True).groupBy(
            self.key, self.time
        )
        return grouped.agg(
            *map(sum_over_lookback, durations),
            F.max(f"previous.{self.time}").alias("previous_ts"),
        )
