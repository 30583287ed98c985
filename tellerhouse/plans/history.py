"""Commit history, snapshot diffs and restatements from the published transaction table's retained snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.money import sum_or_zero
from tellerhouse.functions.times import REPORTING_ZONE, local_date
from tellerhouse.operators.joins import null_safe_semi_join, bloom_prefilter
from tellerhouse.schemas import TXN_COLUMNS
from tellerhouse.sources.ledger import Ledger
from tellerhouse.sources.scratch import materialize


def _aggregate_validity_intervals(
    ledger: Ledger, row_versions: DataFrame, *group_by: str
) -> DataFrame:
    """Aggregate row count and amount by group and validity interval, adding its start and end commit numbers."""
    intervals = row_versions.groupBy(
        *group_by, "added_snapshot_id", "removed_snapshot_id"
    ).agg(F.count("*").alias("rows"), F.sum("amount").alias("amount"))
    bounds = {
        "added_no": ledger.commit_no("added_snapshot_id"),
        "removed_no": ledger.commit_no("removed_snapshot_id"),
    }
    return intervals.withColumns(bounds)


def _is_in_any_snapshot() -> Column:
    """Return a predicate for validity intervals that cover at least one snapshot."""
    added = F.col("added_no")
    removed = F.col("removed_no")
    return added.isNotNull() & (removed.isNull() | (removed > added))


def snapshot_history(ledger: Ledger) -> DataFrame:
    """Return the commits in order, with added, removed and total row counts.

    A single scan aggregates the table to one row per commit, so the unpartitioned window only processes those rows.
    """
    row_count = F.col("rows")
    zero = F.lit(0).cast("bigint")
    visible = F.when(_is_in_any_snapshot(), row_count).otherwise(0)
    deltas = F.stack(
        F.lit(2),
        F.col("added_no"),
        row_count,
        zero,
        visible,
        F.col("removed_no"),
        zero,
        row_count,
        -visible,
    )
    per_commit = (
        _aggregate_validity_intervals(ledger, ledger.row_versions)
        .select(deltas.alias("commit_no", "added", "removed", "growth"))
        .groupBy("commit_no")
        .agg(*[F.sum(name).alias(name) for name in ("added", "removed", "growth")])
    )
    commits = ledger.snapshots.withColumn("commit_no", ledger.commit_no("snapshot_id"))
    return commits.join(per_commit, "commit_no", "left").select(
        *commits.columns,
        F.zeroifnull("added").alias("added_rows"),
        F.zeroifnull("removed").alias("removed_rows"),
        F.sum(F.zeroifnull("growth"))
        .over(Window.orderBy("commit_no"))
        .alias("total_rows"),
    )


def snapshot_sizes(ledger: Ledger) -> DataFrame:
    """Return one row with the retained snapshot count, the oldest snapshot ID, and the oldest and latest row counts."""
    return ledger.row_versions.select(
        F.lit(len(ledger.snapshot_ids)).cast("bigint").alias("snapshot_count"),
        F.lit(ledger.oldest).cast("bigint").alias("oldest_snapshot_id"),
        F.count_if(ledger.held_by(ledger.oldest)).alias("oldest_rows"),
        F.count_if(ledger.held_by(ledger.latest)).alias("latest_rows"),
    )


def snapshot_diff(ledger: Ledger, old_id: int, new_id: int) -> DataFrame:
    """Return the transactions inserted, updated or deleted between two snapshots.

    Each ID's rows are compared as multisets, so rows rewritten unchanged are ignored. The multisets differ only where
    a row's additions and removals do not cancel out, so only added or removed rows are compared, and only IDs with a
    net change are summarised.
    """
    sides = {"old": F.col("in_old"), "new": F.col("in_new")}
    rows = ledger.row_versions.withColumns(
        {"in_old": ledger.held_by(old_id), "in_new": ledger.held_by(new_id)}
    )
    row_delta = sides["new"].cast("int") - sides["old"].cast("int")
    net_deltas = (
        rows.filter(row_delta != 0)
        .groupBy(*TXN_COLUMNS)
        .agg(F.sum(row_delta).alias("balance"))
    )
    changed_ids = materialize(net_deltas.filter(F.col("balance") != 0).select("txn_id"))
    per_id = (
        bloom_prefilter(rows.filter(sides["old"] | sides["new"]), changed_ids)
        .groupBy("txn_id")
        .agg(
            *[
                F.count_if(visible).alias(f"{side}_rows")
                for side, visible in sides.items()
            ],
            *[
                F.sum(F.when(visible, F.col("amount"))).alias(f"{side}_amount")
                for side, visible in sides.items()
            ],
            *[
                F.min(F.when(visible, F.col("status"))).alias(f"{side}_status")
                for side, visible in sides.items()
            ],
        )
    )
    change_type = (
        F.when(F.col("old_rows") == 0, "INSERT")
        .when(F.col("new_rows") == 0, "DELETE")
        .otherwise("UPDATE")
    )
    return null_safe_semi_join(per_id, changed_ids).select(
        "txn_id", change_type.alias("change_type"), *per_id.columns[1:]
    )


def spend_restatement(ledger: Ledger, time_zone: str = REPORTING_ZONE) -> DataFrame:
    """Return the daily spend totals per channel that differ from their first published values."""
    group_keys = ("txn_date", "channel")
    spend = ledger.row_versions.filter(rules.is_successful()).withColumn(
        "txn_date", local_date("txn_ts", time_zone)
    )
    is_current = F.col("removed_no").isNull()
    per_commit = (
        _aggregate_validity_intervals(ledger, spend, *group_keys)
        .filter(_is_in_any_snapshot())
        .groupBy(
            *group_keys,
            "added_no",
            F.col("added_snapshot_id").alias("first_snapshot_id"),
        )
        .agg(
            F.sum("rows").alias("first_count"),
            sum_or_zero("amount").alias("first_amount"),
            F.sum(F.when(is_current, F.col("rows")).otherwise(0)).alias("rows_left"),
            sum_or_zero("amount", where=is_current).alias("amount_left"),
        )
    )
    daily_totals = per_commit.groupBy(*group_keys).agg(
        *[
            F.min_by(name, "added_no").alias(name)
            for name in ("first_snapshot_id", "first_count", "first_amount")
        ],
        F.sum("rows_left").alias("latest_count"),
        sum_or_zero("amount_left").alias("latest_amount"),
    )
    return daily_totals.filter(
        "first_count != latest_count OR first_amount != latest_amount"
    )
