"""Data quality checks for the daily transaction files and their corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.functions.columns import most_frequent
from tellerhouse.functions.money import ratio, sum_or_zero
from tellerhouse.functions.times import delivery_date, parse_timestamp, utc_date
from tellerhouse.operators.joins import bloom_prefilter
from tellerhouse.operators.profile import profile_columns
from tellerhouse.plans.silver import get_corrected_ids, first_copies
from tellerhouse.schemas import TXN_COLUMNS, TXN_DETAILS
from tellerhouse.sources.feeds import with_ingest_date
from tellerhouse.sources.scratch import materialize


def daily_column_profile(raw_txns: DataFrame) -> DataFrame:
    """Compute null, blank and distinct counts and the maximum length of each column, per ingest date."""
    return profile_columns(
        with_ingest_date(raw_txns, "file_name"), TXN_COLUMNS, group_by=["ingest_date"]
    )


def value_drift(
    raw_txns: DataFrame,
    code_columns: Sequence[str] = ("channel", "txn_type", "status", "currency"),
) -> DataFrame:
    """Compare each day's distribution of codes and amounts (by order of magnitude) with that of the whole feed.

    ``drift`` is the total variation distance, from 0 to 1: the fraction of the day's rows that would have to change
    for the distributions to match. ``most_grown`` is the day's most over-represented value, which may be null.
    """
    magnitude = F.floor(F.log10(F.greatest(F.abs("amount"), F.lit(1))))
    binned_txns = with_ingest_date(raw_txns, "file_name").select(
        "ingest_date",
        *code_columns,
        F.when(F.col("amount").isNotNull(), F.concat(F.lit("1e"), magnitude)).alias(
            "amount"
        ),
    )
    unpivoted = binned_txns.unpivot("ingest_date", None, "column_name", "value")
    daily_counts = materialize(
        unpivoted.groupBy("ingest_date", "column_name", "value").count()
    )

    def with_group_total(
        counts: DataFrame, total_column: str, *group_by: str
    ) -> DataFrame:
        totals = daily_counts.groupBy(F.struct(*group_by).alias("group")).agg(
            F.sum("count").alias(total_column)
        )
        return counts.join(totals, F.struct(*group_by) == F.col("group")).drop("group")

    frequencies = with_group_total(
        daily_counts, "row_count", "ingest_date", "column_name"
    )
    frequencies = with_group_total(
        with_group_total(frequencies, "value_rows", "column_name", "value"),
        "feed_rows",
        "column_name",
    )
    share_diff = F.col("count") / F.col("row_count") - F.col("value_rows") / F.col(
        "feed_rows"
    )
    return frequencies.groupBy("ingest_date", "column_name", "row_count").agg(
        F.sum(F.greatest(share_diff, F.lit(0.0))).alias("drift"),
        most_frequent("value", share_diff).alias("most_grown"),
    )


def find_conflicting_duplicates(raw_txns: DataFrame) -> DataFrame:
    """Return the transactions that were resent with different values, and the columns that differ.

    Duplicates are rare, so a first pass finds the duplicate ids and only their rows are compared column by column.
    """
    txns_with_id = raw_txns.dropna(subset="txn_id")
    duplicate_ids = materialize(
        txns_with_id.groupBy("txn_id")
        .count()
        .filter(F.col("count") > 1)
        .select("txn_id")
    )
    variants = (
        bloom_prefilter(txns_with_id, duplicate_ids)
        .groupBy(*TXN_COLUMNS)
        .agg(
            F.count("*").alias("rows"),
            F.min("file_name").alias("first"),
            F.max("file_name").alias("last"),
        )
    )
    stats_by_id = variants.groupBy("txn_id").agg(
        F.sum("rows").alias("copies"),
        F.count("*").alias("variants"),
        F.concat_ws(
            ",", *[F.when(_has_multiple_values(name), name) for name in TXN_DETAILS]
        ).alias("differing_columns"),
        F.min("first").alias("first_file"),
        F.max("last").alias("last_file"),
    )
    return stats_by_id.filter(F.col("variants") > 1)


def _has_multiple_values(column: str) -> Column:
    """Build an aggregate that checks for multiple distinct values in a group, counting null as a value."""
    return (F.min(column) != F.max(column)) | F.count(column).between(
        1, F.count("*") - 1
    )


def arrival_delays(raw_txns: DataFrame) -> DataFrame:
    """Aggregate transactions by posting date and arrival lag, with the cumulative share received at each lag."""
    posting_date = utc_date(parse_timestamp("txn_ts"))
    delays = (
        first_copies(raw_txns, up_to="amount")
        .withColumn("posting_date", posting_date)
        .groupBy(
            "posting_date",
            F.datediff(delivery_date("file_name"), "posting_date").alias("lag_days"),
        )
        .agg(F.count("*").alias("txn_count"), sum_or_zero("amount").alias("amount"))
    )
    has_lag = F.col("lag_days").isNotNull()
    arrived_count = F.sum(F.when(has_lag, F.col("txn_count")))
    date_window = Window.partitionBy("posting_date")
    return delays.withColumn(
        "arrived_share",
        ratio(
            arrived_count.over(date_window.orderBy("lag_days")),
            arrived_count.over(date_window),
        ),
    )


def correction_changes(raw_txns: DataFrame, txn_updates: DataFrame) -> DataFrame:
    """Return one row per field changed by a correction, with its raw old and new values."""
    originals = first_copies(bloom_prefilter(raw_txns, get_corrected_ids(txn_updates)))
    joined = originals.alias("old").join(
        txn_updates.select(*TXN_COLUMNS).distinct().alias("new"), "txn_id"
    )
    fields = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[
                F.col(f"{side}.{name}").cast("string").alias(f"{side}_value")
                for side in ("old", "new")
            ],
        )
        for name in TXN_DETAILS
    ]
    field_values = joined.select("txn_id", F.inline(F.array(*fields)))
    return field_values.filter(
        ~F.col("old_value").eqNullSafe(F.col("new_value"))
    ).distinct()
