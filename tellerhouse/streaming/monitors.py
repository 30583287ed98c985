"""Streaming jobs over the published ledger: customer totals, channel health, alerts and the spend report."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tellerhouse.analytics.customers import join_account_owners
from tellerhouse.functions import rules
from tellerhouse.functions.columns import most_frequent
from tellerhouse.functions.money import ratio, sum_or_zero
from tellerhouse.functions.times import local_date, to_micros, parse_date, utc_date
from tellerhouse.operators.joins import bloom_prefilter
from tellerhouse.operators.skew import row_salt
from tellerhouse.operators.temporal import merge_sessions, sessionize_by_slot
from tellerhouse.sources.ledger import get_current_rows
from tellerhouse.sources.revised import MergeOnReadTable
from tellerhouse.sources.scratch import cached
from tellerhouse.sources.versioned import Note
from tellerhouse.streaming.jobs import StreamJob, TableJob


@dataclass(frozen=True)
class CustomerActivity(TableJob):
    """Maintains each customer's successful transaction totals and preferred channel.

    Each customer row stores its per-channel totals, so a batch reads and writes only the rows of the customers
    it affects.
    """

    accounts: DataFrame

    @property
    def customers(self) -> MergeOnReadTable:
        """A merge-on-read table with the latest row for each customer."""
        return MergeOnReadTable(self.table, ("customer_id",))

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            get_current_rows(stream)
            .filter(rules.is_successful())
            .select(
                "account_id",
                "channel",
                F.col("txn_id").isNotNull().cast("bigint").alias("txn_count"),
                F.when(rules.is_debit(), F.col("amount")).alias("debit_amount"),
                F.when(rules.is_credit(), F.col("amount")).alias("credit_amount"),
                F.col("txn_ts").alias("last_txn_ts"),
            )
        )

    def commit(self, batch_df: DataFrame, note: Note) -> None:
        aggregations = [
            F.sum("txn_count").alias("txn_count"),
            sum_or_zero("debit_amount").alias("debit_amount"),
            sum_or_zero("credit_amount").alias("credit_amount"),
            F.max("last_txn_ts").alias("last_txn_ts"),
        ]
        per_account = batch_df.groupBy("account_id", "channel").agg(*aggregations)
        per_customer = (
            join_account_owners(per_account, self.accounts)
            .groupBy("customer_id", "channel")
            .agg(*aggregations)
        )
        with cached(per_customer) as batch_totals:
            per_channel = (
                self._with_stored(batch_totals)
                .groupBy("customer_id", "channel")
                .agg(*aggregations)
            )
            customers = per_channel.groupBy("customer_id").agg(
                *aggregations,
                F.coalesce(
                    most_frequent("channel", "txn_count"), F.lit(rules.NO_CHANNEL)
                ).alias("preferred_channel"),
                F.collect_list(F.struct(*per_channel.columns[1:])).alias("channels"),
            )
            self.customers.revise(customers, batch_totals.select("customer_id"), note)

    def compact(self, batch_count: int) -> None:
        super().compact(batch_count)
        self.customers.compact()

    def result(self) -> DataFrame:
        return self.customers.read().select(
            "customer_id",
            "txn_count",
            "debit_amount",
            "credit_amount",
            "preferred_channel",
            "last_txn_ts",
        )

    def _with_stored(self, batch_totals: DataFrame) -> DataFrame:
        if not self.table.exists():
            return batch_totals
        affected_customers = self.customers.rows_matching(
            batch_totals.select("customer_id")
        )
        return batch_totals.unionByName(
            affected_customers.select("customer_id", F.inline("channels"))
        )


@dataclass(frozen=True)
class ChannelHealth(TableJob):
    """Maintains each channel's attempts, failures and successful amount per sliding window."""

    length: str = "1 hour"
    slide: str = "15 minutes"

    output_mode = "update"
    partition_by = "month"

    def transform(self, stream: DataFrame) -> DataFrame:
        windows = get_current_rows(stream).groupBy(
            F.window("txn_ts", self.length, self.slide), "channel"
        )
        attempts = F.count("*")
        failures = F.count_if(F.col("status") == "FAILED")
        health = windows.agg(
            attempts.alias("attempts"),
            failures.alias("failures"),
            ratio(failures, attempts).alias("failure_rate"),
            sum_or_zero("amount", where=rules.is_successful()).alias("success_amount"),
        )
        start = F.col("window.start")
        month = F.trunc(utc_date(start), "month")
        return health.select(
            start.alias("window_start"), *health.columns[1:], month.alias("month")
        )

    def commit(self, batch_df: DataFrame, note: Note) -> None:
        with cached(batch_df) as windows:
            self.table.merge(windows, windows.select("window_start", "channel"), note)

    def result(self) -> DataFrame:
        return self.table.read().drop("month")


@dataclass(frozen=True)
class DebitBursts(TableJob):
    """Detects sessions of at least ``min_debits`` debits on one account, each within ``gap`` of the previous one.

    The table is a session changelog that an alerting service can consume: ``sign`` is 1 for a new session, and -1
    retracts a session that a later batch extended or merged with another. Sessions below the threshold are stored
    as well, since a late debit can turn them into a burst.
    """

    gap: timedelta = timedelta(minutes=10)
    min_debits: int = 3

    def transform(self, stream: DataFrame) -> DataFrame:
        debits = get_current_rows(stream).filter(rules.is_debit())
        return debits.select("account_id", "txn_ts", "amount").dropna(
            subset=["account_id", "txn_ts"]
        )

    def commit(self, batch_df: DataFrame, note: Note) -> None:
        aggregations = {
            "debit_count": F.count("*"),
            "debit_amount": sum_or_zero("amount"),
        }
        with (
            cached(
                sessionize_by_slot(
                    batch_df, "account_id", "txn_ts", self.gap, aggregations
                )
            ) as new_sessions,
            cached(self._stored_runs_near(new_sessions)) as existing_sessions,
        ):
            merged = merge_sessions(
                new_sessions.unionByName(existing_sessions), "account_id", self.gap
            )
            changes = merged.withColumn("sign", F.lit(1)).unionByName(
                existing_sessions.withColumn("sign", F.lit(-1))
            )
            self.table.append(_compute_net_changes(changes), note)

    def result(self) -> DataFrame:
        return _compute_net_changes(
            self.table.read().filter(F.col("debit_count") >= self.min_debits)
        ).drop("sign")

    def _stored_runs_near(self, new_sessions: DataFrame) -> DataFrame:
        """Return the current stored sessions within ``gap`` of the batch's time range for their account."""
        if not self.table.exists():
            return new_sessions.limit(0)
        time_bounds = new_sessions.groupBy(
            F.col("account_id").alias("reached_account")
        ).agg(
            F.timestamp_micros(
                F.unix_micros(F.min("first_ts")) - to_micros(self.gap)
            ).alias("since"),
            F.timestamp_micros(
                F.unix_micros(F.max("last_ts")) + to_micros(self.gap)
            ).alias("until"),
        )
        candidates = self.table.read().filter(
            F.col("last_ts") >= time_bounds.select(F.min("since")).scalar()
        )
        candidates = bloom_prefilter(candidates, new_sessions.select("account_id"))
        join_condition = F.expr(
            "account_id = reached_account AND last_ts >= since AND first_ts <= until"
        )
        return _compute_net_changes(
            candidates.join(time_bounds, join_condition, "left_semi")
        ).drop("sign")


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum ``sign`` over otherwise identical rows and drop those that net to zero."""
    grouped = changes.groupBy(*changes.drop("sign").columns)
    return grouped.agg(F.sum("sign").alias("sign")).filter(F.col("sign") != 0)


@dataclass(frozen=True)
class FraudLabelMatch(StreamJob):
    """Joins transactions to fraud reports filed within ``max_delay_days``, regardless of which arrives first.

    A stream's hot keys cannot be known in advance, so all transactions are salted. Reports are few, so each is
    replicated to every salt. ``salts`` must not change for the lifetime of a checkpoint.
    """

    max_delay_days: int = 30
    salts: int = 16

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        ledger, fraud_labels = streams
        txns = get_current_rows(ledger).select(
            "txn_id", "account_id", "txn_ts", "amount", "channel"
        )
        reports = fraud_labels.filter(rules.is_fraud_label()).select(
            "txn_id", "fraud_type", parse_date("reported_date").alias("reported_date")
        )
        exploded_salts = F.explode(F.lit(list(range(self.salts))))
        pairs = (
            txns.dropna(subset=["txn_id", "txn_ts"])
            .withColumn("salt", row_salt(txns, self.salts))
            .join(
                reports.dropna(subset=["txn_id", "reported_date"]).withColumn(
                    "salt", exploded_salts
                ),
                ["txn_id", "salt"],
            )
            .drop("salt")
            .withColumn("delay_days", F.datediff("reported_date", local_date("txn_ts")))
            .filter(F.col("delay_days").between(0, self.max_delay_days))
        )
        return pairs.writeStream.format("parquet").option("path", f"{self.root}/pairs")

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/pairs")


class SpendFromChanges(TableJob):
    """Maintains the daily spend report from the ledger's change feed, retracting deleted rows.

    Signed sums are order-independent, so a retraction may even arrive before its insertion.
    """

    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        sign = F.col("sign")
        net_amount_count = F.sum(F.when(F.col("amount").isNotNull(), sign))
        return (
            stream.filter(rules.is_successful())
            .groupBy(local_date("txn_ts").alias("txn_date"), "channel")
            .agg(
                F.sum(sign).alias("txn_count"),
                F.when(net_amount_count > 0, F.sum(sign * F.col("amount")))
                .cast("decimal(29,2)")
                .alias("total_amount"),
            )
        )

    def commit(self, batch_df: DataFrame, note: Note) -> None:
        with cached(batch_df) as daily_totals:
            self.table.merge(
                daily_totals.filter(F.col("txn_count") > 0),
                daily_totals.select("txn_date", "channel"),
                note,
            )
