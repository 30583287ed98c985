"""Streaming jobs with time-bounded state, which does not grow with the age of the stream."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.times import delivery_date, local_date, to_micros
from tellerhouse.operators.joins import join_dimension, bloom_prefilter
from tellerhouse.operators.skew import row_salt
from tellerhouse.plans.silver import DEDUP_ORDER
from tellerhouse.sources.scratch import cached, materialize, delete_materialized
from tellerhouse.sources.versioned import Note, VersionedTable
from tellerhouse.streaming.jobs import TableJob, is_batch_committed

_EPOCH_DATE = date(1970, 1, 1)
_PAYMENT_COLUMNS = ("auth_id", "card_id", "txn_ts", "amount", "channel")
_REPORT_COLUMNS = ("auth_id", "fraud_type", "reported_at")


@dataclass(frozen=True)
class HorizonDeduplication(TableJob):
    """Drops duplicate transactions that arrive within ``horizon_days`` of the last emitted row with the same ID.

    Time is measured by ``stream_date``, the latest date in the file names seen so far. Files must arrive complete and
    in order. The output is partitioned by that date and is the job's only state: each batch reads the IDs from the
    partitions within the horizon, and older partitions are never scanned again.
    """

    horizon_days: int = 2

    partition_by = "stream_date"

    def commit(self, batch_df: DataFrame, note: Note) -> None:
        stream_date = date.fromisoformat(
            next(self.table.notes("stream_date"), _EPOCH_DATE.isoformat())
        )
        first_files = batch_df.groupBy(delivery_date("file_name").alias("day")).agg(
            F.min("file_name")
        )
        first_file_by_date = dict(
            first_files.filter(F.col("day") > stream_date).collect()
        )
        candidate_dates = [
            F.when(F.col("file_name") >= name, day)
            for day, name in first_file_by_date.items()
        ]
        first_occurrences = batch_df.groupBy(
            "txn_id",
            F.array_max(F.array(F.lit(stream_date), *candidate_dates)).alias(
                "stream_date"
            ),
        ).agg(F.min(F.struct(*DEDUP_ORDER)).alias("first"))
        emitted = self._not_suppressed(first_occurrences, stream_date).select(
            "txn_id", "first.*", "stream_date"
        )
        updated_note = {
            **note,
            "stream_date": max(first_file_by_date, default=stream_date).isoformat(),
        }
        self.table.append(
            emitted.select(*batch_df.columns, "stream_date"), updated_note
        )

    def _not_suppressed(
        self, first_occurrences: DataFrame, stream_date: date
    ) -> DataFrame:
        """Drop duplicates within the horizon. Input has one row per ID and date, which bounds the window size."""
        if self.table.exists():
            unexpired = self.table.read(
                partitions=[
                    stream_date - timedelta(age) for age in range(self.horizon_days + 1)
                ]
            )
            first_occurrences = first_occurrences.unionByName(
                unexpired.select("txn_id", "stream_date"), allowMissingColumns=True
            )

        def append_if_outside_horizon(acc: Column, day: Column) -> Column:
            is_duplicate = F.datediff(day, F.array_max(acc)) <= self.horizon_days
            return F.when(is_duplicate, acc).otherwise(F.array_append(acc, day))

        days = F.sort_array(
            F.collect_set("stream_date").over(Window.partitionBy("txn_id"))
        )
        already_emitted = F.bool_or(F.isnull("first")).over(
            Window.partitionBy("txn_id", "stream_date")
        )
        emit_dates = F.aggregate(
            "days", F.array().cast("array<date>"), append_if_outside_horizon
        )
        annotated = first_occurrences.withColumn("days", days).withColumn(
            "remembered", already_emitted
        )
        return annotated.filter(
            ~F.col("remembered") & F.array_contains(emit_dates, F.col("stream_date"))
        )


@dataclass(frozen=True)
class BoundedFraudMatch(TableJob):
    """Joins card payments to fraud reports filed within ``max_delay_days``, regardless of which arrives first.

    Both streams must advance in ``received_at`` order. Rows received within ``lateness`` of their event time go
    through a watermarked stream-stream join, which evicts them once no on-time match can still arrive. All others
    are stored in :attr:`stragglers` and matched by :meth:`catch_up`. Payments are salted to mitigate skew, and reports
    are replicated to every salt. ``salts`` must not change for the lifetime of a checkpoint.
    """

    lateness: timedelta = timedelta(hours=72)
    max_delay_days: int = 30
    salts: int = 16

    @property
    def punctual(self) -> VersionedTable:
        """Payments and reports that arrived on time. Payments have a ``txn_ts``; reports have a ``reported_at``."""
        return VersionedTable(self.spark, f"{self.root}/punctual")

    @property
    def stragglers(self) -> VersionedTable:
        """Payments and reports that arrived late, before their event time, or with a null ``received_at``."""
        return VersionedTable(self.spark, f"{self.root}/stragglers")

    def outputs(self) -> list[VersionedTable]:
        return [self.table, self.punctual, self.stragglers]

    def transform(self, *streams: DataFrame) -> DataFrame:
        card_txns, labels = streams
        payments = self._side(card_txns, _PAYMENT_COLUMNS)
        reports = self._side(labels.filter(rules.is_fraud_label()), _REPORT_COLUMNS)
        # Spark drops rows that fall exactly on the watermark, so add one second to the delay.
        watermark_delay = f"{int(self.lateness.total_seconds()) + 1} seconds"
        salted_payments = payments.filter("punctual").withColumn(
            "salt", row_salt(payments, self.salts)
        )
        salted_reports = reports.filter("punctual").withColumn(
            "salt", F.explode(F.lit(list(range(self.salts))))
        )
        join_condition = F.expr(
            "p.auth_id = r.auth_id AND p.salt = r.salt AND reported_at >= txn_ts - INTERVAL 1 DAY "
            f"AND reported_at <= txn_ts + INTERVAL {self.max_delay_days + 1} DAYS"
        )
        pairs = (
            salted_payments.withWatermark("txn_ts", watermark_delay)
            .alias("p")
            .join(
                salted_reports.withWatermark("reported_at", watermark_delay).alias("r"),
                join_condition,
            )
            .select("p.auth_id", *_PAYMENT_COLUMNS[1:], *_REPORT_COLUMNS[1:])
        )
        return pairs.unionByName(payments, allowMissingColumns=True).unionByName(
            reports, allowMissingColumns=True
        )

    def commit(self, batch_df: DataFrame, note: Note) -> None:
        """Route a batch's joined pairs and input rows to their tables. ``punctual`` is null only for joined pairs."""
        with cached(batch_df) as df:
            for table, is_on_time in ((self.punctual, True), (self.stragglers, False)):
                if not is_batch_committed(table, note["batch_id"]):
                    input_rows = df.filter(F.col("punctual") == is_on_time)
                    table.append(
                        input_rows.withColumn(
                            "batch_id", F.lit(note["batch_id"]).cast("long")
                        ),
                        note,
                    )
            self.table.append(
                self._disputes(df.filter(F.isnull("punctual")), "STREAM"), note
            )

    def catch_up(self) -> None:
        """Backfill new matches involving :attr:`stragglers` since the last call. The streams must be stopped."""
        backfilled_batch_id = next(self.table.notes("caught_up"), -1)
        latest_batch_id = next(self.table.notes("batch_id"), -1)
        if latest_batch_id == backfilled_batch_id:
            return
        late, on_time = (
            table.read().filter(F.col("batch_id") <= latest_batch_id)
            for table in (self.stragglers, self.punctual)
        )
        candidates = materialize(
            late.unionByName(bloom_prefilter(on_time, late.select("auth_id")))
        )
        payments, reports = (
            candidates.filter(F.isnotnull(columns[2])).select(
                *columns, F.struct("punctual", "batch_id").alias(side)
            )
            for side, columns in (
                ("payment", _PAYMENT_COLUMNS),
                ("report", _REPORT_COLUMNS),
            )
        )
        pairs = join_dimension(payments, reports, "auth_id", "inner").filter(
            "NOT (payment.punctual AND report.punctual)"
        )
        new_pairs = pairs.filter(
            F.greatest("payment.batch_id", "report.batch_id") > backfilled_batch_id
        )
        self.table.append(
            self._disputes(new_pairs, "CATCH_UP"), {"caught_up": latest_batch_id}
        )
        delete_materialized(candidates)

    def _side(self, df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
        event_time_col = columns[2]
        lag_micros = F.unix_micros("received_at") - F.unix_micros(event_time_col)
        is_on_time = lag_micros.between(0, to_micros(self.lateness)).eqNullSafe(True)
        return df.filter(F.isnotnull(event_time_col)).select(
            *columns, is_on_time.alias("punctual")
        )

    def _disputes(self, pairs: DataFrame, matched_in: str) -> DataFrame:
        delay_days = F.datediff(local_date("reported_at"), local_date("txn_ts"))
        valid_pairs = pairs.filter(delay_days.between(0, self.max_delay_days))
        return valid_pairs.select(
            *_PAYMENT_COLUMNS,
            *_REPORT_COLUMNS[1:],
            delay_days.alias("delay_days"),
            F.lit(matched_in).alias("matched_in"),
        )
