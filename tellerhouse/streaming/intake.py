"""Streaming counterparts of the batch load: ingesting, deduplicating, validating and correcting transactions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tellerhouse.plans import gold, silver
from tellerhouse.plans.upsert import TransactionStore
from tellerhouse.schemas import TABLES
from tellerhouse.sources.feeds import with_ingest_date, with_ingest_ts
from tellerhouse.sources.scratch import cached
from tellerhouse.sources.versioned import Note, VersionedTable
from tellerhouse.streaming.jobs import StreamJob, TableJob, is_batch_committed


def with_occurrence_counts(raw_txns: DataFrame) -> DataFrame:
    """Return the stream's rows plus, for each ID in a batch, one row with its running occurrence count.

    The count is the only state, and it is partially aggregated before the shuffle. ``dropDuplicates`` would send
    every duplicate of an ID to one task and keep an arbitrary one.
    """
    occurrence_counts = raw_txns.groupBy("txn_id").agg(F.count("*").alias("times_seen"))
    return raw_txns.unionByName(occurrence_counts, allowMissingColumns=True)


def get_first_occurrences(batch_df: DataFrame) -> DataFrame:
    """Return the first record of each previously unseen ID in a batch from :func:`with_occurrence_counts`."""
    is_data_row = F.col("times_seen").isNull()
    columns = batch_df.drop("times_seen").columns
    record = F.struct(*[name for name in silver.DEDUP_ORDER if name in columns])
    per_id = batch_df.groupBy("txn_id").agg(
        F.min(F.when(is_data_row, record)).alias("first"),
        (F.count_if(is_data_row) == F.max("times_seen")).alias("is_new"),
    )
    return per_id.filter("is_new").select("txn_id", "first.*").select(*columns)


class BronzeIngest(StreamJob):
    """Appends every incoming row to a bronze dataset partitioned by ingest date."""

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        (raw_txns,) = streams
        bronze_df = with_ingest_ts(with_ingest_date(raw_txns, "file_name"))
        return (
            bronze_df.writeStream.format("parquet")
            .partitionBy("ingest_date")
            .option("path", f"{self.root}/bronze")
        )

    def result(self) -> DataFrame:
        schema = f"{TABLES['raw_txns'].toDDL()}, ingest_ts timestamp, ingest_date date"
        return self.spark.read.schema(schema).parquet(f"{self.root}/bronze")


class Deduplication(TableJob):
    """Deduplicates transactions, however late a duplicate arrives. Files must arrive complete and in order."""

    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_occurrence_counts(stream)

    def commit(self, batch_df: DataFrame, note: Note) -> None:
        self.table.append(get_first_occurrences(batch_df), note)


@dataclass(frozen=True)
class ValidateAndRoute(TableJob):
    """Normalizes each incoming row, adds its account owner and routes it to the clean or the quarantine table."""

    accounts: DataFrame

    partition_by = "posting_date"

    @property
    def quarantine(self) -> VersionedTable:
        """The rejected rows, with their rejection reason."""
        return VersionedTable(self.spark, f"{self.root}/quarantine")

    def outputs(self) -> list[VersionedTable]:
        return [self.table, self.quarantine]

    def commit(self, batch_df: DataFrame, note: Note) -> None:
        with cached(silver.validate(batch_df, self.accounts)) as validated:
            if not is_batch_committed(self.quarantine, note["batch_id"]):
                self.quarantine.append(validated.filter(~silver.is_valid()), note)
            self.table.append(
                validated.filter(silver.is_valid()).drop("bad_reason"), note
            )


class CorrectionMerge(TableJob):
    """Upserts corrections into stored transactions. Load the originals into :attr:`store` before starting the job."""

    @property
    def store(self) -> TransactionStore:
        """The transaction store that corrections are applied to."""
        return TransactionStore(self.spark, f"{self.root}/table")

    @property
    def table(self) -> VersionedTable:
        return self.store.table

    def commit(self, batch_df: DataFrame, note: Note) -> None:
        with cached(batch_df) as corrections:
            self.store.supersede_originals(corrections, note)

    def compact(self, batch_count: int) -> None:
        super().compact(batch_count)
        self.store.rows.compact()

    def result(self) -> DataFrame:
        return self.store.read()


@dataclass(frozen=True)
class FraudMart(TableJob):
    """Incrementally maintains daily fraud metrics per channel, using static corrections and master data.

    The table is initialized with the totals of the corrections. Each batch then adds its new, uncorrected
    transactions, so earlier transactions are never reread.
    """

    txn_updates: DataFrame
    accounts: DataFrame
    fraud_labels: DataFrame

    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_occurrence_counts(stream.drop("device_id", "city"))

    def commit(self, batch_df: DataFrame, note: Note) -> None:
        running_totals = (
            self.table.read() if self.table.exists() else self._totals(self.txn_updates)
        )
        new_txns = get_first_occurrences(batch_df).select(
            "txn_id", "account_id", "txn_ts", "amount", "channel", "status"
        )
        with cached(silver.filter_uncorrected(new_txns, self.txn_updates)) as originals:
            self.table.overwrite(
                gold.merge_fraud_totals(
                    running_totals, self._totals(originals, deduplicated=True)
                ),
                note,
            )

    def result(self) -> DataFrame:
        return gold.format_fraud_mart(self.table.read())

    def _totals(self, txns: DataFrame, deduplicated: bool = False) -> DataFrame:
        labelled = silver.attach_fraud_labels(txns, self.fraud_labels, deduplicated)
        validated = silver.validate(labelled, self.accounts, keys_like=txns)
        return gold.fraud_totals(validated.filter(silver.is_valid()))
