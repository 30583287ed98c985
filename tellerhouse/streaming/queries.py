"""Entry points that run the streaming jobs over a directory of Parquet tables.

Each function replays whole tables through a new job in several batches, restarting the job between them, and
returns its final output.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.functions.money import sum_or_zero
from tellerhouse.sources.ledger import HISTORY_COLUMNS, change_feed
from tellerhouse.sources.scratch import new_scratch_path
from tellerhouse.sources.tables import read_table, read_tables
from tellerhouse.streaming import expiring, intake, monitors
from tellerhouse.streaming.replay import ReplaySource, replay

_SPEND_COLUMNS = ("txn_ts", "amount", "channel", "status")


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction files into bronze and return the row count, distinct ID count and amount per file."""
    bronze_df = replay(
        intake.BronzeIngest(spark, _create_job_root(spark)),
        _read_raw_txn_source(spark, data_dir),
    )
    return bronze_df.groupBy("file_name", "ingest_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("txn_id").alias("txn_ids"),
        sum_or_zero("amount").alias("amount"),
    )


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming transactions and return the first occurrence of each."""
    return replay(
        intake.Deduplication(spark, _create_job_root(spark)),
        _read_raw_txn_source(spark, data_dir),
    )


def stream_dedup_within_horizon(
    spark: SparkSession, data_dir: str, horizon_days: int = 2
) -> DataFrame:
    """Drop duplicates that arrive within ``horizon_days`` and return the remaining transactions."""
    return replay(
        expiring.HorizonDeduplication(spark, _create_job_root(spark), horizon_days),
        _read_raw_txn_source(spark, data_dir),
    )


def stream_validate_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route transactions to the clean or the quarantine table and return the row count and amount per outcome."""
    job = intake.ValidateAndRoute(
        spark, _create_job_root(spark), read_table(spark, data_dir, "accounts")
    )
    clean = replay(job, _read_raw_txn_source(spark, data_dir)).withColumn(
        "outcome", F.lit("CLEAN")
    )
    routed = clean.unionByName(
        job.quarantine.read().withColumnRenamed("bad_reason", "outcome")
    )
    return routed.groupBy("outcome", "posting_date", "channel").agg(
        F.count("*").alias("row_count"), sum_or_zero("amount").alias("amount")
    )


def stream_upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections into the stored transactions batch by batch and return the resulting table."""
    raw_txns, txn_updates = read_tables(spark, data_dir, "raw_txns", "txn_updates")
    job = intake.CorrectionMerge(spark, _create_job_root(spark))
    job.store.load_originals(raw_txns)
    return replay(job, ReplaySource(txn_updates, "txn_ts"))


def stream_channel_fraud_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fraud mart incrementally as transaction files arrive."""
    static_tables = read_tables(
        spark, data_dir, "txn_updates", "accounts", "fraud_labels"
    )
    return replay(
        intake.FraudMart(spark, _create_job_root(spark), *static_tables),
        _read_raw_txn_source(spark, data_dir),
    )


def stream_customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's totals and preferred channel incrementally from the ledger."""
    job = monitors.CustomerActivity(
        spark, _create_job_root(spark), read_table(spark, data_dir, "accounts")
    )
    return replay(
        job,
        _read_ledger_source(
            spark, data_dir, "txn_id", "account_id", "txn_type", *_SPEND_COLUMNS
        ),
    )


def stream_channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's volume and failure rate for every one-hour sliding window."""
    return replay(
        monitors.ChannelHealth(spark, _create_job_root(spark)),
        _read_ledger_source(spark, data_dir, *_SPEND_COLUMNS),
    )


def stream_debit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and return bursts of debits in the ledger stream."""
    ledger = _read_ledger_source(
        spark, data_dir, "account_id", "txn_ts", "amount", "txn_type"
    )
    return replay(monitors.DebitBursts(spark, _create_job_root(spark)), ledger)


def stream_fraud_label_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fraud report and transaction streams and return the matched pairs."""
    ledger = _read_ledger_source(
        spark, data_dir, "txn_id", "account_id", "txn_ts", "amount", "channel"
    )
    reports = ReplaySource(read_table(spark, data_dir, "fraud_labels"), "reported_date")
    return replay(
        monitors.FraudLabelMatch(spark, _create_job_root(spark)), ledger, reports
    )


def stream_fraud_label_match_bounded(
    spark: SparkSession, data_dir: str, lateness: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Join on-time fraud reports and card payments as they arrive, backfill the rest and return the matched pairs."""
    job = expiring.BoundedFraudMatch(spark, _create_job_root(spark), lateness)
    tables = read_tables(spark, data_dir, "card_txns", "card_fraud_labels")
    replay(job, *[ReplaySource(df, "received_at") for df in tables], in_step=True)
    job.catch_up()
    return job.result()


def stream_spend_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily spend report incrementally from the ledger's insertions and retractions."""
    changes = ReplaySource(
        change_feed(_read_ledger_source(spark, data_dir, *_SPEND_COLUMNS).rows),
        "snapshot_id",
    )
    return replay(monitors.SpendFromChanges(spark, _create_job_root(spark)), changes)


def _create_job_root(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")


def _read_raw_txn_source(spark: SparkSession, data_dir: str) -> ReplaySource:
    return ReplaySource(read_table(spark, data_dir, "raw_txns"), "file_name")


def _read_ledger_source(
    spark: SparkSession, data_dir: str, *columns: str
) -> ReplaySource:
    """Read ledger columns for replay by snapshot ID. IDs are not chronological, so whole weeks arrive out of order."""
    return ReplaySource(
        read_table(spark, data_dir, "ledger_txns").select(*columns, *HISTORY_COLUMNS),
        "added_snapshot_id",
    )
