"""Data quality queries over a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.operators.joins import union_all
from tellerhouse.quality import deliveries, keys, master_data
from tellerhouse.schemas import FEEDS
from tellerhouse.sources.tables import read_table, read_tables


def feed_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each feed's primary key is unique. Duplicates multiply transactions and balances downstream."""
    return union_all(
        keys.audit_primary_key(
            feed, read_table(spark, data_dir, feed).select(*schema.names)
        )
        for feed, schema in FEEDS.items()
    )


def feed_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphaned foreign keys in all feeds, so they can be fixed in the source systems."""
    table_names = {
        name
        for foreign_key in keys.FOREIGN_KEYS
        for name in (*foreign_key.feeds, *foreign_key.parents)
    }
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return union_all(
        keys.find_orphan_keys(tables, foreign_key) for foreign_key in keys.FOREIGN_KEYS
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each transaction column per ingest date, to detect declining feed quality."""
    return deliveries.daily_column_profile(read_table(spark, data_dir, "raw_txns"))


def feed_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift in the distribution of codes and amounts, to detect source system changes."""
    return deliveries.value_drift(read_table(spark, data_dir, "raw_txns"))


def master_data_violations(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 31)
) -> DataFrame:
    """Return implausible customer, account, loan and card records, with the rules they violate."""
    return union_all(
        master_data.find_violations(feed, read_table(spark, data_dir, feed), checks)
        for feed, checks in master_data.plausibility_rules(as_of).items()
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions with conflicting duplicates, where deduplication discards information."""
    return deliveries.find_conflicting_duplicates(
        read_table(spark, data_dir, "raw_txns")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each posting date's completeness by arrival lag, to decide when a day can be closed."""
    return deliveries.arrival_delays(read_table(spark, data_dir, "raw_txns"))


def correction_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a field-level audit trail of the changes made by corrections."""
    return deliveries.correction_changes(
        *read_tables(spark, data_dir, "raw_txns", "txn_updates")
    )
