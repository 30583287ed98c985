"""Bronze layer: raw feeds stored as delivered, with source and ingestion metadata.

No rows are validated or dropped here, so downstream layers can always be rebuilt without the source systems.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.operators.figures import value_counts
from tellerhouse.operators.joins import union_all
from tellerhouse.operators.profile import explode_column_metadata, profile_columns
from tellerhouse.plans.warehouse import Warehouse
from tellerhouse.schemas import FEEDS, MASTER_FEEDS
from tellerhouse.session import run_concurrently
from tellerhouse.sources import files
from tellerhouse.sources.feeds import (
    CSV_GLOB,
    read_feed,
    with_ingest_date,
    with_ingest_ts,
    with_source_file,
)
from tellerhouse.sources.tables import store_dataset

# Feed paths relative to the raw folder. Each may be a single file or a directory of CSV files.
FEED_LOCATIONS = {
    "raw_txns": "transactions",
    "txn_updates": "txn_updates.csv",
    "accounts": "accounts.csv",
    "bank_customers": "customers.csv",
    "loans": "loans.csv",
    "cards": "cards.csv",
    "fraud_labels": "fraud_labels.csv",
    "branches": "branches.csv",
}
_OPTIONAL_FEED = "txn_updates"


@dataclass(frozen=True)
class RawFolder:
    """Landing directory for CSV feeds from the source systems.

    ``multiline`` allows line breaks in quoted fields. ``pattern`` is a file glob, such as ``*.csv.gz``.
    """

    path: str
    multiline: bool = False
    pattern: str = CSV_GLOB

    def location(self, feed: str) -> str:
        """Return the path to a feed's file or directory."""
        return f"{self.path}/{FEED_LOCATIONS[feed]}"

    def read(self, spark: SparkSession, feed: str) -> DataFrame:
        """Read a feed with its declared schema. A missing corrections feed is treated as empty."""
        skip_feed = feed == _OPTIONAL_FEED and not self.has(spark, feed)
        return read_feed(
            spark,
            [] if skip_feed else self.location(feed),
            FEEDS[feed],
            self.multiline,
            self.pattern,
        )

    def has(self, spark: SparkSession, feed: str) -> bool:
        """Return whether the feed's path exists."""
        return files.exists(spark, self.location(feed))

    def require_all_feeds(self, spark: SparkSession) -> None:
        """Raise ``FileNotFoundError`` listing any missing required feeds. Only corrections are optional."""
        required = [feed for feed in FEED_LOCATIONS if feed != _OPTIONAL_FEED]
        missing = [
            FEED_LOCATIONS[feed] for feed in required if not self.has(spark, feed)
        ]
        if missing:
            raise FileNotFoundError(
                f"The raw folder {self.path} lacks {', '.join(missing)}"
            )


def ingest_transactions(
    raw: RawFolder, warehouse: Warehouse, loaded_at: datetime | None = None
) -> DataFrame:
    """Overwrite the bronze transactions, partitioned by ingest date, and return the stored rows.

    Each source file has a single ingest date, so tasks write the rows they read without a shuffle.
    """
    raw_df = with_source_file(raw.read(warehouse.spark, "raw_txns"))
    enriched_df = with_ingest_ts(with_ingest_date(raw_df, "source_file"), loaded_at)
    bronze_df = store_dataset(
        enriched_df, warehouse.bronze_path("raw_txns"), "ingest_date"
    )
    warehouse.report(
        "bronze", "raw_txns", bronze_df, value_counts(bronze_df, "ingest_date")
    )
    return bronze_df


def ingest_corrections(
    raw: RawFolder, warehouse: Warehouse, loaded_at: datetime | None = None
) -> DataFrame:
    """Overwrite the bronze corrections and return the stored rows."""
    return _ingest_feed(
        with_source_file(raw.read(warehouse.spark, "txn_updates")),
        "txn_updates",
        warehouse,
        loaded_at,
    )


def ingest_master_data(
    raw: RawFolder, warehouse: Warehouse, loaded_at: datetime | None = None
) -> dict[str, DataFrame]:
    """Overwrite the six bronze master-data datasets and return their stored rows, keyed by feed."""
    jobs = [
        partial(
            _ingest_feed, raw.read(warehouse.spark, feed), feed, warehouse, loaded_at
        )
        for feed in MASTER_FEEDS
    ]
    return dict(zip(MASTER_FEEDS, run_concurrently(warehouse.spark, jobs)))


def profile_bronze_feeds(bronze_dfs: dict[str, DataFrame]) -> DataFrame:
    """Return one row per feed and source column with its position, stored type, and row, null and distinct counts."""
    return union_all(
        _profile_feed(feed, df.drop("ingest_ts")) for feed, df in bronze_dfs.items()
    )


def _ingest_feed(
    rows: DataFrame, feed: str, warehouse: Warehouse, loaded_at: datetime | None
) -> DataFrame:
    bronze_df = store_dataset(
        with_ingest_ts(rows, loaded_at), warehouse.bronze_path(feed)
    )
    warehouse.report("bronze", feed, bronze_df)
    return bronze_df


def _profile_feed(feed: str, rows: DataFrame) -> DataFrame:
    metadata = rows.sparkSession.range(1).select(
        F.lit(feed).alias("feed"), explode_column_metadata(rows)
    )
    profile = profile_columns(rows, rows.columns).select(
        "column_name", "row_count", "null_count", "distinct_count"
    )
    return (
        metadata.join(profile, "column_name", "left")
        .select(*metadata.columns, *profile.columns[1:])
        .fillna(0)
    )
