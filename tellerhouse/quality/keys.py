"""Primary key and referential integrity checks. The feeds imply these constraints but do not enforce them."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.joins import bloom_prefilter, union_all
from tellerhouse.operators.skew import fits_broadcast
from tellerhouse.sources.scratch import materialize


class ForeignKey(NamedTuple):
    """Each value of ``column`` in the child ``feeds`` should exist in the same column of one of the ``parents``."""

    column: str
    feeds: tuple[str, ...]
    parents: tuple[str, ...]


FOREIGN_KEYS = (
    ForeignKey("account_id", ("raw_txns", "txn_updates", "cards"), ("accounts",)),
    ForeignKey("customer_id", ("accounts", "loans", "cards"), ("bank_customers",)),
    ForeignKey("branch_code", ("accounts",), ("branches",)),
    ForeignKey("txn_id", ("fraud_labels",), ("raw_txns", "txn_updates", "ledger_txns")),
)


def audit_primary_key(feed: str, df: DataFrame) -> DataFrame:
    """Return one row of uniqueness metrics for a feed's first column. All nulls count as a single key.

    A key conflicts if its rows are not all identical. The first pass shuffles only keys; full rows are shuffled
    only for duplicate keys.
    """
    key = df.columns[0]
    duplicate_keys = materialize(df.groupBy(key).count().filter(F.col("count") > 1))
    variant_counts = (
        bloom_prefilter(df, duplicate_keys.select(key)).distinct().groupBy(key).count()
    )
    duplicate_count = duplicate_keys.agg(
        F.zeroifnull(F.sum(F.col("count") - 1))
    ).scalar()
    row_counts = df.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(key).isNull()).alias("null_key_rows"),
    )
    return row_counts.select(
        F.lit(feed).alias("feed"),
        *row_counts.columns,
        (F.col("row_count") - duplicate_count).alias("distinct_keys"),
        duplicate_count.alias("surplus_rows"),
        variant_counts.agg(F.count_if(F.col("count") > 1))
        .scalar()
        .alias("conflicting_keys"),
        (duplicate_count == 0).alias("key_is_unique"),
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_key: ForeignKey
) -> DataFrame:
    """Return the non-null foreign key values missing from every parent table, with their row counts per feed."""
    key = F.col(foreign_key.column).alias("missing_key")
    child_keys = union_all(
        tables[feed].select(
            F.lit(feed).alias("feed"),
            F.lit(foreign_key.column).alias("column_name"),
            key,
        )
        for feed in foreign_key.feeds
    )
    parent_keys = union_all(
        tables[parent].select(key) for parent in foreign_key.parents
    )
    if fits_broadcast(child_keys.select("missing_key")):
        parent_keys = bloom_prefilter(parent_keys, child_keys.select("missing_key"))
    key_counts = (
        child_keys.dropna()
        .groupBy(*child_keys.columns)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parent_keys.distinct(), "missing_key", "left_anti").select(
        *key_counts.columns
    )
