"""Silver layer: deduplicate, correct, validate and label transactions; add customer age bands and loan asset classes.

The DataFrame transformations only build a query plan. The ``load_*`` functions execute it and write the result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.text import default_if_blank, normalize_code
from tellerhouse.functions.times import parse_timestamp, utc_date
from tellerhouse.operators.dedup import deduplicate, find_duplicate_keys
from tellerhouse.operators.figures import value_counts
from tellerhouse.operators.joins import join_dimension, bloom_split, union_all
from tellerhouse.operators.skew import fits_broadcast, estimate_task_count
from tellerhouse.plans.warehouse import Warehouse
from tellerhouse.schemas import TXN_COLUMNS, TXN_DETAILS
from tellerhouse.session import run_concurrently
from tellerhouse.sources.scratch import materialize, delete_materialized
from tellerhouse.sources.tables import read_tables, store_dataset

# Values of the record_source column.
ORIGINAL = "ORIGINAL"
CORRECTION = "CORRECTION"
# Composite key that distinguishes the stored versions of a transaction.
VERSION_KEY = ("txn_id", "record_source")

# Deduplication keeps the earliest delivery. The detail columns break ties, so reruns are deterministic.
DEDUP_ORDER = ("file_name", *TXN_DETAILS)

# Columns of the silver and quarantine tables.
_SHARED_COLUMNS = (
    "txn_id",
    "account_id",
    "customer_id",
    "branch_code",
    "txn_ts",
    "posting_date",
    "amount",
)
SILVER_COLUMNS = (
    *_SHARED_COLUMNS,
    "channel",
    "merchant_category",
    "txn_type",
    "status",
    "is_fraud",
    "fraud_type",
    "record_source",
)
QUARANTINE_COLUMNS = (*_SHARED_COLUMNS, "bad_reason")
QUARANTINE_DETAIL_COLUMNS = (
    *QUARANTINE_COLUMNS,
    "channel",
    "merchant_category",
    "txn_type",
    "status",
    "record_source",
)
REPORTING_COLUMNS = (*SILVER_COLUMNS, "city")
_VALIDATED_COLUMNS = ("txn_id", "account_id", "txn_ts", "amount")
# Columns used to route validated transactions to silver or quarantine.
VALIDATION_RESULT_COLUMNS = ("bad_reason", "first_label")
_OWNER_COLUMNS = ("account_id", "customer_id", "branch_code")
_UNLABELLED_DEFAULTS = {"is_fraud": False, "first_label": True}
_MIN_ROWS_PER_FILE = 4096


class TransactionFeeds(NamedTuple):
    """Inputs to the silver transactions. ``raw_txns`` records each row's source file in ``file_name``."""

    raw_txns: DataFrame
    txn_updates: DataFrame
    accounts: DataFrame
    fraud_labels: DataFrame

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "TransactionFeeds":
        """Read the four input tables from ``data_dir``."""
        return cls(*read_tables(spark, data_dir, *cls._fields))


class SilverTransactions(NamedTuple):
    """The silver and quarantine outputs of a transaction load."""

    silver: DataFrame
    quarantine: DataFrame


def first_copies(raw_txns: DataFrame, up_to: str = DEDUP_ORDER[-1]) -> DataFrame:
    """Deduplicate by ``txn_id``, keeping the earliest delivered row and its ``file_name``.

    ``up_to`` is the last column of :data:`DEDUP_ORDER` that the caller needs. Later columns only break ties between
    rows that are identical in the selected columns, so they are neither read nor shuffled.
    """
    sort_columns = DEDUP_ORDER[: DEDUP_ORDER.index(up_to) + 1]
    return deduplicate(raw_txns.select("txn_id", *sort_columns), "txn_id", sort_columns)


def tag_record_source(txns: DataFrame, record_source: str) -> DataFrame:
    """Select the available transaction columns, dropping lineage columns, and add ``record_source``."""
    columns = [name for name in TXN_COLUMNS if name in txns.columns]
    return txns.select(*columns, F.lit(record_source).alias("record_source"))


def get_corrected_ids(corrections: DataFrame) -> DataFrame:
    """Return the distinct ids in ``corrections``, excluding nulls, which never match a transaction."""
    return corrections.select("txn_id").dropna().distinct()


def filter_uncorrected(originals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the original transactions that have no matching correction."""
    return originals.join(get_corrected_ids(corrections), "txn_id", "left_anti")


def apply_corrections(originals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Union the uncorrected originals with all corrections, which replace entire rows and are not deduplicated."""
    uncorrected = tag_record_source(
        filter_uncorrected(originals, corrections), ORIGINAL
    )
    return uncorrected.unionByName(
        tag_record_source(corrections, CORRECTION).select(*uncorrected.columns)
    )


def attach_fraud_labels(
    txns: DataFrame, fraud_labels: DataFrame, deduplicated: bool
) -> DataFrame:
    """Add ``is_fraud`` and ``fraud_type``, producing one row per label; ``first_label`` flags one row per transaction.

    Transactions that have just been ``deduplicated`` have no hot keys and are already partitioned by id, so they are
    joined directly, without skew handling.
    """
    outcomes = fraud_labels.select(
        "txn_id", rules.is_fraud_label().alias("is_fraud"), "fraud_type"
    )
    label_rank = F.row_number().over(
        Window.partitionBy("txn_id").orderBy("is_fraud", "fraud_type")
    )
    labels = outcomes.dropna(subset="txn_id").withColumn("first_label", label_rank == 1)
    joined = (
        txns.join(labels, "txn_id", "left")
        if deduplicated
        else join_dimension(txns, labels, "txn_id")
    )
    return joined.fillna(_UNLABELLED_DEFAULTS)


def standardize(txns: DataFrame) -> DataFrame:
    """Normalize the channel and merchant category, parse the timestamp, and add its UTC date as ``posting_date``."""
    column_exprs = {
        "txn_ts": parse_timestamp("txn_ts"),
        "channel": normalize_code("channel"),
        "merchant_category": default_if_blank("merchant_category"),
    }
    applicable_exprs = {
        name: expr for name, expr in column_exprs.items() if name in txns.columns
    }
    return txns.withColumns(applicable_exprs).withColumn(
        "posting_date", utc_date("txn_ts")
    )


def validate(
    txns: DataFrame, accounts: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Standardize transactions and add their customer, branch and ``bad_reason``, one row per matching account row."""
    owners = accounts.select(*_OWNER_COLUMNS)
    joined = join_dimension(txns, owners, "account_id", keys_like=keys_like)
    return standardize(joined).withColumn("bad_reason", rules.rejection_reason())


def find_overlapping_ids(feeds: TransactionFeeds) -> DataFrame:
    """Return the transaction ids that have a duplicate, a correction or a fraud label. Ids may repeat."""
    sources = [
        find_duplicate_keys(feeds.raw_txns, "txn_id"),
        feeds.txn_updates,
        feeds.fraud_labels,
    ]
    return union_all(source.select("txn_id") for source in sources)


def build_validated_transactions(
    feeds: TransactionFeeds,
    columns: Sequence[str] = SILVER_COLUMNS,
    successful_only: bool = False,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Return ``columns`` of all current transactions, plus validation results for :func:`accepted` and :func:`rejected`.

    Labels are joined before accounts, while the rows are still partitioned by id, so deduplication, corrections and
    labels share one shuffle of the feed. Spark cannot push down filters or prune columns through a salted join, so
    both are done here, right after deduplication.

    If ``shared`` is the materialized result of :func:`find_overlapping_ids`, rows with other ids skip that shuffle.
    """
    required_columns = {
        *columns,
        *_VALIDATED_COLUMNS,
        *(["status"] if successful_only else []),
    }
    source_columns = [name for name in TXN_COLUMNS if name in required_columns]

    def filter_and_project(txns: DataFrame, record_source: str) -> DataFrame:
        filtered = txns.filter(rules.is_successful()) if successful_only else txns
        return tag_record_source(filtered.select(*source_columns), record_source)

    def prepare_and_label(txns: DataFrame, record_source: str) -> DataFrame:
        projected = filter_and_project(txns, record_source)
        return attach_fraud_labels(
            projected, feeds.fraud_labels, deduplicated=record_source == ORIGINAL
        )

    candidates, passthrough = (
        (feeds.raw_txns, None)
        if shared is None
        else bloom_split(feeds.raw_txns, shared)
    )
    originals = filter_uncorrected(
        first_copies(candidates, up_to=source_columns[-1]), feeds.txn_updates
    )
    current_txns = prepare_and_label(originals, ORIGINAL).unionByName(
        prepare_and_label(feeds.txn_updates, CORRECTION)
    )
    if passthrough is not None:
        current_txns = current_txns.unionByName(
            filter_and_project(passthrough, ORIGINAL), allowMissingColumns=True
        ).fillna(_UNLABELLED_DEFAULTS)
    return validate(current_txns, feeds.accounts, keys_like=feeds.raw_txns).select(
        *columns, *VALIDATION_RESULT_COLUMNS
    )


def is_valid() -> Column:
    """Return a predicate matching transactions that passed every validation rule."""
    return F.col("bad_reason").isNull()


def accepted(checked: DataFrame, columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Return the transactions that passed validation."""
    return checked.filter(is_valid()).select(*columns)


def rejected(
    checked: DataFrame, columns: Sequence[str] = QUARANTINE_COLUMNS
) -> DataFrame:
    """Return the transactions that failed validation.

    The quarantine has no label columns, so extra rows produced by multiple labels are dropped.
    """
    return checked.filter(~is_valid() & F.col("first_label")).select(*columns)


def build_quarantine(
    raw_txns: DataFrame, txn_updates: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Build only the quarantine rows, skipping the label join and reading just the feed's leading columns."""
    current_txns = apply_corrections(
        first_copies(raw_txns, up_to="amount"), txn_updates
    )
    return (
        validate(current_txns, accounts, keys_like=raw_txns)
        .filter(~is_valid())
        .select(*QUARANTINE_COLUMNS)
    )


def silver_view(
    spark: SparkSession, data_dir: str, *columns: str, successful_only: bool = False
) -> DataFrame:
    """Build a lazy view of the silver transactions from ``data_dir``, for analyses that need no persisted copy.

    Pass only the required columns to avoid shuffling the rest. Defaults to all silver columns.
    """
    feeds = TransactionFeeds.in_folder(spark, data_dir)
    columns = columns or SILVER_COLUMNS
    return accepted(
        build_validated_transactions(feeds, columns, successful_only), columns
    )


def split_transactions(
    feeds: TransactionFeeds, columns: Sequence[str] = SILVER_COLUMNS
) -> SilverTransactions:
    """Dry-run the load in scratch space and return the silver and quarantine rows, projected to ``columns``."""
    checked = materialize(build_validated_transactions(feeds, columns))
    quarantine_columns = [
        name for name in QUARANTINE_COLUMNS if name in checked.columns
    ]
    return SilverTransactions(
        accepted(checked, columns), rejected(checked, quarantine_columns)
    )


def with_age_band(
    customers: DataFrame, year: int = rules.AGE_REFERENCE_YEAR
) -> DataFrame:
    """Add each customer's ``age`` and ``age_band`` as of ``year``."""
    age = rules.customer_age("dob_year", year)
    return customers.withColumns({"age": age, "age_band": rules.age_band(age)})


def with_asset_class(loans: DataFrame) -> DataFrame:
    """Add each loan's ``asset_class``."""
    return loans.withColumn("asset_class", rules.asset_class())


def load_quarantine(rejected_txns: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the quarantine dataset and return the written rows."""
    stored = store_dataset(rejected_txns, warehouse.quarantine_path)
    warehouse.report(
        "quarantine", "transactions", stored, value_counts(stored, "bad_reason")
    )
    return stored


def compute_silver_metrics(txns: DataFrame) -> DataFrame:
    """Compute the control metrics ``rows``, ``fraud_rows`` and row count per ``status`` in a single scan."""
    status_counts = txns.groupBy("status").agg(
        F.count("*").alias("rows"), F.count_if("is_fraud").alias("frauds")
    )
    metrics = status_counts.selectExpr(
        "stack(3, 'status', status, rows, 'rows', NULL, rows, 'fraud_rows', NULL, frauds)"
    )
    zero_defaults = txns.sparkSession.sql(
        "VALUES ('rows', NULL, 0), ('fraud_rows', NULL, 0)"
    )
    partial_metrics = metrics.union(zero_defaults).toDF("metric", "label", "figure")
    return partial_metrics.groupBy("metric", "label").agg(
        F.sum("figure").alias("figure")
    )


def _needs_repartition(feeds: TransactionFeeds) -> bool:
    """Return whether validated transactions must be repartitioned by date to produce reasonably sized files.

    If the accounts are too large to broadcast, the join has already shuffled the rows into balanced partitions,
    which is sufficient unless there are many dates.
    """
    if fits_broadcast(feeds.accounts.select(*_OWNER_COLUMNS)):
        return True
    date_counts = (
        standardize(feeds.raw_txns.select("txn_ts")).groupBy("posting_date").count()
    )
    row_count, file_count = date_counts.agg(
        F.sum("count"),
        F.sum(F.least("count", F.lit(estimate_task_count(feeds.raw_txns)))),
    ).first()
    return not row_count or row_count < file_count * _MIN_ROWS_PER_FILE


def load_transactions(
    feeds: TransactionFeeds, warehouse: Warehouse, for_reporting: bool = False
) -> SilverTransactions:
    """Commit a new version of the silver transactions, overwrite the quarantine, and return both as written.

    Rejected rows are also written with all their columns to the quarantine detail table, for a later release.
    ``for_reporting`` also commits a snapshot of the catalog table ``silver.txns`` from the same pass over the feeds.
    """
    table = warehouse.silver("transactions")
    overlapping_ids = materialize(find_overlapping_ids(feeds))
    checked = build_validated_transactions(
        feeds,
        REPORTING_COLUMNS if for_reporting else SILVER_COLUMNS,
        shared=overlapping_ids,
    )
    with table.overwrite_where(
        checked, is_valid(), SILVER_COLUMNS, _needs_repartition(feeds)
    ) as (valid_txns, invalid_txns):
        delete_materialized(overlapping_ids)
        jobs = [
            lambda: load_quarantine(rejected(invalid_txns), warehouse),
            lambda: warehouse.held.overwrite(
                rejected(invalid_txns, QUARANTINE_DETAIL_COLUMNS)
            ),
            lambda: warehouse.record(
                "silver", "transactions", compute_silver_metrics(valid_txns)
            ),
        ]
        if for_reporting:
            jobs.append(
                lambda: warehouse.publish_snapshot(
                    valid_txns.select(*REPORTING_COLUMNS)
                )
            )
        quarantine, *_ = run_concurrently(warehouse.spark, jobs)
    return SilverTransactions(valid_txns.select(*SILVER_COLUMNS), quarantine)


def publish_for_reporting(feeds: TransactionFeeds, warehouse: Warehouse) -> DataFrame:
    """Republish only the catalog table ``silver.txns``: the silver rows plus ``city``, which spend reports need."""
    return warehouse.publish_snapshot(
        accepted(
            build_validated_transactions(feeds, REPORTING_COLUMNS), REPORTING_COLUMNS
        )
    )


def load_customers(
    customers: DataFrame, warehouse: Warehouse, year: int = rules.AGE_REFERENCE_YEAR
) -> DataFrame:
    """Commit a new version of the silver customers and return it."""
    stored = _commit(with_age_band(customers, year), "customers", warehouse)
    warehouse.report("silver", "customers", stored, value_counts(stored, "age_band"))
    return stored


def load_loans(loans: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Commit a new version of the silver loans and return it."""
    stored = _commit(with_asset_class(loans), "loans", warehouse)
    warehouse.report("silver", "loans", stored, value_counts(stored, "asset_class"))
    return stored


def _commit(df: DataFrame, name: str, warehouse: Warehouse) -> DataFrame:
    table = warehouse.silver(name)
    return table.read(table.overwrite(df).snapshot_id)
