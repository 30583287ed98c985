"""Full warehouse refresh, from eight CSV feeds to three gold marts."""

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.rules import AGE_REFERENCE_YEAR
from tellerhouse.operators.joins import union_all
from tellerhouse.operators.skew import estimate_task_count
from tellerhouse.plans import audit, bronze, gold, silver
from tellerhouse.plans.bronze import RawFolder
from tellerhouse.plans.warehouse import Warehouse
from tellerhouse.schemas import MONEY_TOTAL
from tellerhouse.session import (
    run_concurrently,
    session_defaults,
    get_shuffle_partitions,
)

# Monetary columns that are summed for a dataset's control total. Each dataset has at most one.
CONTROL_COLUMNS = (
    "amount",
    "balance",
    "outstanding",
    "credit_limit",
    "total_balance",
    "txn_amount",
)

# Compressed data expands 10x or more in memory, so keep input partitions small enough to sort without spilling.
LOAD_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
}
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

Datasets = Mapping[str, DataFrame]


def full_refresh(
    raw: RawFolder,
    warehouse: Warehouse,
    year: int = AGE_REFERENCE_YEAR,
    for_reporting: bool = False,
) -> DataFrame:
    """Rebuild every warehouse dataset from the raw folder and return each one's row count and control total.

    Each layer reads the persisted output of the previous one, so the CSV files are parsed once and the transactions
    are deduplicated once. Every output is fully overwritten, so it is safe to rerun after a failure at any point.
    ``year`` is the reference year for customer ages. ``for_reporting`` also publishes ``silver.txns``.

    Unless the session overrides them, :data:`LOAD_SETTINGS` apply and shuffle partitions scale with transaction volume.
    """
    spark = warehouse.spark
    raw.require_all_feeds(spark)
    with session_defaults(spark, LOAD_SETTINGS):
        bronze_dfs = _load_bronze_layer(raw, warehouse)
        task_count = estimate_task_count(bronze_dfs["raw_txns"])
        with session_defaults(
            spark,
            {
                _INITIAL_PARTITIONS_KEY: str(
                    max(task_count, get_shuffle_partitions(spark))
                )
            },
        ):
            layers = {
                "bronze": bronze_dfs,
                **_load_derived_layers(bronze_dfs, warehouse, year, for_reporting),
            }
    return union_all(
        _compute_control_totals(layer, name, df)
        for layer, datasets in layers.items()
        for name, df in datasets.items()
    )


def _load_derived_layers(
    bronze_dfs: Datasets, warehouse: Warehouse, year: int, for_reporting: bool
) -> Mapping[str, Datasets]:
    feeds = silver.TransactionFeeds(
        bronze_dfs["raw_txns"].withColumnRenamed("source_file", "file_name"),
        bronze_dfs["txn_updates"],
        bronze_dfs["accounts"],
        bronze_dfs["fraud_labels"],
    )
    txns, customers, loans = run_concurrently(
        warehouse.spark,
        [
            lambda: silver.load_transactions(feeds, warehouse, for_reporting),
            lambda: silver.load_customers(
                bronze_dfs["bank_customers"].drop("ingest_ts"), warehouse, year
            ),
            lambda: silver.load_loans(bronze_dfs["loans"].drop("ingest_ts"), warehouse),
        ],
    )
    silver_dfs = {"transactions": txns.silver, "customers": customers, "loans": loans}
    silver_metrics = warehouse.recorded("silver", "transactions")
    gold_dfs, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: _load_gold_layer(bronze_dfs, silver_dfs, warehouse),
            lambda: warehouse.record(
                "audit", "transactions", audit.silver_audit(feeds, txns, silver_metrics)
            ),
        ],
    )
    return {
        "quarantine": {"transactions": txns.quarantine},
        "silver": silver_dfs,
        "gold": gold_dfs,
    }


def _load_bronze_layer(raw: RawFolder, warehouse: Warehouse) -> Datasets:
    loaded_at = datetime.now(timezone.utc)
    raw_txns, txn_updates, master_data = run_concurrently(
        warehouse.spark,
        [
            lambda: bronze.ingest_transactions(raw, warehouse, loaded_at),
            lambda: bronze.ingest_corrections(raw, warehouse, loaded_at),
            lambda: bronze.ingest_master_data(raw, warehouse, loaded_at),
        ],
    )
    return {"raw_txns": raw_txns, "txn_updates": txn_updates, **master_data}


def _load_gold_layer(
    bronze_dfs: Datasets, silver_dfs: Datasets, warehouse: Warehouse
) -> Datasets:
    txns = silver_dfs["transactions"]
    loans = silver_dfs["loans"]
    profiles = gold.customer_profile(
        silver_dfs["customers"],
        bronze_dfs["accounts"],
        txns,
        loans,
        bronze_dfs["cards"],
    )
    jobs = {
        "customer_profile": lambda: gold.publish_customer_profile(profiles, warehouse),
        "loan_portfolio": lambda: gold.publish_loan_portfolio(
            gold.loan_portfolio(loans), warehouse
        ),
        "channel_fraud_daily": lambda: gold.publish_channel_fraud_daily(
            gold.channel_fraud_daily(txns), warehouse
        ),
    }
    return dict(zip(jobs, run_concurrently(warehouse.spark, jobs.values())))


def _compute_control_totals(layer: str, dataset: str, df: DataFrame) -> DataFrame:
    control_col = next(
        (F.col(name) for name in CONTROL_COLUMNS if name in df.columns), F.lit(None)
    )
    return df.select(
        F.lit(layer).alias("layer"),
        F.lit(dataset).alias("dataset"),
        F.count("*").alias("row_count"),
        F.sum(control_col).cast(MONEY_TOTAL).alias("control_total"),
    )
