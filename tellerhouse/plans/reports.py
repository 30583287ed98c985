"""Spend reports and the job that builds them from the published transaction table.

Spend includes every successful transaction, regardless of type, sign or currency.
"""

import hashlib
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.functions import rules
from tellerhouse.functions.money import mean_amount
from tellerhouse.functions.times import REPORTING_ZONE, local_date
from tellerhouse.operators.joins import full_outer_join_all
from tellerhouse.plans.history import snapshot_sizes
from tellerhouse.schemas import TABLES
from tellerhouse.session import run_concurrently
from tellerhouse.sources import files
from tellerhouse.sources.catalog import Catalog
from tellerhouse.sources.feeds import export_top_csv, read_exported_csv
from tellerhouse.sources.ledger import Ledger, get_current_rows
from tellerhouse.sources.scratch import new_scratch_path
from tellerhouse.sources.tables import store_dataset, table_path

TOP_CITIES = 10

_PUBLISHED_TABLES = ("ledger_txns", "ledger_snapshots")
_log = logging.getLogger(__name__)


def _spend_aggregates() -> list[Column]:
    return [
        F.count("*").alias("txn_count"),
        F.sum("amount").cast("decimal(29,2)").alias("total_amount"),
    ]


def _spend_sort_order() -> list[Column]:
    return [F.desc_nulls_last("total_amount"), F.asc_nulls_first("city")]


def daily_channel_spend(txns: DataFrame, time_zone: str = REPORTING_ZONE) -> DataFrame:
    """Aggregate spend by channel and calendar day in ``time_zone``."""
    successful_txns = txns.filter(rules.is_successful()).withColumn(
        "txn_date", local_date("txn_ts", time_zone)
    )
    return successful_txns.groupBy("txn_date", "channel").agg(*_spend_aggregates())


def city_spend(txns: DataFrame) -> DataFrame:
    """Aggregate spend and mean amount by city, without normalizing city names."""
    return (
        txns.filter(rules.is_successful())
        .groupBy("city")
        .agg(*_spend_aggregates(), mean_amount("amount").alias("avg_amount"))
    )


def top_cities(city_totals: DataFrame, count: int = TOP_CITIES) -> DataFrame:
    """Return the top ``count`` rows of :func:`city_spend` by total amount, breaking ties by city name."""
    return city_totals.orderBy(*_spend_sort_order()).limit(count)


def export_daily_spend(daily_spend: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the daily report as Parquet sorted by date and channel, and return the written rows."""
    sort_columns = ("txn_date", "channel")
    return store_dataset(
        daily_spend.orderBy(*sort_columns), f"{output_dir}/daily_channel_spend"
    ).orderBy(*sort_columns)


def export_top_cities(
    city_totals: DataFrame, output_dir: str, count: int = TOP_CITIES
) -> DataFrame:
    """Overwrite the top cities report as a single CSV file for spreadsheet users, and return the written rows."""
    path = f"{output_dir}/top_cities_csv"
    export_top_csv(city_totals, path, _spend_sort_order(), count)
    return read_exported_csv(city_totals.sparkSession, path, city_totals.schema)


def export_spend_reports(
    txns: DataFrame, output_dir: str, time_zone: str, city_limit: int
) -> list[DataFrame]:
    """Export the daily and top cities reports from any transactions DataFrame, and return both as written."""
    exports = [
        lambda: export_daily_spend(daily_channel_spend(txns, time_zone), output_dir),
        lambda: export_top_cities(city_spend(txns), output_dir, city_limit),
    ]
    return run_concurrently(txns.sparkSession, exports)


def export_and_summarize_reports(
    txns: DataFrame,
    output_dir: str,
    time_zone: str = REPORTING_ZONE,
    city_limit: int = TOP_CITIES,
) -> DataFrame:
    """Run :func:`export_spend_reports` and return one row with each written report's row count and total amount."""
    summaries = [
        report_df.agg(
            F.count("*").alias(f"{report_name}_rows"),
            F.sum("total_amount").alias(f"{report_name}_total"),
        )
        for report_name, report_df in zip(
            ("daily", "city"),
            export_spend_reports(txns, output_dir, time_zone, city_limit),
        )
    ]
    return full_outer_join_all([], *summaries)


def require_disjoint_paths(
    spark: SparkSession, warehouse_dir: str, output_dir: str
) -> None:
    """Raise ``ValueError`` if exporting reports could write into or overwrite the warehouse."""
    if files.is_inside(spark, output_dir, warehouse_dir) or files.is_inside(
        spark, warehouse_dir, output_dir
    ):
        raise ValueError(
            f"The report folder {output_dir} must lie apart from the warehouse {warehouse_dir}"
        )


def open_published_ledger(spark: SparkSession, warehouse_dir: str) -> Ledger:
    """Register the published ledger tables in the catalog, log their metadata, and read them by name."""
    missing = [
        name
        for name in _PUBLISHED_TABLES
        if not files.exists(spark, table_path(warehouse_dir, name))
    ]
    if missing:
        raise FileNotFoundError(
            f"{warehouse_dir} is not a published warehouse: it lacks {' and '.join(missing)}"
        )
    namespace = f"published_{hashlib.sha256(files.qualify_path(spark, warehouse_dir).encode()).hexdigest()[:16]}"
    catalog = Catalog(spark)
    catalog.create_namespace(namespace, new_scratch_path(spark, "namespace"))
    for name in _PUBLISHED_TABLES:
        catalog.attach_table(
            namespace, name, table_path(warehouse_dir, name), TABLES[name]
        )

    ledger = Ledger(
        *[catalog.scan_table(namespace, name) for name in _PUBLISHED_TABLES]
    )
    _log.info(
        "Namespaces: %s", [name for (name,) in catalog.list_namespaces().collect()]
    )
    _log.info(
        "Tables in %s: %s",
        namespace,
        [name for (name,) in catalog.list_tables(namespace).collect()],
    )
    _log.info("Columns of ledger_txns: %s", ledger.row_versions.dtypes)
    _log.info("Snapshots in commit order: %s", ledger.snapshot_ids)
    return ledger


def run_spend_reports(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    time_zone: str = REPORTING_ZONE,
    city_limit: int = TOP_CITIES,
) -> DataFrame:
    """Export both spend reports and return one row summarizing the table's history and the exported files.

    The warehouse belongs to another team, so the two directories must not overlap.
    """
    require_disjoint_paths(spark, warehouse_dir, output_dir)
    ledger = open_published_ledger(spark, warehouse_dir)
    export_summary = export_and_summarize_reports(
        get_current_rows(ledger.row_versions), output_dir, time_zone, city_limit
    )
    return full_outer_join_all([], snapshot_sizes(ledger), export_summary)
