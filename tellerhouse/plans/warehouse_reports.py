"""Spend reports on the loaded warehouse, and the end-to-end pipeline from raw feeds to those reports."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.times import REPORTING_ZONE
from tellerhouse.operators.joins import union_all
from tellerhouse.plans import reports
from tellerhouse.plans.bronze import RawFolder
from tellerhouse.plans.refresh import full_refresh
from tellerhouse.plans.warehouse import Warehouse

_MEASURE_TYPES = {
    "txn_date": "date",
    "row_count": "bigint",
    "total_amount": "decimal(29,2)",
    "avg_amount": "decimal(19,2)",
}
_SNAPSHOT_SIZE_COLUMNS = ("name", "row_count", "total_amount")
_log = logging.getLogger(__name__)


def _format_section(section: str, rows: DataFrame) -> DataFrame:
    measures = [
        (F.col(name) if name in rows.columns else F.lit(None)).cast(dtype)
        for name, dtype in _MEASURE_TYPES.items()
    ]
    return rows.select(F.lit(section), "name", *measures).toDF(
        "section", "name", *_MEASURE_TYPES
    )


def report_on_warehouse(
    warehouse: Warehouse,
    output_dir: str,
    time_zone: str = REPORTING_ZONE,
    city_limit: int = reports.TOP_CITIES,
) -> DataFrame:
    """Export both spend reports using only the catalog table ``silver.txns``, and return a summary by section.

    ``DAILY`` and ``CITY`` hold the exported rows, ``SNAPSHOT`` the row counts and totals of that table's oldest and
    latest snapshots, and ``TABLE`` the row count of every catalog table in the silver and gold namespaces.
    """
    history = warehouse.reporting_history
    if not history.exists():
        raise FileNotFoundError(
            f"The warehouse {warehouse.root} has not published silver.txns; refresh it first"
        )
    reports.require_disjoint_paths(warehouse.spark, warehouse.root, output_dir)
    snapshot_ids = history.snapshot_ids()
    _log.info("Snapshots of silver.txns in commit order: %s", snapshot_ids)

    daily_spend, top_cities = reports.export_spend_reports(
        warehouse.scan("silver", "txns"), output_dir, time_zone, city_limit
    )
    snapshots = union_all(
        history.read(snapshot_id)
        .select(F.lit(name), F.count("*"), F.sum("amount"))
        .toDF(*_SNAPSHOT_SIZE_COLUMNS)
        for name, snapshot_id in (
            ("OLDEST", snapshot_ids[0]),
            ("LATEST", snapshot_ids[-1]),
        )
    )
    tables = warehouse.inventory("silver", "gold").filter(F.col("column_no") == 1)
    sections = {
        "DAILY": daily_spend.withColumnsRenamed(
            {"channel": "name", "txn_count": "row_count"}
        ),
        "CITY": top_cities.withColumnsRenamed(
            {"city": "name", "txn_count": "row_count"}
        ),
        "SNAPSHOT": snapshots,
        "TABLE": tables.withColumn(
            "name", F.concat_ws(".", "namespace_name", "table_name")
        ),
    }
    return union_all(map(_format_section, sections, sections.values()))


def load_and_report(
    raw: RawFolder,
    warehouse: Warehouse,
    output_dir: str,
    time_zone: str = REPORTING_ZONE,
    city_limit: int = reports.TOP_CITIES,
) -> DataFrame:
    """Rebuild the warehouse, publish it to its configured catalog, and run :func:`report_on_warehouse`."""
    reports.require_disjoint_paths(warehouse.spark, warehouse.root, output_dir)
    full_refresh(raw, warehouse, for_reporting=True)
    return report_on_warehouse(warehouse, output_dir, time_zone, city_limit)
