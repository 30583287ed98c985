"""Command-line interface: run ``python -m tellerhouse COMMAND``, or pass the same arguments via ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.analytics import queries as analytics
from tellerhouse.functions.rules import AGE_REFERENCE_YEAR
from tellerhouse.functions.times import REPORTING_ZONE
from tellerhouse.models import queries as models
from tellerhouse.plans import queries as plans
from tellerhouse.plans import steps
from tellerhouse.plans.bronze import RawFolder
from tellerhouse.plans.incremental import load_new_files
from tellerhouse.plans.refresh import full_refresh
from tellerhouse.plans.release import release_quarantine
from tellerhouse.plans.reports import (
    TOP_CITIES,
    export_and_summarize_reports,
    run_spend_reports,
)
from tellerhouse.plans.warehouse import SILVER_TABLES, Warehouse
from tellerhouse.plans.warehouse_reports import load_and_report, report_on_warehouse
from tellerhouse.quality import queries as quality
from tellerhouse.schemas import ACCOUNTS
from tellerhouse.session import build_session
from tellerhouse.sources.catalog import SESSION_CATALOG, Catalog, run_sql
from tellerhouse.sources.feeds import read_feed
from tellerhouse.sources.files import qualify_path
from tellerhouse.sources.versioned import UnknownSnapshot
from tellerhouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return all queries that run over a data directory, keyed by name."""
    return {
        name: function
        for module in (plans, steps, quality, analytics, streaming, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse.existing(spark, args.warehouse_dir, catalog_name=args.catalog)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse_dir, catalog_name=args.catalog)
    return full_refresh(
        RawFolder(args.raw_dir, args.multiline),
        warehouse,
        args.year,
        for_reporting=True,
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.warehouse_dir, catalog_name=args.catalog)
    return load_and_report(
        RawFolder(args.raw_dir, args.multiline),
        warehouse,
        args.report_dir,
        args.zone,
        args.cities,
    )


def _warehouse_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return report_on_warehouse(
        _open_warehouse(spark, args), args.report_dir, args.zone, args.cities
    )


def _catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    catalog = (
        _open_warehouse(spark, args).catalog
        if args.warehouse_dir
        else Catalog(spark, args.catalog)
    )
    inventory = catalog.list_namespaces().join(
        catalog.inventory(), "namespace_name", "left"
    )
    return inventory.orderBy("namespace_name", "table_name", "column_no")


def _release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _open_warehouse(spark, args)
    accounts = read_feed(spark, args.accounts_csv, ACCOUNTS, args.multiline)
    labels = spark.read.parquet(warehouse.bronze_path("fraud_labels"))
    return release_quarantine(
        warehouse, accounts, labels, qualify_path(spark, args.accounts_csv)
    ).silver


def _increment(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    mart = load_new_files(
        spark, RawFolder(args.raw_dir, args.multiline), args.tables_dir
    )
    return mart.orderBy("posting_date", "channel")


def _figures(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        _open_warehouse(spark, args)
        .figures()
        .orderBy("layer", "dataset", "metric", "label")
    )


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table = _open_warehouse(spark, args).silver(args.table)
    return (
        table.history().orderBy("snapshot_id")
        if args.snapshot is None
        else table.read(args.snapshot)
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _open_warehouse(spark, args)
    tables = {f"silver_{name}": warehouse.silver(name) for name in SILVER_TABLES}
    return run_sql(
        spark,
        args.statement,
        {name: table.read() for name, table in tables.items() if table.exists()},
    )


def _reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_spend_reports(
        spark, args.published_dir, args.report_dir, args.zone, args.cities
    )


def _table_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return export_and_summarize_reports(
        spark.table(args.table), args.report_dir, args.zone, args.cities
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return available_queries()[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tellerhouse", description="Retail-banking data jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    def add_command(
        name: str, handler: Callable, summary: str, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for argument in arguments:
            subparser.add_argument(argument)
        if "warehouse_dir" in arguments or handler is _catalog:
            subparser.add_argument(
                "--catalog",
                default=SESSION_CATALOG,
                help="the catalog that holds the published tables",
            )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing it",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=200,
            metavar="ROWS",
            help="how many rows to show",
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh_parser = add_command(
        "refresh",
        _refresh,
        "rebuild a warehouse from CSV feeds",
        "raw_dir",
        "warehouse_dir",
    )
    refresh_parser.add_argument(
        "--year",
        type=int,
        default=AGE_REFERENCE_YEAR,
        help="the year in which ages are stated",
    )
    increment_parser = add_command(
        "increment",
        _increment,
        "load only the newly delivered files",
        "raw_dir",
        "tables_dir",
    )
    run_parser = add_command(
        "run",
        _run,
        "rebuild a warehouse and report on it",
        "raw_dir",
        "warehouse_dir",
        "report_dir",
    )
    release_parser = add_command(
        "release",
        _release,
        "judge the quarantine by late accounts",
        "warehouse_dir",
        "accounts_csv",
    )
    for load_parser in (refresh_parser, increment_parser, run_parser, release_parser):
        load_parser.add_argument(
            "--multiline",
            action="store_true",
            help="quoted fields may hold line breaks",
        )
    add_command(
        "figures",
        _figures,
        "show the control figures of the last load",
        "warehouse_dir",
    )
    history_parser = add_command(
        "history",
        _history,
        "list or read the versions of a silver table",
        "warehouse_dir",
    )
    history_parser.add_argument("table", choices=list(SILVER_TABLES))
    history_parser.add_argument("--snapshot", type=int, help="read this version")
    catalog_parser = add_command(
        "catalog", _catalog, "list a catalog's namespaces, tables and columns"
    )
    catalog_parser.add_argument(
        "warehouse_dir",
        nargs="?",
        help="first make this warehouse's tables known to the catalog",
    )
    add_command(
        "sql",
        _sql,
        "run SQL over gold.<mart> and silver_<table>",
        "warehouse_dir",
        "statement",
    )
    ledger_reports_parser = add_command(
        "reports",
        _reports,
        "export the ledger's spend reports",
        "published_dir",
        "report_dir",
    )
    table_reports_parser = add_command(
        "table-reports",
        _table_reports,
        "export a catalog table's spend reports",
        "table",
        "report_dir",
    )
    warehouse_reports_parser = add_command(
        "warehouse-reports",
        _warehouse_reports,
        "export a warehouse's spend reports",
        "warehouse_dir",
        "report_dir",
    )
    for report_parser in (
        ledger_reports_parser,
        table_reports_parser,
        warehouse_reports_parser,
        run_parser,
    ):
        report_parser.add_argument(
            "--zone", default=REPORTING_ZONE, help="the time zone in which days are cut"
        )
        report_parser.add_argument(
            "--cities",
            type=int,
            default=TOP_CITIES,
            help="how many top cities to report",
        )
    query_parser = add_command(
        "query", _query, "run one query over a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=list(available_queries()), metavar="name")
    query_parser.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in available_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tellerhouse").setLevel(logging.INFO)
    try:
        result = args.run(build_session(f"tellerhouse {args.command}"), args)
    except (FileNotFoundError, UnknownSnapshot, ValueError) as exc:
        raise SystemExit(f"tellerhouse: {exc}") from exc
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
