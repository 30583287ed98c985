"""Builders for small test tables. All people, accounts and amounts in the tests are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerhouse.schemas import TABLES

_TXN_DEFAULTS = {
    "account_id": "A1",
    "amount": 10,
    "channel": "UPI",
    "txn_type": "DEBIT",
    "status": "SUCCESS",
}
# Two versions of a transaction, constructed so that their null flags and values have the same 64-bit xxHash.
HASH_COLLISION_ROWS = [
    {"txn_id": "T1", "txn_ts": "2026-01-01", "account_id": "A1", "amount": "10.31"},
    {
        "txn_id": "T1",
        "txn_ts": "2026-01-01",
        "account_id": "A2",
        "amount": "7098643775042752.75",
    },
]


def make_timestamp(seconds: float = 0, days: int = 0) -> datetime:
    """Return a naive UTC timestamp at the given offset from 2025-10-01."""
    return datetime(2025, 10, 1) + timedelta(days=days, seconds=seconds)


def make_raw_txn(txn_id: str | None, day: int = 1, **overrides) -> dict:
    """Build a raw transaction from the file for the given day of January 2026. Defaults to a successful debit."""
    date_fields = {
        "txn_ts": f"2026-01-{day:02d} 10:00:00",
        "file_name": f"transactions/dt=2026-01-{day:02d}.csv",
    }
    return {"txn_id": txn_id, **_TXN_DEFAULTS, **date_fields, **overrides}


def make_ledger_txn(txn_id: str | None, seconds: float = 0, **overrides) -> dict:
    """Build a ledger transaction. Defaults to a successful debit."""
    return {
        "txn_id": txn_id,
        **_TXN_DEFAULTS,
        "txn_ts": make_timestamp(seconds),
        "added_snapshot_id": 1,
        **overrides,
    }


def make_records(header: str, rows: Iterable[tuple]) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names in ``header``."""
    return [dict(zip(header.split(), row, strict=True)) for row in rows]


def _to_arrow_table(schema: StructType, rows: list[Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    columns = {}
    for field in arrow_schema:
        values = [row.get(field.name) for row in rows]
        if pa.types.is_decimal(field.type):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[field.name] = values
    return pa.table(columns, schema=arrow_schema)


def _to_dataframe(
    spark: SparkSession, schema: StructType, rows: list[Mapping]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_data_dir(data_dir: Path, **tables: list[Mapping]) -> str:
    """Write every table to ``data_dir`` as Parquet and return the path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    """Create a DataFrame with the named table's schema. Missing fields are null."""
    return _to_dataframe(spark, TABLES[name], list(rows))


def make_table_df(
    spark: SparkSession, name: str, header: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with the named table's schema, populating only the columns in ``header``."""
    return table(spark, name, make_records(header, rows))


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    return _to_dataframe(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
