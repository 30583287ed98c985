"""Publish and inspect catalog tables, and run SQL over named DataFrames.

Identifiers are fully qualified, so they do not depend on the session's current catalog or namespace. Locations are
made absolute first, because the catalog would resolve a relative path against its own default directory.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerhouse.operators.joins import union_all
from tellerhouse.operators.profile import explode_column_metadata
from tellerhouse.sources.files import qualify_path

SESSION_CATALOG = "spark_catalog"

_INVENTORY_SCHEMA = "namespace_name string, table_name string, column_name string, column_no int, data_type string, row_count bigint"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class Catalog:
    """The built-in session catalog, or a catalog plugin configured with ``spark.sql.catalog.<name>``."""

    spark: SparkSession
    name: str = SESSION_CATALOG

    def __post_init__(self) -> None:
        if self.name.lower() != SESSION_CATALOG and not self.spark.conf.get(
            f"spark.sql.catalog.{self.name}", None
        ):
            raise ValueError(
                f"There is no catalog {self.name}; set spark.sql.catalog.{self.name} to plug it in"
            )

    def create_namespace(self, namespace: str, location: str) -> None:
        """Create a namespace if it does not exist."""
        quoted_location = _quote_literal(qualify_path(self.spark, location))
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(self.name, namespace)} LOCATION {quoted_location}"
        )

    def scan_table(self, namespace: str, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(_quote_identifier(self.name, namespace, table))

    def publish_table(
        self, df: DataFrame, namespace: str, table: str, location: str
    ) -> DataFrame:
        """Save ``df`` as a table at ``location``, overwriting any existing table, and read it back by name."""
        identifier = _quote_identifier(self.name, namespace, table)
        df.write.saveAsTable(
            identifier,
            "parquet",
            mode="overwrite",
            path=qualify_path(self.spark, location),
        )
        return self.scan_table(namespace, table)

    def attach_table(
        self,
        namespace: str,
        table: str,
        location: str,
        schema: StructType | None = None,
    ) -> None:
        """Register Parquet files as an external table, or update the table's location. No files are copied."""
        identifier = _quote_identifier(self.name, namespace, table)
        qualified_path = qualify_path(self.spark, location)
        if self.spark.catalog.tableExists(identifier):
            self.spark.sql(
                f"ALTER TABLE {identifier} SET LOCATION {_quote_literal(qualified_path)}"
            )
        else:
            self.spark.catalog.createTable(
                identifier, path=qualified_path, source="parquet", schema=schema
            )

    def list_namespaces(self) -> DataFrame:
        """List the catalog's namespaces as ``namespace_name``."""
        return self.spark.sql(
            f"SHOW NAMESPACES IN {_quote_identifier(self.name)}"
        ).toDF("namespace_name")

    def list_tables(self, namespace: str) -> DataFrame:
        """List a namespace's tables as ``table_name``. Temporary views have no namespace and are excluded."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.name, namespace)}"
        )
        return tables.filter(~F.col("isTemporary")).select(
            F.col("tableName").alias("table_name")
        )

    def describe_table(self, namespace: str, table: str) -> DataFrame:
        """Return one row per column, with its position, its data type and the table's row count."""
        df = self.scan_table(namespace, table)
        return df.agg(F.count("*").alias("row_count")).select(
            F.lit(namespace).alias("namespace_name"),
            F.lit(table.lower()).alias("table_name"),
            explode_column_metadata(df),
            "row_count",
        )

    def inventory(self, namespaces: Iterable[str] | None = None) -> DataFrame:
        """Run :meth:`describe_table` on every table in ``namespaces`` (default: all), skipping missing namespaces."""
        namespaces_df = self.list_namespaces()
        if namespaces is not None:
            namespaces_df = namespaces_df.filter(
                F.col("namespace_name").isin(*namespaces)
            )
        tables = [
            self.describe_table(namespace, table)
            for (namespace,) in namespaces_df.collect()
            for (table,) in self.list_tables(namespace).collect()
        ]
        return (
            union_all(tables)
            if tables
            else self.spark.createDataFrame([], _INVENTORY_SCHEMA)
        )


def run_sql(
    spark: SparkSession, statement: str, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``datasets`` as session-scoped temporary views and run a SQL statement against them."""
    for name, dataset in datasets.items():
        dataset.createOrReplaceTempView(name)
    return spark.sql(statement)
