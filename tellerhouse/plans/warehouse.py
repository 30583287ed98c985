"""Storage layout of the warehouse.

::

    bronze/<feed>/               raw feeds with lineage columns
    quarantine/transactions/     rejected rows with their rejection reason
    quarantine/held/             quarantine detail table: the same rows with all columns needed for a later release
    silver/<table>/              versioned tables; ``txns`` holds the snapshots of the catalog table ``silver.txns``
    catalog/<layer>/<table>/     tables published in the catalog, such as the gold marts
    figures/<layer>/<dataset>/   control metrics from each dataset's latest load
"""

from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.operators.figures import row_count
from tellerhouse.operators.joins import union_all
from tellerhouse.sources import files
from tellerhouse.sources.catalog import SESSION_CATALOG, Catalog
from tellerhouse.sources.scratch import new_scratch_path
from tellerhouse.sources.tables import store_dataset
from tellerhouse.sources.versioned import VersionedTable

# Maps each silver table to its partition column, if any.
SILVER_TABLES = {"transactions": "posting_date", "customers": None, "loans": None}


@dataclass(frozen=True)
class Warehouse:
    """A warehouse stored under ``root`` that publishes its tables to the catalog ``catalog_name``.

    Warehouses that share a catalog need different ``namespace_suffix`` values.
    """

    spark: SparkSession
    root: str
    namespace_suffix: str = ""
    catalog_name: str = SESSION_CATALOG
    catalog: Catalog = field(init=False)

    def __post_init__(self) -> None:
        object.__setattr__(self, "catalog", Catalog(self.spark, self.catalog_name))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space, with unique namespaces."""
        return cls(spark, new_scratch_path(spark, "warehouse"), f"_{uuid4().hex}")

    @classmethod
    def existing(
        cls,
        spark: SparkSession,
        root: str,
        namespace_suffix: str = "",
        catalog_name: str = SESSION_CATALOG,
    ) -> "Warehouse":
        """Open an existing warehouse and register its published tables in the catalog."""
        if not files.exists(spark, root):
            raise FileNotFoundError(f"There is no warehouse at {root}")
        warehouse = cls(spark, root, namespace_suffix, catalog_name)
        for layer in files.list_names(spark, f"{root}/catalog"):
            location = warehouse._create_namespace(layer)
            for table in files.list_names(spark, location):
                warehouse.catalog.attach_table(
                    warehouse.namespace(layer), table, f"{location}/{table}"
                )
        if warehouse.reporting_history.exists():
            warehouse._name_latest_snapshot()
        return warehouse

    def bronze_path(self, feed: str) -> str:
        """Return the path of a feed's bronze dataset."""
        return f"{self.root}/bronze/{feed}"

    @property
    def quarantine_path(self) -> str:
        """The path of the quarantined transactions."""
        return f"{self.root}/quarantine/transactions"

    @property
    def held(self) -> VersionedTable:
        """The quarantine detail table: rejected transactions with the columns needed to release them to silver."""
        return VersionedTable(self.spark, f"{self.root}/quarantine/held")

    @property
    def reporting_history(self) -> VersionedTable:
        """The versioned table that holds every snapshot of ``silver.txns``."""
        return VersionedTable(self.spark, f"{self.root}/silver/txns")

    def silver(self, table: str) -> VersionedTable:
        """Return one of the :data:`SILVER_TABLES` by name."""
        return VersionedTable(
            self.spark, f"{self.root}/silver/{table}", SILVER_TABLES[table]
        )

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace of a layer."""
        return f"{layer}{self.namespace_suffix}"

    def publish(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a catalog table, creating its layer's namespace if needed, and read it back by name."""
        location = self._create_namespace(layer)
        return self.catalog.publish_table(
            df, self.namespace(layer), table, f"{location}/{table}"
        )

    def publish_snapshot(self, txns: DataFrame) -> DataFrame:
        """Commit a snapshot of ``silver.txns``, point the catalog table at it, and read it back by name."""
        self.reporting_history.overwrite(txns)
        self._name_latest_snapshot()
        return self.scan("silver", "txns")

    def scan(self, layer: str, table: str) -> DataFrame:
        """Read a published table through the catalog."""
        return self.catalog.scan_table(self.namespace(layer), table)

    def inventory(self, *layers: str) -> DataFrame:
        """List the columns and row counts of the catalog tables in the given layers."""
        table_metadata = self.catalog.inventory(map(self.namespace, layers))
        return table_metadata.replace(
            {self.namespace(layer): layer for layer in layers}, subset="namespace_name"
        )

    def record(self, layer: str, dataset: str, metrics: DataFrame) -> None:
        """Overwrite the control metrics for the given layer and dataset."""
        tagged_metrics = metrics.select(
            F.lit(layer).alias("layer"), F.lit(dataset).alias("dataset"), "*"
        )
        store_dataset(tagged_metrics, f"{self.root}/figures/{layer}/{dataset}")

    def report(
        self, layer: str, dataset: str, df: DataFrame, *metrics: DataFrame
    ) -> None:
        """Record a loaded dataset's row count, along with any additional control metrics."""
        self.record(layer, dataset, union_all([row_count(df), *metrics]))

    def recorded(self, layer: str, dataset: str) -> DataFrame:
        """Read the control metrics for the given layer and dataset."""
        reader = self.spark.read.schema("metric string, label string, figure bigint")
        return reader.parquet(f"{self.root}/figures/{layer}/{dataset}")

    def figures(self) -> DataFrame:
        """Read the control metrics from the latest load of every dataset."""
        return self.spark.read.parquet(f"{self.root}/figures", recursiveFileLookup=True)

    def _name_latest_snapshot(self) -> None:
        history = self.reporting_history
        latest = self.reporting_history.snapshot()
        self._create_namespace("silver")
        (folder,) = latest.folders
        self.catalog.attach_table(
            self.namespace("silver"),
            "txns",
            f"{history.path}/data/{folder}",
            latest.layout,
        )

    def _create_namespace(self, layer: str) -> str:
        """Create a layer's namespace if it does not exist, and return its location."""
        location = f"{self.root}/catalog/{layer}"
        self.catalog.create_namespace(self.namespace(layer), location)
        return location
