"""Parquet I/O for the input tables in a data directory and for unversioned outputs that each run overwrites."""

from pyspark.sql import Column, DataFrame, SparkSession

from tellerhouse.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def row_position(df: DataFrame) -> Column:
    """Return each row's index in its Parquet file, a deterministic tiebreaker for identical rows."""
    return df.metadataColumn("_metadata")["row_index"]


def store_dataset(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite an entire Parquet dataset and read it back.

    The write does not shuffle, so only partition by columns that the data is already clustered by.
    """
    df.write.partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
