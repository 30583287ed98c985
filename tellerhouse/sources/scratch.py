"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there as tables, so they survive executor loss. A job deletes the tables it has
superseded. Those that its result still depends on are left to the directory's retention policy.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tellerhouse.session import is_local_mode
from tellerhouse.sources.files import resolve_hadoop_path

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(
        prefix="tellerhouse-", ignore_cleanup_errors=True
    )


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a scratch directory path that is unique across jobs and runs."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Its lineage is preserved for recovery."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def materialize(df: DataFrame, parent: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that it is computed only once.

    This truncates its lineage and gives Spark its actual size for choosing a join strategy. The table is written to
    a new directory in scratch space, or under ``parent`` if a later run may need to read it.
    """
    path = (
        f"{parent}/step-{uuid4().hex}"
        if parent
        else new_scratch_path(df.sparkSession, "step")
    )
    df.write.parquet(path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_folders[materialized_df] = path
    return materialized_df


def get_materialized_path(df: DataFrame) -> str:
    """Return the directory backing a DataFrame returned by :func:`materialize`."""
    return _materialized_folders[df]


def delete_materialized(*dfs: DataFrame) -> None:
    """Delete the directories backing these DataFrames. Call this only once nothing will read them again.

    DataFrames that were not returned by :func:`materialize` are ignored.
    """
    for df in dfs:
        if path := _materialized_folders.pop(df, None):
            file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
            file_system.delete(hadoop_path, True)
