"""Shared corpus operator helpers for shipping code to executors, materializing results and adding output columns."""

import ctypes
import io
import sys
import zipfile
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tellerhouse
from tellerhouse.session import session_settings
from tellerhouse.sources.files import create_file, qualify_path
from tellerhouse.sources.scratch import materialize, new_scratch_path

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was already submitted as an archive."""
    _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(tellerhouse.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    spark = SparkSession.active()
    path = qualify_path(spark, f"{new_scratch_path(spark, 'tellerhouse')}.zip")
    create_file(spark, path, buffer.getvalue())
    context.addPyFile(path)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and immediately clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(df)


def release_unused_memory() -> None:
    """Return freed memory to the OS, since the Python worker outlives the task and would otherwise retain it.

    Arrow has its own memory pool. NumPy allocates from the C heap, which can only be trimmed under glibc.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def sanitized_text(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def uniform_hash(*col_names: str) -> Column:
    """Hash the given columns to a deterministic pseudorandom value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*col_names), 11) / 2**53


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any existing columns with the same names.

    Uses the ``inline`` generator, because a filter on a plain projection would evaluate the struct a second time.
    """
    return df.drop(*field_names).select("*", F.inline(F.array(struct_col)))
