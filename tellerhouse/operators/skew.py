"""Skew detection, salting and range partitioning, used by other operators to balance work across tasks.

Sampling affects only which task processes a row, never the query result.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerhouse.session import get_shuffle_partitions
from tellerhouse.sources.scratch import materialize

_SAMPLE_SEED = 17
_SAMPLED_ROWS_PER_PART = 40
_SAMPLED_BYTES_PER_PART = 16_384
_MIN_SAMPLED_ROWS = 4
_UNKNOWN_SIZE = 2**62
_ROWS_PER_TASK = 250_000
# Approximate upper bound on the number of hot keys or ranges in a query plan.
MAX_PARTS = 20_000


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The setting ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within :func:`get_broadcast_threshold`."""
    return int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= get_broadcast_threshold(df.sparkSession)


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate how many buckets are needed for hash partitioning to fill the shuffle partitions evenly."""
    spark = df.sparkSession
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return min(4 * int(aqe_partitions or get_shuffle_partitions(spark)), MAX_PARTS)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate how many tasks are needed to sort each partition in memory and use every core."""
    return max(
        math.ceil(df.count() / _ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def _max_source_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest source in the query plan, ignoring sources of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns so that a plan can refer to keys of any type. Colliding keys just share a salt count."""
    return F.xxhash64(*keys)


def _estimate_hot_key_buckets(
    df: DataFrame, keys: Sequence[str], parts: int
) -> dict[int, int]:
    """Map each hot key's hash to the estimated number of buckets it fills, out of ``parts`` equal-sized buckets.

    A non-null key is hot if it fills more than one bucket. A single job samples the keys and computes both the
    per-key counts and the sample size.
    """
    fraction = min(1.0, parts * _SAMPLED_BYTES_PER_PART / max(_max_source_bytes(df), 1))
    sample = (
        df.select(*keys)
        .dropna()
        .sample(fraction, seed=_SAMPLE_SEED)
        .select(_key_hash(keys).alias("key"))
    )
    counts_df = sample.rollup("key").count().filter(F.col("count") > _MIN_SAMPLED_ROWS)
    key_counts = dict(counts_df.orderBy(F.desc("count"), "key").take(parts))
    sample_size = key_counts.pop(None, 0)
    return {
        key: math.ceil(count * parts / sample_size)
        for key, count in key_counts.items()
        if count * parts > sample_size
    }


def row_salt(df: DataFrame, num_salts: Column | int) -> Column:
    """Return a salt in ``[0, num_salts)`` derived from each row's values and partition ID.

    Including the partition ID distributes even identical rows. The salt is deterministic and independent of row
    order, so a task retried after an executor loss sends every row to the same partition.
    """
    return F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(num_salts))


@dataclass(frozen=True)
class Salting:
    """Salting strategy for a join on ``keys``: :meth:`scatter` one side, :meth:`replicate` the other, join :attr:`on`.

    The key distribution of ``rows`` is sampled once, on first use, so a loop can reuse one instance for all of its
    joins. Set ``fewest_parts`` to use more buckets than :func:`estimate_bucket_count` returns.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    fewest_parts: int = 1

    @classmethod
    def for_rows(cls, df: DataFrame, *keys: str, fewest_parts: int = 1) -> "Salting":
        """Create a salting strategy for ``df`` or any DataFrame with the same key distribution."""
        return cls(df, keys, min(fewest_parts, MAX_PARTS))

    @cached_property
    def salts(self) -> dict[int, int]:
        """Salt count per hot key hash, proportional to its row count. The total is roughly the bucket count."""
        return _estimate_hot_key_buckets(
            self.rows,
            self.keys,
            max(estimate_bucket_count(self.rows), self.fewest_parts),
        )

    @property
    def on(self) -> list[str]:
        """The join keys, including the salt column."""
        return [*self.keys, "_salt"]

    def is_hot(self) -> Column:
        """Return a predicate for rows whose key fills more than one bucket."""
        return _key_hash(self.keys).isin(list(self.salts))

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts. Null keys never match, so they can take any salt."""
        has_null_key = reduce(operator.or_, map(F.isnull, self.keys))
        num_salts = F.when(has_null_key, estimate_bucket_count(df)).otherwise(
            self._salts_of_key()
        )
        return df.withColumn(
            "_salt", F.when(num_salts > 1, row_salt(df, num_salts)).otherwise(0)
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._salts_of_key() - 1))
        )

    def _salts_of_key(self) -> Column:
        if not self.salts:
            return F.lit(1)
        salt_counts = F.map_from_arrays(
            F.lit(list(self.salts)).cast("array<long>"),
            F.lit(list(self.salts.values())),
        )
        return F.when(self.is_hot(), salt_counts[_key_hash(self.keys)]).otherwise(1)


@dataclass(frozen=True)
class RangePartitioner:
    """Assigns rows to at most ``parts`` contiguous ranges, numbered from 0 in ascending order of ``columns``.

    ``cuts`` is a single-row DataFrame holding the sorted array of lower bounds for range 1, range 2 and so on.
    """

    columns: tuple[str, ...]
    cuts: DataFrame
    parts: int

    def holds(self, range_id: int) -> Column:
        """Return a predicate for rows in the given range."""
        is_past_range = self._reaches(F.lit(range_id + 1))
        return (
            self._reaches(F.lit(range_id)) & ~is_past_range
            if range_id
            else ~is_past_range
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each row's range ID as ``output_col``, using a binary search unrolled for code generation."""
        df = df.withColumn(output_col, F.lit(0))
        for bit in reversed(range((self.parts - 1).bit_length())):
            candidate_id = F.col(output_col) + 2**bit
            df = df.withColumn(
                output_col,
                F.when(self._reaches(candidate_id), candidate_id).otherwise(
                    F.col(output_col)
                ),
            )
        # Spark traces join keys by inlining every step, which takes exponential time. The explode blocks that inlining.
        return df.withColumn(output_col, F.explode(F.array(output_col)))

    def _reaches(self, range_id: Column) -> Column:
        return F.coalesce(
            F.get(self.cuts.scalar(), range_id - 1) <= F.struct(*self.columns),
            F.lit(False),
        )


def build_range_partitioner(
    df: DataFrame, columns: Sequence[str], parts: int | None = None
) -> RangePartitioner:
    """Build a partitioner that splits rows into roughly equal-sized ranges in ascending order of ``columns``.

    Boundaries are chosen from a sample whose size depends only on ``parts``, then materialized. A row is therefore
    assigned to the same range in every query branch and task retry, which ``repartitionByRange`` does not
    guarantee.
    """
    parts = parts or estimate_bucket_count(df)
    fraction = min(1.0, parts * _SAMPLED_ROWS_PER_PART / max(df.count(), 1))
    sample = df.select(*columns).sample(fraction, seed=_SAMPLE_SEED)
    sorted_sample = sample.agg(
        F.sort_array(F.collect_list(F.struct(*columns))).alias("keys")
    )
    stride = F.ceil(F.size("keys") / parts)
    boundaries = F.filter("keys", lambda _, index: (index > 0) & (index % stride == 0))
    return RangePartitioner(
        tuple(columns),
        materialize(sorted_sample.select(boundaries.alias("cuts"))),
        parts,
    )
