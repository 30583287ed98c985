"""Join helpers that handle null, duplicate and skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.operators.skew import Salting, fits_broadcast

_KEYS_PER_WORD = 2
_MAX_BITMAP_WORDS = 1 << 21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    distinct_keys = keys_df.distinct().toDF(
        *[f"_wanted_{name}" for name in keys_df.columns]
    )
    return df.join(
        distinct_keys,
        [F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys_df.columns],
        how,
    )


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows that match ``keys_df`` on all of its columns, using null-safe equality."""
    return _filter_by_keys(df, keys_df, "left_semi")


def null_safe_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in ``keys_df``, the complement of :func:`null_safe_semi_join`."""
    return _filter_by_keys(df, keys_df, "left_anti")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows with no null-safe match in ``keys_df`` using a Bloom filter, without shuffling ``df``.

    Each key sets two bits in a broadcast bitmap of at most 16 MB. The false positive rate is a few per thousand and
    increases above 4 million keys, so this must be followed by an exact join.
    """
    return bloom_split(df, keys_df)[0]


def bloom_split(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass :func:`bloom_prefilter` and rows guaranteed not to match ``keys_df``."""
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, _MAX_BITMAP_WORDS)
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words))
    first_mask, second_mask = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6)
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(first_mask.bitwiseOR(second_mask)).alias("_bits")
    )
    both_bits_set = (
        first_mask.bitwiseOR(second_mask).bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    might_match = (word_index == F.col("_word")) & both_bits_set
    return df.join(F.broadcast(bitmap), might_match, "left_semi"), df.join(
        F.broadcast(bitmap), might_match, "left_anti"
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension on one or more columns, handling skewed join keys.

    A dimension within the broadcast threshold is broadcast. If both sides exceed it, fact rows with hot or null keys
    are salted, and only the dimension rows for hot keys are replicated. ``how`` is ``left``, ``inner``, ``left_semi``
    or ``left_anti``. If ``facts`` is expensive to compute, set ``keys_like`` to a cheaper DataFrame with the same key
    distribution.
    """
    join_keys = [key] if isinstance(key, str) else key
    return join_dimension_salted(
        facts,
        dimension,
        Salting.for_rows(facts if keys_like is None else keys_like, *join_keys),
        how,
    )


def join_dimension_salted(
    facts: DataFrame, dimension: DataFrame, salting: Salting, how: str
) -> DataFrame:
    """Join as in :func:`join_dimension`, reusing ``salting`` so that a loop detects hot keys only once."""
    join_keys = list(salting.keys)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), join_keys, how)
    if fits_broadcast(facts):
        return facts.join(dimension, join_keys, how)
    # Align the join key types, since equal values of different types can hash differently.
    dimension = dimension.withColumns(
        {name: F.col(name).try_cast(facts.schema[name].dataType) for name in join_keys}
    )
    return (
        salting.scatter(facts)
        .join(salting.replicate(dimension), salting.on, how)
        .drop("_salt")
    )


def join_features(
    spine: DataFrame, feature_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left join feature DataFrames, each with at most one row per key, onto ``spine``.

    The features are first joined to the distinct keys, reusing the partitioning from their aggregation. Duplicate
    keys in the spine affect only the final join.
    """
    features = reduce(
        lambda left, right: left.join(right, key, "left"),
        feature_dfs,
        spine.select(key).distinct(),
    )
    return join_dimension(spine, features, key)


def full_outer_join_all(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Return the null-safe full outer join of DataFrames that each have at most one row per key."""
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return unioned.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in unioned.columns if name not in keys]
    )
