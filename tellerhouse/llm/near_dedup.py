"""Group near-duplicate documents using SuperMinHash, LSH banding, pair verification and union-find.

1. Deduplicate documents with identical word sequences.
2. Assign each distinct text to LSH buckets, one per signature band.
3. Verify each text against its bucket pivots instead of every member, and group the matches with union-find.
4. For buckets that still span several groups, use an exact overlap filter to find the remaining matches.

Every similar pair that shares a bucket ends up connected, without enumerating all pairs in any bucket.
"""

import hashlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import bounded_slices
from tellerhouse.llm.overlap_filter import merge_similar_groups
from tellerhouse.llm.runtime import ship_library, store, sanitized_text
from tellerhouse.llm.shingles import (
    band_keys,
    shingle_hashes,
    shingle_set,
    split_words,
    super_min_hash,
)
from tellerhouse.llm.union_find import find_connected_components, with_component_id
from tellerhouse.operators.dedup import deduplicate
from tellerhouse.operators.joins import join_dimension
from tellerhouse.sources.scratch import delete_materialized

_PIVOTS_TRIED_FIRST = 3
_BYTES_PER_BATCH = 2 << 20
_SIGNATURE_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.string(), "buckets": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has about a two-in-a-million chance of sharing no bucket.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    slots_per_band: int = 5


def _compute_signatures(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute ``n_shingles``, a SHA-256 ``digest`` of the words and the LSH ``buckets`` for each ``doc_id``."""
    num_slots = settings.bands * settings.slots_per_band

    def compute_batch_signatures(texts: list[bytes]) -> pa.Array:
        shingle_sets, digests = [], []
        for words in map(split_words, texts):
            shingle_sets.append(shingle_hashes(words, settings.shingle_words))
            digests.append(
                hashlib.sha256(b" ".join(words)).hexdigest() if words else None
            )
        buckets = band_keys(super_min_hash(shingle_sets, num_slots), settings.bands)
        return pa.array(zip(map(len, shingle_sets), digests, buckets), _SIGNATURE_TYPE)

    @F.arrow_udf("n_shingles long, digest string, buckets array<long>")
    def compute_signature(texts: pa.Array) -> pa.Array:
        batch_slices = bounded_slices(
            pc.binary_length(texts).to_numpy() + num_slots, _BYTES_PER_BATCH
        )
        return pa.concat_arrays(
            [
                compute_batch_signatures(texts[batch].to_pylist())
                for batch in batch_slices
            ]
        )

    signatures = docs.select(
        "doc_id", "variant", compute_signature("text").alias("signature")
    )
    return deduplicate(signatures, "doc_id", ["variant"]).select(
        "doc_id", "signature.*"
    )


def _find_bucket_pivots(signatures: DataFrame) -> DataFrame:
    """Return the pivots (``other_id``) of each text in a shared bucket, with the number of ``bands`` per pivot.

    The pivot is the bucket's smallest shingle set. In buckets caused by boilerplate, it is the most similar to the rest.
    """
    members = signatures.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = store(
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    candidates = store(join_dimension(members, shared_buckets, "bucket", "left_semi"))
    bucket_pivots = store(
        candidates.groupBy("bucket").agg(
            F.min(F.struct("n_shingles", "doc_id"))["doc_id"].alias("other_id")
        )
    )
    pivots = store(
        join_dimension(candidates, bucket_pivots, "bucket")
        .groupBy("doc_id", "other_id")
        .agg(F.count("*").alias("bands"))
    )
    delete_materialized(shared_buckets, candidates, bucket_pivots)
    return pivots


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, computed exactly on their full, unhashed shingle sets."""

    @F.arrow_udf("boolean")
    def are_similar(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        get_shingles = lru_cache(maxsize=2)(
            lambda text: shingle_set(split_words(text), settings.shingle_words)
        )
        results = []
        for left_text, right_text in zip(left_texts, right_texts):
            left = get_shingles(left_text.as_py())
            right = get_shingles(right_text.as_py())
            overlap = len(left & right)
            results.append(
                100 * overlap >= settings.percent * (len(left) + len(right) - overlap)
            )
        return pa.array(results, pa.bool_())

    with_left_text = join_dimension(pairs, texts, "doc_id", "inner")
    with_both_texts = join_dimension(
        with_left_text,
        texts.toDF("other_id", "other_text"),
        "other_id",
        "inner",
        keys_like=pairs,
    )
    return with_both_texts.filter(are_similar("text", "other_text")).select(
        "doc_id", "other_id"
    )


def _merge_unresolved_groups(
    pivots: DataFrame, groups: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Merge groups by finding all remaining matches among texts whose pivot still spans multiple groups."""

    @F.arrow_udf("array<long>")
    def hash_shingles(batch: pa.Array) -> pa.Array:
        shingle_sets = (
            shingle_hashes(split_words(text.as_py()), settings.shingle_words).view(
                np.int64
            )
            for text in batch
        )
        return pa.array(shingle_sets, pa.list_(pa.int64()))

    with_components = store(with_component_id(pivots, "doc_id", groups))
    spans_components = F.min("component_id") < F.max("component_id")
    unresolved_pivots = (
        with_components.groupBy("other_id")
        .agg(spans_components.alias("is_mixed"))
        .filter("is_mixed")
    )
    unresolved_docs = (
        join_dimension(with_components, unresolved_pivots, "other_id", "left_semi")
        .select("doc_id", "component_id")
        .distinct()
    )
    shingle_sets = store(
        unresolved_docs.join(texts, "doc_id").select(
            "doc_id", "component_id", hash_shingles("text").alias("elements")
        )
    )
    merged_groups = merge_similar_groups(
        shingle_sets,
        groups,
        settings.percent,
        lambda pairs: _verify_pairs(pairs, texts, settings),
    )
    delete_materialized(with_components, shingle_sets)
    return merged_groups


def _cluster_distinct_texts(
    signatures: DataFrame, docs: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    pivots = _find_bucket_pivots(signatures)
    texts = store(
        deduplicate(docs, "doc_id", ["variant"])
        .join(pivots, "doc_id", "left_semi")
        .select("doc_id", "text")
    )

    rank_window = Window.partitionBy("doc_id").orderBy(F.desc("bands"), "other_id")
    ranked = pivots.filter("doc_id != other_id").withColumn(
        "place", F.row_number().over(rank_window)
    )
    candidate_pairs = store(
        ranked.filter(F.col("place") <= _PIVOTS_TRIED_FIRST).select(
            "doc_id", "other_id"
        )
    )
    edges = store(_verify_pairs(candidate_pairs, texts, settings))
    components = _merge_unresolved_groups(
        pivots, find_connected_components(edges), texts, settings
    )
    delete_materialized(pivots, texts, candidate_pairs, edges)
    return components


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the smallest connected id) and a ``kept`` flag for each ``doc_id``.

    Texts are compared without truncation. Null or blank texts have no shingles and never match. Rows with the same
    id are deduplicated, keeping the text with the lowest hash. Rows with a null id and any additional columns are
    ignored.
    """
    ship_library(docs.sparkSession)
    docs = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("variant"),
        sanitized_text().cast("binary").alias("text"),
    )
    signatures = store(_compute_signatures(docs, settings))
    distinct_signatures = store(
        deduplicate(signatures.filter("n_shingles > 0"), "digest", ["doc_id"])
    )
    components = _cluster_distinct_texts(distinct_signatures, docs, settings)
    digest_components = store(
        with_component_id(
            distinct_signatures.select("doc_id", "digest"), "doc_id", components
        ).drop("doc_id")
    )

    groups = store(
        join_dimension(signatures.drop("buckets"), digest_components, "digest")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
    delete_materialized(signatures, distinct_signatures, components, digest_components)
    return groups


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row, with all columns, for the smallest ``doc_id`` in each :func:`find_near_duplicate_groups` group."""
    representatives = find_near_duplicate_groups(docs, settings).filter("kept")
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("variant"), F.struct("*").alias("row")
    )
    return (
        deduplicate(rows, "doc_id", ["variant"])
        .join(representatives, "doc_id", "left_semi")
        .select("row.*")
    )
