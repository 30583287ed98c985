"""Exact top-k integer inner product search, using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2003).

Candidates and queries are hash-partitioned into blocks of bounded size. Each task builds one sorted list per dimension
from a candidate block and scans the lists in order for a query block. Spark then merges the per-block top-k results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import as_matrix
from tellerhouse.llm.runtime import ship_library, store
from tellerhouse.llm.vectors import deduplicate_embeddings
from tellerhouse.operators.skew import MAX_PARTS

_QUERY_BATCH_SIZE = 128
_INT64_INFO = np.iinfo(np.int64)
_TOP_K_SCHEMA = pa.schema(dict.fromkeys(["query_id", "vec_id", "score"], pa.int64()))


class SortedLists:
    """Per-dimension lists of candidates and their values, sorted by descending magnitude.

    The magnitude of the last value read from a list bounds all of its unseen values. The bound holds for queries of
    either sign, so all queries share a single scan.
    """

    def __init__(self, vectors: np.ndarray):
        self._candidates = np.argsort(-np.abs(vectors), axis=0)
        self._values = np.take_along_axis(vectors, self._candidates, axis=0)

    def top(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top ``k`` candidates, their scores, and the scan depth needed to resolve all queries.

        Ties are broken by lowest candidate index.
        """
        size, num_dims = self._values.shape
        seen_values = np.zeros_like(self._values)
        unseen_mask = np.ones_like(self._values)
        top_indices = np.zeros((len(queries), k), np.int64)
        pending = np.arange(len(queries))
        depth = 0
        while len(pending):
            scan_slice = slice(depth, size - (size - depth) // 2)
            depth = size - (size - depth) // 2
            cells = self._candidates[scan_slice], np.arange(num_dims)
            seen_values[cells], unseen_mask[cells] = self._values[scan_slice], 0
            unseen_bounds = np.abs(self._values[depth - 1]) * (depth < size)

            partial_scores = queries[pending] @ seen_values.T
            max_error = (np.abs(queries[pending]) * unseen_bounds) @ unseen_mask.T
            in_top_k, threshold = _top_k_by_lower_bound(partial_scores - max_error, k)
            unresolved = ((partial_scores + max_error >= threshold) & ~in_top_k).any(
                axis=1
            ) & bool(unseen_bounds.any())
            top_indices[pending[~unresolved]] = np.nonzero(in_top_k[~unresolved])[
                1
            ].reshape(-1, k)
            pending = pending[unresolved]

        offsets, dims = np.nonzero(np.isin(self._candidates[depth:], top_indices))
        seen_values[self._candidates[depth + offsets, dims], dims] = self._values[
            depth + offsets, dims
        ]
        return (
            top_indices,
            (seen_values[top_indices] * queries[:, None, :]).sum(axis=2),
            depth,
        )


def _top_k_by_lower_bound(
    lower_bounds: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of each row's ``k`` highest bounds, breaking ties by lowest index, and the k-th highest bound."""
    threshold = np.partition(lower_bounds, -k, axis=1)[:, -k, None]
    in_top_k = lower_bounds >= threshold
    excess_ties = np.count_nonzero(in_top_k, axis=1) - k
    for row in np.flatnonzero(excess_ties):
        in_top_k[
            row,
            np.flatnonzero(lower_bounds[row] == threshold[row])[-excess_ties[row] :],
        ] = False
    return in_top_k, threshold


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that represents every score and bound without rounding or overflow."""
    max_score = (
        math.prod(
            max(int(side.max()), -int(side.min()), 1) for side in (queries, vectors)
        )
        * vectors.shape[1]
    )
    return (
        np.float64
        if max_score < 2**53
        else np.int64 if max_score <= _INT64_INFO.max else object
    )


def _compute_block_top_k(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not (len(queries) and len(candidates)):
        return _TOP_K_SCHEMA.empty_table()
    candidates, k = candidates.sort_by("vec_id"), min(k, len(candidates))
    num_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(side["vector"])).as_py()
            for side in (queries, candidates)
        )
    )
    query_matrix = as_matrix(queries["vector"], num_dims)
    candidate_matrix = as_matrix(candidates["vector"], num_dims)
    dtype = _select_exact_dtype(query_matrix, candidate_matrix)
    sorted_lists = SortedLists(candidate_matrix.astype(dtype))
    batches = np.array_split(
        query_matrix.astype(dtype), math.ceil(len(query_matrix) / _QUERY_BATCH_SIZE)
    )
    top_indices, scores, _ = zip(*(sorted_lists.top(batch, k) for batch in batches))
    columns = [
        np.repeat(queries["vec_id"].to_numpy(), k),
        candidates["vec_id"].to_numpy()[np.concatenate(top_indices, axis=None)],
        np.concatenate(scores, axis=None)
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype(np.int64),
    ]
    return pa.table(columns, schema=_TOP_K_SCHEMA)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return a materialized table of ``vec_id`` and ``vector``, with components multiplied by ``scale`` and floored.

    Drops rows with a null id, a null vector, or a null or non-finite component. Rows are deduplicated by id, and
    other columns are ignored.
    """
    valid = deduplicate_embeddings(embeddings).filter(F.col("vector").isNotNull())
    return store(
        valid.withColumn(
            "vector",
            F.transform("vector", lambda component: F.floor(scale * component)),
        )
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs must have the format returned by :func:`quantize`. Self-matches are excluded, and ties are broken by
    lowest id. A query with fewer than ``k`` candidates gets all of them, or no rows if it has none. Shorter and empty
    vectors are zero-padded. Components and scores are clamped to the range of a long. ``block_rows`` bounds per-task
    memory and never affects the result.
    """
    ship_library(queries.sparkSession)
    query_blocks, candidate_blocks = (
        math.ceil(side.count() / block_rows) or 1 for side in (queries, candidates)
    )
    keys = ["query_block", "candidate_block"]

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_col: str,
        num_other_blocks: int,
    ):
        replicated = df.select(
            "vec_id",
            "vector",
            F.pmod(F.hash("vec_id"), F.lit(num_blocks)).alias(block_col),
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))).alias(
                other_col
            ),
        )
        return replicated.repartition(
            min(2 * query_blocks * candidate_blocks, MAX_PARTS), *keys
        ).groupBy(*keys)

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _compute_block_top_k(query_table, candidate_table, k + 1)

    blocks = group_by_block_pair(
        queries, keys[0], query_blocks, keys[1], candidate_blocks
    ).cogroup(
        group_by_block_pair(
            candidates, keys[1], candidate_blocks, keys[0], query_blocks
        )
    )
    matches = blocks.applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    ).filter("query_id != vec_id")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)
