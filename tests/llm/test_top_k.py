import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tellerhouse.crosscheck import build_crosscheck_sql
from tellerhouse.llm import queries
from tellerhouse.llm.top_k import SortedLists, quantize, top_inner_products
from tests.builders import make_df
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
SMALL_MATRICES = arrays(
    np.int64, st.tuples(st.integers(3, 40), st.just(4)), elements=st.integers(-3, 3)
)


def search(spark, rows, **options):
    vectors_df = quantize(
        with_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows)), 256
    )
    return collect_sorted_rows(
        top_inner_products(
            vectors_df.filter("vec_id % 3 = 0"), vectors_df, 5, **options
        )
    )


def brute_force_top_k(rows):
    vectors = {
        vec_id: [math.floor(256 * component) for component in vector]
        for vec_id, vector in rows
    }
    expected = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 3 == 0):
        candidate_ids = vectors.keys() - {query_id}
        scores = {
            candidate_id: sum(
                a * b for a, b in zip(vectors[query_id], vectors[candidate_id])
            )
            for candidate_id in candidate_ids
        }
        top_ids = sorted(
            scores, key=lambda candidate_id: (-scores[candidate_id], candidate_id)
        )[:5]
        expected += [
            (query_id, rank, candidate_id, scores[candidate_id])
            for rank, candidate_id in enumerate(top_ids, start=1)
        ]
    return expected


@settings(deadline=None)
@given(SMALL_MATRICES, SMALL_MATRICES)
def test_sorted_lists_return_exact_top_k_with_ties(vectors, query_vectors):
    top_indices, scores, _ = SortedLists(vectors).top(query_vectors, 3)
    all_scores = query_vectors @ vectors.T
    assert (
        top_indices == np.sort(np.argsort(-all_scores, axis=1, kind="stable")[:, :3])
    ).all()
    assert (scores == np.take_along_axis(all_scores, top_indices, axis=1)).all()


def test_scan_stops_early_when_no_unseen_vector_can_reach_top_k():
    vectors = np.vstack(
        [
            np.random.default_rng(0).integers(-9, 10, (997, 4)),
            np.diag([900, 800, 700, 1])[:3] + 1,
        ]
    )
    top_indices, scores, depth = SortedLists(vectors).top(np.array([[1, 1, 1, -1]]), 3)
    assert (top_indices.tolist(), scores.tolist()) == (
        [[997, 998, 999]],
        [[902, 802, 702]],
    )
    assert depth <= len(vectors) / 2


@pytest.mark.parametrize("block_rows", [25, 1000])
def test_result_is_independent_of_block_size(spark, block_rows):
    rng = random.Random(5)
    rows = [
        (n, [0.5] * 6 if n % 4 == 0 else [rng.uniform(-1, 1) for _ in range(6)])
        for n in range(-30, 120)
    ]
    assert search(spark, rows, block_rows=block_rows) == brute_force_top_k(rows)


@pytest.mark.parametrize("largest", [1.0, 3e6 + 0.7, 1e13 + 0.3])
def test_handles_edge_case_vectors(spark, largest):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [largest, 2.0]),
        (2, [1.0]),
        (3, []),
        (4, [0.0, 0.0, 5.0]),
    ]
    invalid_rows = [
        (6, None),
        (9, [1.0, None]),
        (12, [math.nan, 1.0]),
        (15, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    assert search(
        spark, [*valid_rows, *valid_rows[:2], *invalid_rows]
    ) == brute_force_top_k(valid_rows)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    assert search(spark, rows) == []


def test_top_k_matches_duckdb_on_sample_data(spark, sample_dir):
    assert_matches_sql(
        queries.exact_top_k(spark, sample_dir),
        build_crosscheck_sql("exact_top_k"),
        sample_dir,
    )
