import math

import numpy as np

from tellerhouse.llm import queries
from tellerhouse.llm.embedding_dedup import SearchSettings, find_embedding_groups
from tellerhouse.llm.hnsw import Graph
from tellerhouse.llm.tables import read_corpus
from tests.builders import make_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import least_connected, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_clustered_vectors(count, rng):
    """Generate singletons, a cluster of a third of the vectors, pairs around the threshold, and exact duplicates."""
    base_vectors = normalize_vectors(rng.standard_normal((count // 2, 32)))
    cluster = base_vectors[0] + 0.02 * rng.standard_normal((count // 3, 32))
    near_threshold = base_vectors[1 : count // 8] + 0.058 * rng.standard_normal(
        (count // 8 - 1, 32)
    )
    return rng.permutation(
        np.vstack(
            [base_vectors, cluster, 7 * near_threshold, base_vectors[:20], cluster[:5]]
        )
    )


def brute_force_dedup(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    component_ids = least_connected(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in enumerate(adjacency.sum(axis=1))
    ]


def test_groups_match_brute_force(spark, no_broadcast):
    vectors = generate_clustered_vectors(1500, np.random.default_rng(0))
    embeddings_df = with_conflicting_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    )
    groups_df = find_embedding_groups(
        embeddings_df, SearchSettings(shard_vectors=500, min_shards=1)
    )
    assert collect_sorted_rows(groups_df) == brute_force_dedup(vectors)


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [
        None,
        None,
        [],
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    parallel = [[1.0, 1.0], [1.0, 1.0], [1e300, 1e300], [1e-310, 1e-310]]
    rows = [
        *enumerate([*invalid, *parallel, [1.0, 1.0, 0.0], [-1.0, -1.0], [2.0], [3.0]])
    ]
    groups_df = find_embedding_groups(
        make_df(
            spark,
            EMBEDDINGS_SCHEMA,
            [*rows, (9, [1.0, 1.0]), (9, None), (None, [1.0, 1.0])],
        )
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id in (*range(9), 13, 14)]
    expected += [(vec_id, 3, 9, vec_id == 9) for vec_id in range(9, 13)] + [
        (15, 1, 15, True),
        (16, 1, 15, False),
    ]
    assert collect_sorted_rows(groups_df) == sorted(expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_sorted_rows(
            find_embedding_groups(make_df(spark, EMBEDDINGS_SCHEMA, []))
        )
        == []
    )


def test_audit_increases_beam_width_to_meet_recall_target():
    rng = np.random.default_rng(1)
    vectors = normalize_vectors(rng.standard_normal((4000, 64), np.float32))
    graph = Graph.build(vectors)
    assert [len(layer) for layer in graph.layers] == [4000, 250, 15]

    unrelated = normalize_vectors(rng.standard_normal((300, 64), np.float32))
    near_duplicates = normalize_vectors(
        vectors[:1000] + 0.03 * rng.standard_normal((1000, 64), np.float32)
    )
    beam_width = graph.audited_beam(unrelated, 0.95, recall=0.98, beam=1)
    assert 1 < beam_width <= 64
    assert (
        graph.recall(near_duplicates, 0.95, 1)
        < 0.98
        <= graph.recall(near_duplicates, 0.95, beam_width)
    )


def test_sample_matches_brute_force(spark, sample_dir):
    _, vectors = zip(
        *collect_sorted_rows(
            read_corpus(spark, sample_dir, "embeddings"), "vec_id", "embedding"
        )
    )
    assert collect_sorted_rows(
        queries.embedding_near_dedup(spark, sample_dir)
    ) == brute_force_dedup(np.array(vectors))
