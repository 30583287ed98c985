"""Compare the graph algorithms with brute-force results on graphs with a hub, a long chain and cycles."""

import random
from collections import defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from tellerhouse.operators import graph
from tests.builders import make_df, make_timestamp
from tests.comparison import assert_rows_equal, collect_sorted_rows

EDGES_SCHEMA = "src string, dst string, weight int"
pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture(scope="module")
def weights():
    rng = random.Random(11)
    nodes = [f"n{i:02d}" for i in range(40)]
    edges = [tuple(rng.sample(nodes, 2)) for _ in range(90)]
    edges += [("hub", node) for node in nodes[:30]] + [
        (node, "hub") for node in nodes[20:]
    ]
    edges += [
        ("n00", "tail0"),
        *[(f"tail{i}", f"tail{i + 1}") for i in range(6)],
        ("lone0", "lone1"),
    ]
    return {edge: rng.randint(1, 99) for edge in edges}


@pytest.fixture
def links(spark, weights):
    return make_df(
        spark, EDGES_SCHEMA, [(*edge, weight) for edge, weight in weights.items()]
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}", 1) for i in range(150)]
    star = [(f"s{leaf}", "s", 1) for leaf in range(100)]
    rows = [*chain, *star, ("p1", "p2", 1), ("p2", "p1", 1), ("loop", "loop", 1)]
    members = defaultdict(list)
    for node, component in collect_sorted_rows(
        graph.connected_components(make_df(spark, EDGES_SCHEMA, rows))
    ):
        members[component].append(node[0])
    assert sorted(members.values()) == [["c"] * 151, ["p"] * 2, ["s"] * 101]


def test_nearest_sources(spark, links, weights):
    visited = frontier = {source: (0, source) for source in ("n05", "n06", "unlinked")}
    while frontier:
        candidates = sorted(
            ((frontier[src], dst) for src, dst in weights if src in frontier),
            reverse=True,
        )
        frontier = {
            dst: (hops + 1, source)
            for (hops, source), dst in candidates
            if dst not in visited
        }
        visited = visited | frontier
    sources_df = make_df(
        spark, "node string", [("n05",), ("n06",), ("n06",), ("unlinked",)]
    )
    assert_rows_equal(
        collect_sorted_rows(graph.find_nearest_sources(links, sources_df)),
        [(node, *nearest) for node, nearest in visited.items()],
    )


def test_pagerank(links, weights):
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: sum(weight for (src, _), weight in weights.items() if src == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    expected = [
        (node, sum(dst == node for _, dst in weights), score)
        for node, score in scores.items()
    ]
    assert_rows_equal(
        collect_sorted_rows(graph.pagerank(links, iterations=4, damping=0.85)), expected
    )


@pytest.mark.parametrize(
    "algorithm",
    [graph.connected_components, partial(graph.pagerank, iterations=5, damping=0.85)],
)
def test_unreferenced_scratch_tables_are_deleted(spark, links, algorithm):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(scratch_dir.glob("step-*"))
    input_dirs = {Path(file).parent.name for file in algorithm(links).inputFiles()}
    assert {
        path.name for path in set(scratch_dir.glob("step-*")) - existing_dirs
    } == input_dirs and len(input_dirs) <= 2


def test_directed_triangles(links, weights):
    expected = [
        (a, b, c, min(weights[a, b], weights[b, c], weights[c, a]))
        for a, b in weights
        for src, c in weights
        if src == b and (c, a) in weights and a < min(b, c)
    ]
    assert len(expected) > 10
    assert_rows_equal(
        collect_sorted_rows(graph.find_directed_triangles(links)), expected
    )


def test_temporal_paths(spark, weights):
    rng = random.Random(3)
    max_gap = timedelta(hours=1)
    temporal_edges = [
        (*edge, make_timestamp(rng.randrange(8) * 1800 + rng.choice([0, 0, 1])))
        for edge in [*weights] * 2
    ]
    seeds = {
        ("one", "hub", make_timestamp()),
        ("two", "n25", make_timestamp(1800)),
        ("two", "n26", make_timestamp()),
    }
    hops, frontier = {}, seeds
    while frontier:
        hops |= dict.fromkeys(frontier, max(hops.values(), default=0) + 1)
        successors = {
            (origin, dst, ts)
            for origin, node, arrival_ts in frontier
            for src, dst, ts in temporal_edges
            if src == node and arrival_ts < ts <= arrival_ts + max_gap
        }
        frontier = successors - hops.keys()
    paths_df = graph.find_temporal_paths(
        make_df(spark, "src string, dst string, ts timestamp", temporal_edges),
        make_df(spark, "origin string, node string, ts timestamp", seeds),
        max_gap,
    )
    assert_rows_equal(
        collect_sorted_rows(paths_df),
        [(*arrival, hop_count) for arrival, hop_count in hops.items()],
    )
