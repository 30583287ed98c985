"""Graph algorithms implemented with DataFrame joins and aggregations.

A graph is a DataFrame of distinct edges with non-null ``src`` and ``dst``. Callers should materialize it because it
is read many times. Each iteration is materialized to the shared scratch directory, which truncates lineage and limits
recomputation after an executor loss to one iteration. Intermediate tables are deleted as soon as a later iteration
supersedes them. Algorithms have no depth limit unless documented otherwise.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerhouse.functions.money import ratio
from tellerhouse.functions.times import to_micros, time_bucket
from tellerhouse.operators.figures import compute_scalar
from tellerhouse.operators.joins import join_dimension, join_dimension_salted, union_all
from tellerhouse.operators.skew import Salting
from tellerhouse.session import get_shuffle_partitions
from tellerhouse.sources.scratch import cached, materialize, delete_materialized

_LEVELS_BETWEEN_PRUNING = 4
_MAX_TABLES_PER_PLAN = 32


def _with_endpoint_values(links: DataFrame, node_values: DataFrame) -> DataFrame:
    """Add ``src_value`` and ``dst_value`` to each edge from a two-column (node, value) DataFrame."""
    joined = links
    for endpoint in ("src", "dst"):
        joined = join_dimension(
            joined,
            node_values.toDF(endpoint, f"{endpoint}_value"),
            endpoint,
            "inner",
            keys_like=links,
        )
    return joined


def _materialize_and_release(df: DataFrame, *superseded: DataFrame) -> DataFrame:
    materialized = materialize(df)
    delete_materialized(*superseded)
    return materialized


def _append_level(levels: list[DataFrame], new_level: DataFrame) -> list[DataFrame]:
    """Append a search level, periodically compacting earlier levels into one table to bound the plan size."""
    return (
        [*levels, new_level]
        if len(levels) < _MAX_TABLES_PER_PLAN
        else [_materialize_and_release(union_all(levels), *levels), new_level]
    )


def _to_undirected_edges(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct undirected edges without self-loops, with the smaller node as ``src``."""
    pairs = links.select(
        F.least(src_col, dst_col).alias("src"),
        F.greatest(src_col, dst_col).alias("dst"),
    )
    return pairs.filter(F.col("src") != F.col("dst")).distinct()


def build_shared_attribute_edges(
    df: DataFrame, node_col: str, attribute_col: str
) -> DataFrame:
    """Build edges between nodes that share an ``attribute_col`` value, keeping that value as a third column.

    Every node in a group, including the smallest, is linked to the smallest node. This gives the same connectivity
    as generating all pairs.
    """
    df = materialize(df.select(node_col, attribute_col).dropna().distinct())
    min_nodes = materialize(df.groupBy(attribute_col).agg(F.min(node_col).alias("dst")))
    return join_dimension(
        df.withColumnRenamed(node_col, "src"), min_nodes, attribute_col, "inner"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return the connected ``component`` label of each ``node`` that has an edge to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node picks the lowest-hashed node in its
    neighbourhood as its leader, and the leaders become the nodes of a smaller graph. The graph shrinks by a constant
    factor per iteration, so even a long chain takes a logarithmic number of iterations.
    """
    contractions: list[DataFrame] = []
    edges = materialize(_to_undirected_edges(links, "src", "dst"))
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        edges = _materialize_and_release(
            _to_undirected_edges(
                _with_endpoint_values(edges, leaders), "src_value", "dst_value"
            ),
            edges,
        )

    labels = edges.toDF("node", "component")
    for leaders in reversed(contractions):
        joined = join_dimension(
            leaders, labels.withColumnRenamed("node", "leader"), "leader"
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return _materialize_and_release(labels, edges, *contractions)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("node"),
        F.least(hash_rank("src"), hash_rank("dst")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Uses multi-source breadth-first search, breaking ties by the smallest source. Edges into visited nodes are pruned
    every few levels, so the later iterations on a deep graph scan only the few remaining edges.
    """
    frontier = materialize(
        sources.toDF("node")
        .distinct()
        .withColumns({"hops": F.lit(0), "source": F.col("node")})
    )
    levels = [frontier]
    unpruned_levels = [frontier]
    remaining_edges = links.select("src", "dst")
    src_salting, dst_salting = (
        Salting.for_rows(links, endpoint) for endpoint in ("src", "dst")
    )
    while not frontier.isEmpty():
        visited = union_all(unpruned_levels).select(F.col("node").alias("dst"))
        if len(unpruned_levels) == _LEVELS_BETWEEN_PRUNING:
            remaining_edges = _materialize_and_release(
                join_dimension_salted(
                    remaining_edges, visited, dst_salting, "left_anti"
                ),
                remaining_edges,
            )
            unpruned_levels = []
        frontier_edges = join_dimension_salted(
            remaining_edges,
            frontier.withColumnRenamed("node", "src"),
            src_salting,
            "inner",
        )
        reached = frontier_edges.groupBy("dst").agg(
            (F.min("hops") + 1).alias("hops"), F.min("source").alias("source")
        )
        unvisited = (
            reached.join(visited, "dst", "left_anti") if unpruned_levels else reached
        )
        frontier = materialize(unvisited.withColumnRenamed("dst", "node"))
        levels = _append_level(levels, frontier)
        unpruned_levels = [*unpruned_levels, frontier]
    return union_all(levels)


def find_temporal_paths(
    edges: DataFrame, initial_arrivals: DataFrame, max_gap: timedelta
) -> DataFrame:
    """Traverse paths in which each edge is strictly later than the previous one, by at most ``max_gap``.

    ``edges`` has ``src``, ``dst`` and ``ts``; ``initial_arrivals`` has the ``origin``, ``node`` and ``ts`` of each
    path's first arrival. Returns every distinct arrival with the minimum ``hops`` needed to reach it.

    Arrivals with the same origin, node and time bucket are merged into one interval, which is joined only to edges
    in that bucket and the next. This avoids a Cartesian product of arrivals and departures at high-degree nodes. The
    edges are salted, partitioned and sorted once, and the visited set keeps only arrivals that are still reachable.
    """
    departures = edges.select(
        F.col("src").alias("node"),
        time_bucket("ts", max_gap).alias("slot"),
        "dst",
        "ts",
    )
    salting = Salting.for_rows(departures, "node", "slot")
    departures = salting.scatter(departures).repartition(
        get_shuffle_partitions(edges.sparkSession), *salting.on
    )
    frontier = materialize(
        initial_arrivals.select(
            "origin", "node", "ts", F.lit(1).alias("hops")
        ).distinct()
    )
    levels = [frontier]
    visited = frontier.drop("hops")
    with cached(departures.sortWithinPartitions(*salting.on)) as departures:
        while not frontier.isEmpty():
            intervals = (
                frontier.groupBy(
                    "origin",
                    "node",
                    "hops",
                    time_bucket("ts", max_gap).alias("arrival_slot"),
                )
                .agg(
                    F.min(F.unix_micros("ts")).alias("since"),
                    F.max(F.unix_micros("ts") + to_micros(max_gap)).alias("until"),
                )
                .withColumn(
                    "slot",
                    F.explode(F.array("arrival_slot", F.col("arrival_slot") + 1)),
                )
            )
            next_edges = departures.join(
                salting.replicate(intervals), salting.on
            ).filter(F.unix_micros("ts").between(F.col("since") + 1, F.col("until")))
            arrivals = next_edges.select(
                "origin",
                F.col("dst").alias("node"),
                "ts",
                (F.col("hops") + 1).alias("hops"),
            )
            frontier = materialize(
                arrivals.distinct().join(visited, ["origin", "node", "ts"], "left_anti")
            )
            visited = _materialize_and_release(
                _filter_reachable_arrivals(
                    visited.unionByName(frontier.drop("hops")), frontier
                ),
                visited,
            )
            levels = _append_level(levels, frontier)
    delete_materialized(visited)
    return union_all(levels)


def _filter_reachable_arrivals(arrivals: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep arrivals that are later than the earliest frontier timestamp for their origin."""
    earliest_by_origin = frontier.groupBy("origin").agg(F.min("ts").alias("earliest"))
    return (
        join_dimension(arrivals, earliest_by_origin, "origin", "inner")
        .filter(F.col("ts") > F.col("earliest"))
        .drop("earliest")
    )


def pagerank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its ``in_degree`` and PageRank ``score``, weighting edges by a positive ``weight``.

    Dangling nodes distribute their score uniformly. Scores always sum to 1, so the base score shared by all nodes
    follows from the mass that did not flow along edges, and only the inflows need to be stored. The edges are salted,
    partitioned and sorted once; each iteration then shuffles only one value per node.
    """
    endpoints = links.select(
        F.posexplode(F.array("src", "dst")).alias("is_dst", "node")
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("is_dst").alias("in_degree"))
    )
    node_count = max(nodes.count(), 1)

    salting = Salting.for_rows(links, "src")
    out_weights = links.groupBy("src").agg(F.sum("weight").alias("sent"))
    transitions = (
        salting.scatter(links)
        .join(salting.replicate(out_weights), salting.on)
        .select(*salting.on, "dst", (damping * ratio("weight", "sent")).alias("share"))
        .repartition(get_shuffle_partitions(links.sparkSession), *salting.on)
        .sortWithinPartitions(*salting.on)
    )
    inflows = nodes.select("node", F.lit(0.0).alias("inflow"))
    base_score = 1 / node_count
    with cached(transitions):
        for _ in range(iterations):
            scored_edges = transitions.join(
                salting.replicate(inflows.withColumnRenamed("node", "src")),
                salting.on,
                "left",
            )
            contribution = (F.zeroifnull("inflow") + base_score) * F.col("share")
            next_inflows = scored_edges.groupBy(F.col("dst").alias("node")).agg(
                F.sum(contribution).alias("inflow")
            )
            inflows = _materialize_and_release(next_inflows, inflows)
            base_score = (
                1 - compute_scalar(inflows, F.zeroifnull(F.sum("inflow")))
            ) / node_count
    score = F.zeroifnull("inflow") + base_score
    return nodes.join(inflows, "node", "left").select(
        "node", "in_degree", score.alias("score")
    )


def find_directed_triangles(links: DataFrame) -> DataFrame:
    """Return each cycle ``a -> b -> c -> a`` once, with its smallest node as ``a`` and its minimum edge ``weight``.

    Each triangle is enumerated only from its lowest-degree node (Suri and Vassilvitskii, 2011). With m edges, a node
    has at most sqrt(2m) higher-degree neighbours, so triangles through hubs are found without generating all pairs
    of a hub's neighbours.
    """
    links = links.filter(F.col("src") != F.col("dst"))
    degrees = materialize(
        links.select(F.explode(F.array("src", "dst")).alias("node"))
        .groupBy("node")
        .count()
    )
    src_ranks_lower = F.struct(
        F.col("src_value").alias("degree"), F.col("src").alias("node")
    ) < F.struct(F.col("dst_value").alias("degree"), F.col("dst").alias("node"))
    oriented_edges = materialize(
        _with_endpoint_values(links, degrees).select(
            "src", "dst", "weight", src_ranks_lower.alias("uphill")
        )
    )

    out_edges = (
        oriented_edges.filter("uphill").drop("uphill").toDF("low", "next", "out_weight")
    )
    in_edges = (
        oriented_edges.filter("NOT uphill")
        .drop("uphill")
        .toDF("last", "low", "in_weight")
    )
    closing_edges = oriented_edges.drop("uphill").toDF("next", "last", "closing_weight")
    cycles = out_edges.join(in_edges, "low").join(closing_edges, ["next", "last"])

    node_cols = ["low", "next", "last"]
    rotations = [
        F.struct(
            *[
                F.col(node_col).alias(name)
                for node_col, name in zip(
                    node_cols[offset:] + node_cols[:offset], "abc"
                )
            ]
        )
        for offset in range(3)
    ]
    min_weight = F.least("out_weight", "in_weight", "closing_weight")
    return cycles.select(
        F.least(*rotations).alias("cycle"), min_weight.alias("weight")
    ).select("cycle.*", "weight")
