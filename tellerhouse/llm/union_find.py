"""Find connected components with union-find, within a task and across a cluster."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerhouse.llm.runtime import ship_library, store
from tellerhouse.operators.graph import connected_components
from tellerhouse.operators.joins import join_dimension
from tellerhouse.sources.scratch import delete_materialized

EDGES_PER_TASK = 1_000_000


class DisjointSets:
    """Union-find over ``range(size)``. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of each pair by attaching the larger root to the smaller one, with full path compression."""
        while len(left):
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            left, right = (
                np.maximum(left, right)[roots_differ],
                np.minimum(left, right)[roots_differ],
            )
            np.minimum.at(self.roots, left, right)
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def _build_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node it is connected to within these batches."""
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns]
    )
    ids, endpoint_indices = np.unique(endpoints, return_inverse=True)
    sets = DisjointSets(len(ids))
    sets.union(*np.split(endpoint_indices, 2))
    is_non_root = sets.roots != np.arange(len(ids))
    return pa.record_batch(
        {"node": ids[is_non_root], "component_id": ids[sets.roots[is_non_root]]}
    )


def _reduce_edges(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            if buffer and sum(map(len, buffer)) + len(batch) > edges_per_task:
                yield _build_star_edges(buffer)
                buffer = []
            buffer.append(batch)
        if buffer:
            yield _build_star_edges(buffer)

    return store(edges.mapInArrow(union_find, "node long, component_id long"))


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` to its component's smallest id as ``component_id``, omitting that smallest node itself.

    Edges must be pairs of non-null ids. Each task first reduces its edges to a forest. If the forests have at most
    ``edges_per_task`` edges in total, a final union-find merges them. Otherwise they are merged by distributed graph
    contraction, with the same result.

    Materialize edges produced by a Python UDF first. Otherwise every task needs two Python workers, and Spark keeps
    them all for later jobs, each with its own copy of whatever those jobs load.
    """
    ship_library(edges.sparkSession)
    forests = _reduce_edges(edges, edges_per_task)
    if forests.count() <= edges_per_task:
        merged = _reduce_edges(forests.coalesce(1), edges_per_task)
    else:
        labels = store(connected_components(forests.toDF("src", "dst")))
        relabeled = join_dimension(
            labels,
            labels.groupBy("component").agg(F.min("node").alias("component_id")),
            "component",
        )
        merged = store(
            relabeled.filter("node != component_id").select("node", "component_id")
        )
        delete_materialized(labels)
    delete_materialized(forests)
    return merged


def with_component_id(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each id in ``node_col``, defaulting to the id itself if absent from ``components``."""
    labeled = join_dimension(
        df, components.withColumnRenamed("node", node_col), node_col
    )
    return labeled.withColumn("component_id", F.coalesce("component_id", node_col))
