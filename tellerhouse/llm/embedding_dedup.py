"""Group near-duplicate embeddings using one HNSW graph per shard.

Identical vectors are deduplicated first. The rest are hash-partitioned into shards of bounded size, and each shard's
graph is built once and materialized. For each pair of shards, one task queries each graph with the other's vectors,
verifies the candidates in double precision, and emits only a link count and a union-find root per vector. The pairs
themselves are never shuffled.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tellerhouse.llm.arrays import as_matrix
from tellerhouse.llm.hnsw import Graph
from tellerhouse.llm.runtime import ship_library, store
from tellerhouse.llm.union_find import (
    DisjointSets,
    find_connected_components,
    with_component_id,
)
from tellerhouse.llm.vectors import deduplicate_embeddings
from tellerhouse.operators.joins import join_dimension
from tellerhouse.operators.skew import MAX_PARTS
from tellerhouse.sources.scratch import delete_materialized

_FLOAT32_TOLERANCE = 1e-4
_VERIFY_BATCH_SIZE = 64
_PARTITIONS_PER_GROUP = 4
_GRAPH_NODE_SCHEMA = (
    "vec_id long, copies long, vector array<double>, dimensions int, shards long, shard long, "
    "position long, links array<array<int>>"
)
_PARTIAL_LINKS_SCHEMA = "vec_id long, root long, n_links long"


@dataclass(frozen=True)
class SearchSettings:
    """Cosine similarity threshold, target recall per graph, initial beam width and shard sizing.

    Every vector is queried against every shard, so make shards as large as task memory allows. A task holds two shards
    plus one bit per pair of their vectors. ``min_shards`` lets a small table use several cores.
    """

    threshold: float = 0.95
    recall: float = 0.98
    first_beam: int = 32
    shard_vectors: int = 20_000
    min_shards: int = 4


def _scale_vectors(nodes: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the scaled vectors, their norms and unit vectors. Power-of-two scaling prevents overflow when squaring."""
    vectors = as_matrix(nodes["vector"], nodes["dimensions"][0].as_py())
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.linalg.norm(vectors, axis=1)
    return vectors, norms, (vectors / norms[:, None]).astype(np.float32)


def _build_graph(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("vec_id").take(
        np.random.default_rng(0).permutation(len(nodes))
    )
    layers = Graph.build(_scale_vectors(nodes)[2]).layers
    links = [
        [layer[position] for layer in layers if position < len(layer)]
        for position in range(len(nodes))
    ]
    indexed_nodes = nodes.append_column("position", pa.array(np.arange(len(nodes))))
    return indexed_nodes.append_column(
        "links", pa.array(links, pa.list_(pa.list_(pa.int32())))
    )


class _Shard:
    """The vectors and HNSW graph of one shard, loaded from its materialized rows."""

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("position")
        self.ids = nodes["vec_id"].to_numpy()
        self.copies = nodes["copies"].to_numpy()
        self.vectors, self.norms, unit_vectors = _scale_vectors(nodes)
        links = nodes["links"].combine_chunks()
        layers = [
            pc.list_slice(links, level, level + 1).flatten()
            for level in range(len(links[0]))
        ]
        self.graph = Graph(
            unit_vectors, [as_matrix(layer, len(layer[0])) for layer in layers]
        )


def _build_candidate_bitmap(
    left: _Shard, right: _Shard, settings: SearchSettings
) -> np.ndarray:
    """Build a ``left`` by ``right`` bitmap of the candidate pairs found by searching in either direction."""
    bitmap = np.zeros((len(left.ids), math.ceil(len(right.ids) / 8)), np.uint8)
    threshold = settings.threshold - _FLOAT32_TOLERANCE

    def set_bits(rows: np.ndarray, columns: np.ndarray) -> None:
        np.bitwise_or.at(
            bitmap, (rows, columns // 8), (0x80 >> columns % 8).astype(np.uint8)
        )

    for source, target in dict.fromkeys([(left, right), (right, left)]):
        beam = target.graph.audited_beam(
            source.graph.vectors, threshold, settings.recall, settings.first_beam
        )
        for query_ids, nodes in target.graph.within(
            source.graph.vectors, threshold, beam
        ):
            if source is left:
                set_bits(query_ids, nodes)
            if source is right:
                set_bits(nodes, query_ids)
    return bitmap


def _link_shards(left: _Shard, right: _Shard, settings: SearchSettings) -> pa.Table:
    """Return the link count and union-find root of each vector with verified links between the two shards."""
    bitmap = _build_candidate_bitmap(left, right, settings)
    ids = np.concatenate([left.ids, right.ids])
    right_offset = 0 if left is right else len(left.ids)
    union_find = DisjointSets(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    candidate_rows = np.flatnonzero(bitmap.any(axis=1))
    for start in range(0, len(candidate_rows), _VERIFY_BATCH_SIZE):
        rows = candidate_rows[start : start + _VERIFY_BATCH_SIZE]
        columns = np.flatnonzero(np.unpackbits(np.bitwise_or.reduce(bitmap[rows])))
        is_candidate = np.unpackbits(bitmap[rows], axis=1)[:, columns] > 0
        cosines = (
            left.vectors[rows]
            @ right.vectors[columns].T
            / np.outer(left.norms[rows], right.norms[columns])
        )
        is_linked = (
            is_candidate
            & (cosines >= settings.threshold)
            & (rows[:, None] < right_offset + columns)
        )
        n_links[rows] += is_linked @ right.copies[columns]
        n_links[right_offset + columns] += left.copies[rows] @ is_linked
        row_idx, column_idx = np.nonzero(is_linked)
        union_find.union(rows[row_idx], right_offset + columns[column_idx])
    return pa.table(
        {"vec_id": ids, "root": ids[union_find.roots], "n_links": n_links}
    ).filter(n_links > 0)


def _compute_partial_links(
    distinct_vectors: DataFrame, settings: SearchSettings
) -> DataFrame:
    """Run :func:`_link_shards` on every pair of shards with the same dimensionality and materialize the results."""
    num_shards = F.greatest(
        F.ceil(F.count("*") / settings.shard_vectors), F.lit(settings.min_shards)
    )
    nodes = distinct_vectors.select(
        "vec_id", "copies", "vector", F.size("vector").alias("dimensions")
    )
    shard_counts = store(nodes.groupBy("dimensions").agg(num_shards.alias("shards")))
    num_graphs, num_pairs = shard_counts.agg(
        F.sum("shards"), F.sum(F.col("shards") * F.col("shards"))
    ).first()

    def group_by_keys(df: DataFrame, num_groups: int | None, *keys: str) -> GroupedData:
        # These partitions are small but CPU-heavy, so fix their count to stop AQE from coalescing them.
        return df.repartition(
            min(_PARTITIONS_PER_GROUP * (num_groups or 1), MAX_PARTS), *keys
        ).groupBy(*keys)

    def link_pair(key: tuple, rows: pa.Table) -> pa.Table:
        shard_tables = [
            rows.filter(pc.field("shard") == shard_id)
            for shard_id in dict.fromkeys(key[1:])
        ]
        if not all(map(len, shard_tables)):
            return pa.table(
                dict.fromkeys(["vec_id", "root", "n_links"], pa.array([], pa.int64()))
            )
        shards = [_Shard(table) for table in shard_tables]
        return _link_shards(shards[0], shards[-1], settings)

    shard = F.pmod(F.xxhash64("vec_id"), "shards").alias("shard")
    sharded = join_dimension(nodes, shard_counts, "dimensions").select(
        *nodes.columns, "shards", shard
    )
    graphs = store(
        group_by_keys(sharded, num_graphs, "dimensions", "shard").applyInArrow(
            _build_graph, _GRAPH_NODE_SCHEMA
        )
    )
    paired = graphs.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    paired = paired.withColumns(
        {"low": F.least("shard", "partner"), "high": F.greatest("shard", "partner")}
    )
    links = store(
        group_by_keys(paired, num_pairs, "dimensions", "low", "high").applyInArrow(
            link_pair, _PARTIAL_LINKS_SCHEMA
        )
    )
    delete_materialized(shard_counts, graphs)
    return links


def find_embedding_groups(
    embeddings: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Return one row per ``vec_id`` with ``n_links``, ``component_id`` (the component's smallest id) and a ``kept`` flag.

    Pairs below the threshold are never linked. Null, empty and zero vectors, and those with a null or non-finite
    element, have no links. Vectors of different lengths are not linked, and identical valid vectors always are.
    Rows are deduplicated by id; rows with a null id and other columns are ignored.
    """
    ship_library(embeddings.sparkSession)
    digest = F.when(
        F.exists("vector", lambda x: x != 0),
        F.sha2(F.col("vector").cast("string"), 256),
    )
    vectors = store(deduplicate_embeddings(embeddings).withColumn("digest", digest))
    distinct_vectors = store(
        vectors.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    links = _compute_partial_links(distinct_vectors, settings)
    components = find_connected_components(links.select("vec_id", "root"))
    groups_by_digest = store(
        with_component_id(distinct_vectors.drop("vector"), "vec_id", components)
        .join(
            links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links")),
            "vec_id",
            "left",
        )
        .select(
            "digest",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
            "component_id",
        )
    )
    delete_materialized(distinct_vectors, links, components)
    component_id = F.coalesce("component_id", "vec_id")
    return join_dimension(vectors.drop("vector"), groups_by_digest, "digest").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
