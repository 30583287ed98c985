"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard (Malkov and Yashunin, 2018).

Searches and insertions are batched and vectorised with NumPy. Nodes must be in random order, as each layer holds the
first sixteenth of the layer below. A link of -1 marks an unused slot.
"""

from collections.abc import Iterator

import numpy as np

MAX_NEIGHBORS = 16
_EF_CONSTRUCTION = 40
_EXPANSION_BATCH_SIZE = 4
_BATCH_SIZE = 256
_FLOOD_FILL_BATCH_SIZE = 1024
# Flood fill also traverses nodes that miss the threshold by up to this fraction of (1 - threshold).
_FLOOD_FILL_MARGIN = 0.5
_AUDIT_SAMPLE_SIZE = 256

Pairs = tuple[np.ndarray, np.ndarray]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, in no particular order."""
    return np.argpartition(scores, -k, axis=1)[:, -k:]


def _take_per_row(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return values.take(columns + np.arange(len(values))[:, None] * values.shape[1])


class Graph:
    """An HNSW index holding float32 ``vectors`` and the adjacency lists of each layer, bottom layer first."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build the graph by inserting vectors in batches no larger than its current size."""
        layers = [np.full((len(vectors), 2 * MAX_NEIGHBORS), -1, np.int32)]
        while len(layers[-1]) > MAX_NEIGHBORS:
            layers.append(
                np.full((len(layers[-1]) // MAX_NEIGHBORS, MAX_NEIGHBORS), -1, np.int32)
            )
        graph, inserted = cls(vectors, layers), 1
        while inserted < len(vectors):
            nodes = np.arange(
                inserted,
                min(2 * inserted, inserted + _BATCH_SIZE, len(vectors)),
                dtype=np.int32,
            )
            graph._insert(nodes)
            inserted += len(nodes)
        return graph

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        return np.where(nodes >= 0, scores, -np.inf)

    def _search_layer(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run a best-first search on one layer and return the ``beam`` nearest nodes found for each query."""
        stride = len(links) + 1
        visited = np.zeros(len(queries) * stride, bool)
        results = np.full((len(queries), beam), -1, np.int32)
        active_ids, nodes, candidates = np.arange(len(queries)), results, entry_points
        scores = unexpanded = np.full(results.shape, -np.inf, np.float32)
        while len(active_ids):
            candidates = np.sort(candidates, axis=1)
            flat_idx = candidates + (active_ids * stride + 1)[:, None]
            is_visited = visited.take(flat_idx)
            is_visited[:, 1:] |= candidates[:, 1:] == candidates[:, :-1]
            visited[flat_idx] = True
            candidates = np.where(is_visited, -1, candidates)
            new_scores = self._similarities(queries[active_ids], candidates)

            merged = [
                *map(
                    np.hstack,
                    [
                        (nodes, candidates),
                        (scores, new_scores),
                        (unexpanded, new_scores),
                    ],
                )
            ]
            top_idx = _top_k_indices(merged[1], beam)
            nodes, scores, unexpanded = (
                _take_per_row(values, top_idx) for values in merged
            )
            results[active_ids] = nodes

            is_active = unexpanded.max(axis=1) > -np.inf
            active_ids, nodes, scores, unexpanded = (
                arr[is_active] for arr in (active_ids, nodes, scores, unexpanded)
            )
            expand_idx = _top_k_indices(unexpanded, min(_EXPANSION_BATCH_SIZE, beam))
            np.put_along_axis(unexpanded, expand_idx, -np.inf, axis=1)
            expanded = _take_per_row(nodes, expand_idx)
            neighbours = np.where(expanded[:, :, None] >= 0, links[expanded], -1)
            candidates = neighbours.reshape(-1, expand_idx.shape[1] * links.shape[1])
        return results

    def _diverse_neighbours(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select neighbours nearest first, preferring candidates closer to the node than to any already selected."""
        candidates = np.pad(
            candidates,
            [(0, 0), (0, max(max_degree - candidates.shape[1], 0))],
            constant_values=-1,
        )
        scores = self._similarities(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)[:, : max_degree + MAX_NEIGHBORS]
        candidates = _take_per_row(candidates, order)
        scores = _take_per_row(scores, order)
        candidate_vectors = self.vectors.take(candidates, axis=0)
        dominates = (
            np.matmul(candidate_vectors, candidate_vectors.transpose(0, 2, 1))
            > scores[:, None, :]
        )
        is_pruned = candidates < 0
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return _take_per_row(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :max_degree]
        )

    def _insert(self, nodes: np.ndarray) -> None:
        entry_points = np.zeros((len(nodes), 1), np.int32)
        for links in reversed(self.layers):
            layer_nodes = nodes[nodes < len(links)]
            entry_points = self._search_layer(
                links,
                self.vectors[nodes],
                entry_points,
                _EF_CONSTRUCTION if len(layer_nodes) else 1,
            )
            if len(layer_nodes):
                self._connect(links, layer_nodes, entry_points[: len(layer_nodes)])

    def _connect(
        self, links: np.ndarray, nodes: np.ndarray, search_results: np.ndarray
    ) -> None:
        """Link new nodes to their search results and to each other, then add backlinks, subject to pruning."""
        batch_scores = self.vectors[nodes] @ self.vectors[nodes].T
        batch_neighbours = nodes[
            _top_k_indices(batch_scores, min(MAX_NEIGHBORS, len(nodes)))
        ]
        candidates = np.hstack(
            [
                search_results,
                np.where(batch_neighbours == nodes[:, None], -1, batch_neighbours),
            ]
        )
        links[nodes] = self._diverse_neighbours(nodes, candidates, links.shape[1])

        neighbours = links[nodes, :MAX_NEIGHBORS].T
        order = np.argsort(neighbours, axis=None, kind="stable")[
            np.count_nonzero(neighbours < 0) :
        ]
        targets, first_idx, rows = np.unique(
            neighbours.take(order), return_index=True, return_inverse=True
        )
        columns = np.arange(len(order)) - first_idx[rows]
        backlinks = np.full((len(targets), columns.max() + 1), -1, np.int32)
        backlinks[rows, columns] = nodes[order % len(nodes)]
        for start in range(0, len(targets), _BATCH_SIZE):
            batch = targets[start : start + _BATCH_SIZE]
            candidates = np.hstack(
                [links[batch], backlinks[start : start + _BATCH_SIZE]]
            )
            links[batch] = self._diverse_neighbours(batch, candidates, links.shape[1])

    def nearest(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Find approximate nearest neighbours by greedy descent, followed by a beam search of the bottom layer.

        Return all nodes if ``beam`` is at least the size of the graph.
        """
        if beam >= len(self.vectors):
            return np.tile(
                np.arange(len(self.vectors), dtype=np.int32), (len(queries), 1)
            )
        entry_points = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:0:-1]:
            entry_points = self._search_layer(links, queries, entry_points, 1)
        return self._search_layer(self.layers[0], queries, entry_points, beam)

    def within(
        self, queries: np.ndarray, threshold: float, beam: int
    ) -> Iterator[Pairs]:
        """Yield the query and node indices of pairs whose similarity meets the threshold, without duplicates.

        The search flood-fills from the close matches in the beam, so it can find groups far larger than the beam width.
        """
        num_nodes = len(self.vectors)
        links = self.layers[0]
        min_score = threshold - _FLOOD_FILL_MARGIN * (1 - threshold)
        batch_size = min(
            max(2 * MAX_NEIGHBORS * _FLOOD_FILL_BATCH_SIZE // beam, 1), _BATCH_SIZE
        )
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            visited = np.zeros(len(batch) * num_nodes, bool)
            query_ids = np.arange(len(batch))
            candidates = self.nearest(batch, beam)
            queue = np.zeros(0, np.int64)
            while len(query_ids):
                flat_idx = (query_ids[:, None] * num_nodes + candidates)[
                    candidates >= 0
                ]
                flat_idx = np.unique(flat_idx[~visited.take(flat_idx)])
                visited[flat_idx] = True
                query_ids, nodes = np.divmod(flat_idx, num_nodes)
                scores = np.einsum("ij,ij->i", batch[query_ids], self.vectors[nodes])
                yield start + query_ids[scores >= threshold], nodes[scores >= threshold]
                frontier, queue = np.split(
                    np.concatenate([queue, flat_idx[scores >= min_score]]),
                    [_FLOOD_FILL_BATCH_SIZE],
                )
                query_ids = frontier // num_nodes
                candidates = links[frontier % num_nodes]

    def recall(self, queries: np.ndarray, threshold: float, beam: int) -> float:
        """Return the mean recall against a brute-force search, over queries with at least one true neighbour."""
        ground_truth = queries @ self.vectors.T >= threshold
        expected = np.count_nonzero(ground_truth, axis=1)
        found = np.zeros(len(queries))
        for query_ids, nodes in self.within(queries, threshold, beam):
            found += np.bincount(
                query_ids[ground_truth[query_ids, nodes]], minlength=len(queries)
            )
        return (
            float(np.mean(found[expected > 0] / expected[expected > 0]))
            if expected.any()
            else 1.0
        )

    def audited_beam(
        self, queries: np.ndarray, threshold: float, recall: float, beam: int
    ) -> int:
        """Double the beam width until it meets the target recall on both sampled queries and synthetic probes.

        The sample may contain no near duplicates. Probes are indexed vectors perturbed by almost the threshold angle,
        so each has a borderline neighbour, which is the hardest kind to find.
        """
        rng = np.random.default_rng(0)
        sample, anchors = (
            rng.permutation(vectors)[:_AUDIT_SAMPLE_SIZE]
            for vectors in (queries, self.vectors)
        )
        noise = rng.standard_normal(anchors.shape, np.float32)
        probes = anchors + noise * (
            0.99
            * (1 - threshold**2) ** 0.5
            / np.linalg.norm(noise, axis=1, keepdims=True)
        )
        probes /= np.linalg.norm(probes, axis=1, keepdims=True)
        while beam < len(self.vectors) and any(
            self.recall(q, threshold, beam) < recall for q in (probes, sample)
        ):
            beam *= 2
        return beam
