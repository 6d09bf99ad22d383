"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Nodes are unit vectors in random order, so each layer can simply hold the first 1/``links`` of the
layer below. Each layer stores one adjacency list per node, padded with -1, and all layers are
concatenated into one flat array. Searches and inserts are vectorized over batches of nodes.
"""

import numpy as np

from reelmill.llm.tasks import lengths_to_offsets

_NO_NODE = -1
_BATCH_SIZE = 256
_UPPER_LAYER_BEAM_WIDTH = 4


def _layer_shapes(num_nodes: int, links: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * links)]
    while shapes[-1][0] > links:
        shapes.append((shapes[-1][0] // links, links))
    return shapes


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(scores, order, 1)


class Graph:
    """An HNSW graph over unit ``vectors``, with adjacency lists in the flat ``neighbours`` array."""

    def __init__(
        self, vectors: np.ndarray, links: int, neighbours: np.ndarray | None = None
    ):
        shapes = _layer_shapes(len(vectors), links)
        offsets = lengths_to_offsets(
            [num_nodes * max_degree for num_nodes, max_degree in shapes]
        )
        self.vectors, self.links = vectors, links
        self.neighbours = (
            np.full(offsets[-1], _NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )
        parts = np.split(self.neighbours, offsets[1:-1])
        self.layers = [part.reshape(shape) for part, shape in zip(parts, shapes)]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> "Graph":
        """Build the graph by inserting nodes in order, in batches no larger than the current graph."""
        graph, start = cls(vectors, links), 1
        for layer in reversed(graph.layers):
            while start < len(layer):
                stop = min(start + min(start, _BATCH_SIZE), len(layer))
                graph._insert(np.arange(start, stop, dtype=np.int32), beam)
                start = stop
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per query, nearest first, padded with -1."""
        results = []
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int32)
            for layer in self.layers[:0:-1]:
                nodes, _ = self._search_layer(
                    layer, batch, nodes, _UPPER_LAYER_BEAM_WIDTH
                )
            results.append(self._search_layer(self.layers[0], batch, nodes, beam)[0])
        return np.concatenate(results)

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, similarities)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search: expand each query's nearest open node until its top ``beam`` are all expanded."""
        entry_points = np.pad(
            entry_points, ((0, 0), (0, beam)), constant_values=_NO_NODE
        )[:, :beam]
        nodes, scores = _select_top_k(
            entry_points, self._nearness(queries, entry_points), beam
        )
        is_open = nodes != _NO_NODE
        # The extra last column is the slot indexed by the -1 padding value.
        is_visited = np.zeros((len(queries), len(layer) + 1), bool)
        is_visited[:, _NO_NODE] = True
        np.put_along_axis(is_visited, nodes, True, 1)
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best_idx = is_open[active].argmax(axis=1)
            is_open[active, best_idx] = False
            neighbours = layer[nodes[active, best_idx]]
            neighbours[is_visited[active[:, None], neighbours]] = _NO_NODE
            is_visited[active[:, None], neighbours] = True

            new_scores = self._nearness(queries[active], neighbours)
            improves = new_scores.max(axis=1) > scores[active, -1]
            active = active[improves]
            neighbours = neighbours[improves]
            new_scores = new_scores[improves]
            merged_scores = np.hstack([scores[active], new_scores])
            top_idx = np.argsort(-merged_scores, axis=1, kind="stable")[:, :beam]
            top_idx += merged_scores.shape[1] * np.arange(len(active))[:, None]
            scores[active] = merged_scores.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_idx)
            is_open[active] = np.hstack([is_open[active], neighbours != _NO_NODE]).take(
                top_idx
            )
        return nodes, scores

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours from each row's sorted candidates using the HNSW heuristic.

        A candidate that is closer to an already selected neighbour than to the node itself is
        ranked last, which preserves links between clusters.
        """
        vectors = self.vectors.take(nodes, axis=0)
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_selected = nodes != _NO_NODE
        for i in range(nodes.shape[1] - 1):
            is_selected[:, i + 1 :] &= ~(is_selected[:, [i]] & occludes[:, i, i + 1 :])
        order = np.argsort(~is_selected, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(nodes, order, 1)

    def _insert(self, batch: np.ndarray, beam: int) -> None:
        queries = self.vectors[batch]
        entry_points = np.zeros((len(batch), 1), np.int32)
        # Earlier nodes in the batch are not linked yet, so add them as candidates explicitly.
        is_earlier = batch < batch[:, None]
        peers = np.where(is_earlier, batch, _NO_NODE)
        peer_scores = np.where(is_earlier, queries @ queries.T, -np.inf)
        for layer in reversed(self.layers):
            in_layer = batch[0] < len(layer)
            beam_width = beam if in_layer else _UPPER_LAYER_BEAM_WIDTH
            entry_points, scores = self._search_layer(
                layer, queries, entry_points, beam_width
            )
            if in_layer:
                candidates = np.hstack([entry_points, peers]), np.hstack(
                    [scores, peer_scores]
                )
                selected = self._diverse(*_select_top_k(*candidates, beam), self.links)
                layer[batch, : selected.shape[1]] = selected
                self._link_back(
                    layer, batch.repeat(selected.shape[1]), selected.ravel()
                )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        """Add reverse edges for new links, then prune adjacency lists that exceed the maximum degree."""
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == _NO_NODE) :
        ]
        nodes, starts, counts = np.unique(
            targets[order], return_index=True, return_counts=True
        )
        max_degree = layer.shape[1]
        row = np.arange(len(nodes)).repeat(counts)
        degrees = np.count_nonzero(layer[nodes] != _NO_NODE, axis=1)
        adjacency = np.pad(
            layer[nodes], ((0, 0), (0, counts.max())), constant_values=_NO_NODE
        )
        adjacency[row, degrees[row] + np.arange(len(row)) - starts[row]] = sources[
            order
        ]
        layer[nodes] = adjacency[:, :max_degree]

        rows_to_prune = np.flatnonzero(degrees + counts > max_degree)
        for start in range(0, len(rows_to_prune), _BATCH_SIZE):
            batch = rows_to_prune[start : start + _BATCH_SIZE]
            candidates = adjacency[batch, : (degrees + counts)[batch].max()]
            scores = self._nearness(self.vectors[nodes[batch]], candidates)
            layer[nodes[batch]] = self._diverse(
                *_select_top_k(candidates, scores, 2 * max_degree), max_degree
            )
