"""A hierarchical navigable small-world (HNSW) graph over one shard's vectors, in flat arrays.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs", 2018. Nodes are numbered in random order, so each layer
is simply a prefix of the node list. Searches run in batches so that NumPy can vectorize them.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from claimtide.llm.batches import concat_ranges

NO_NODE = -1
# Searches per batch. Each search needs one visited flag per graph node.
_INSERT_BATCH_SIZE = 256


@dataclass(frozen=True)
class Graph:
    """An HNSW index.

    `neighbours` concatenates the layers: `degree` slots per node, twice that in the bottom layer.
    """

    vectors: np.ndarray
    neighbours: np.ndarray
    degree: int

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Build the graph in batches of increasing size. Vectors must be distinct and shuffled."""
        n_slots = sum(
            n_nodes * width
            for n_nodes, width in _get_layer_shapes(len(vectors), degree)
        )
        graph = cls(vectors, np.full(n_slots, NO_NODE, np.int32), degree)
        size = 1
        while size < len(vectors):
            end = min(len(vectors), size + min(_INSERT_BATCH_SIZE, size // 8 + 1))
            graph._insert(np.arange(size, end), beam)
            size = end
        return graph

    @property
    def layers(self) -> list[np.ndarray]:
        """Views of `neighbours` with one row per node, from the bottom layer up."""
        shapes = _get_layer_shapes(len(self.vectors), self.degree)
        ends = np.cumsum([n_nodes * width for n_nodes, width in shapes])
        return [
            flat.reshape(shape)
            for flat, shape in zip(np.split(self.neighbours, ends), shapes)
        ]

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the `beam` nearest nodes found per query, nearest first, padded with `NO_NODE`."""
        results = []
        for start in range(0, len(queries), _INSERT_BATCH_SIZE):
            batch = queries[start : start + _INSERT_BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int32)
            for level, layer in reversed(list(enumerate(self.layers))):
                nodes, _ = self._explore(
                    layer, batch, nodes, self.degree if level else beam
                )
            results.append(nodes)
        return np.concatenate(results)

    def _insert(self, new_nodes: np.ndarray, beam: int) -> None:
        nodes = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = new_nodes < len(layer)
            width = beam if in_layer[0] else 1
            nodes, distances = self._explore(
                layer, self.vectors[new_nodes], nodes, width
            )
            if in_layer[0]:
                layer[new_nodes[in_layer]] = self._diverse(
                    nodes[in_layer], distances[in_layer], layer.shape[1]
                )
                self._link_back(layer, new_nodes[in_layer])

    def _explore(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam-search one layer, expanding the nearest pending node until the beam has none left."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        distances = np.full(nodes.shape, np.inf)
        pending = np.zeros(nodes.shape, bool)
        # The extra last column is the sentinel that `NO_NODE` indexes.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            unvisited = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            merged = np.hstack(
                (
                    distances[active],
                    self._distances(queries[active], candidates, unvisited),
                )
            )
            top_k = np.argsort(merged, axis=1, kind="stable")[:, :beam]
            top_k += np.arange(0, merged.size, merged.shape[1])[:, None]
            distances[active] = merged.take(top_k)
            nodes[active] = np.hstack(
                (nodes[active], np.where(unvisited, candidates, NO_NODE))
            ).take(top_k)
            pending[active] = np.hstack((pending[active], unvisited)).take(top_k)

            active = active[pending[active].any(axis=1)]
            nearest = pending[active].argmax(axis=1)
            pending[active, nearest] = False
            candidates = layer[nodes[active, nearest]]
        return nodes, distances

    def _distances(
        self, points: np.ndarray, nodes: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Return squared distances from each point to its row's nodes; inf where `mask` is false."""
        differences = self.vectors.take(nodes[mask], axis=0)
        differences -= np.repeat(points, mask.sum(axis=1), axis=0)
        distances = np.full(nodes.shape, np.inf)
        distances[mask] = np.einsum("ij,ij->i", differences, differences)
        return distances

    def _diverse(
        self, nodes: np.ndarray, distances: np.ndarray, width: int
    ) -> np.ndarray:
        """Select up to `width` neighbours from each row of candidates sorted by distance.

        A candidate is pruned if it is closer to an already selected neighbour than to the base
        node. This diversifies link directions and keeps tight clusters connected to the graph.
        """
        points = self.vectors[nodes] - self.vectors[nodes[:, :1]]
        gram = points @ points.transpose(0, 2, 1)
        sq_norms = np.einsum("ijj->ij", gram)
        selected = nodes != NO_NODE
        for i in range(nodes.shape[1] - 1):
            pair_distances = (
                sq_norms[:, i, None] + sq_norms[:, i + 1 :] - 2 * gram[:, i, i + 1 :]
            )
            selected[:, i + 1 :] &= ~(
                selected[:, i, None] & (pair_distances < distances[:, i + 1 :])
            )
        slots = np.cumsum(selected, axis=1) - 1
        rows, columns = np.nonzero(selected & (slots < width))
        links = np.full((len(nodes), width), NO_NODE, np.int32)
        links[rows, slots[rows, columns]] = nodes[rows, columns]
        return links

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse links to the new nodes and prune adjacency lists that overflow."""
        width = layer.shape[1]
        rows, columns = np.nonzero(layer[new_nodes, : self.degree] != NO_NODE)
        link_targets = layer[new_nodes[rows], columns]
        targets, counts = np.unique(link_targets, return_counts=True)
        degrees = (layer[targets] != NO_NODE).sum(axis=1)
        adjacency = np.full((len(targets), width + counts.max()), NO_NODE, np.int32)
        adjacency[:, :width] = layer[targets]
        sources = new_nodes[rows[np.argsort(link_targets, kind="stable")]]
        adjacency[
            np.repeat(np.arange(len(targets)), counts), concat_ranges(degrees, counts)
        ] = sources
        layer[targets] = adjacency[:, :width]

        for length in np.unique((degrees + counts)[degrees + counts > width]):
            to_prune = degrees + counts == length
            nodes = adjacency[to_prune, :length]
            distances = self._distances(
                self.vectors[targets[to_prune]], nodes, nodes != NO_NODE
            )
            order = np.argsort(distances, axis=1, kind="stable")
            nodes, distances = (
                np.take_along_axis(x, order, 1) for x in (nodes, distances)
            )
            layer[targets[to_prune]] = self._diverse(nodes, distances, width)


def _get_layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(n_nodes, 2 * degree)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.append((n_nodes, degree))
    return shapes
