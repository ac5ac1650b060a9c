"""The in-memory part of a posting-list index: centroids and their nearest-neighbour graph.

All points are unit vectors.
"""

from typing import NamedTuple

import numpy as np

from spreadline.llm.vectors import normalize_rows

_SPLIT_ITERATIONS = 8
_NEIGHBOUR_EDGES = 16
_POINT_BATCH_SIZE = 256
# Keeps distance ratios finite when a point coincides with a centroid.
_MIN_DISTANCE = 1e-6


def fit_balanced_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit the centroids of `num_clusters` equal-sized clusters with balanced bisecting k-means."""
    if num_clusters == 1:
        return normalize_rows(points.mean(axis=0, keepdims=True))
    left_clusters = num_clusters // 2
    split = len(points) * left_clusters // num_clusters
    direction = points[-1] - points[0]
    for _ in range(_SPLIT_ITERATIONS):
        points = points[np.argsort(points @ direction, kind="stable")]
        direction = points[split:].mean(axis=0) - points[:split].mean(axis=0)
    halves = (
        (points[:split], left_clusters),
        (points[split:], num_clusters - left_clusters),
    )
    return np.concatenate([fit_balanced_centroids(*half) for half in halves])


class CentroidGraph(NamedTuple):
    """Centroids and their adjacency lists, for approximate nearest-neighbour search."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Link each centroid to its nearest neighbours and to those at index offsets 1, 4, 16, ...

        Centroids are ordered by the recursive splits, so these skip edges lead to increasingly
        distant clusters. They also make every centroid reachable.
        """
        num_centroids = len(centroids)
        strides = 4 ** np.arange((num_centroids.bit_length() + 1) // 2)
        degree = min(_NEIGHBOUR_EDGES + len(strides), num_centroids)
        edges = np.empty((num_centroids, degree), np.int64)
        for node, centroid in enumerate(centroids):
            scores = centroids @ centroid
            scores[(node + strides) % num_centroids] = np.inf
            scores[node] = -np.inf
            edges[node] = np.argpartition(-scores, degree - 1)[:degree]
        return cls(centroids, edges)

    def search(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's `width` approximate nearest centroids and distances, nearest first."""
        width = min(width, len(self.centroids))
        results = [
            self._beam_search(points[start : start + _POINT_BATCH_SIZE], width)
            for start in range(0, len(points), _POINT_BATCH_SIZE)
        ]
        nodes, cosines = map(np.concatenate, zip(*results))
        return nodes, cosine_to_distance(cosines)

    def _beam_search(
        self, points: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search from evenly spaced entry nodes, vectorized over all points."""
        entry_nodes = np.arange(width) * len(self.centroids) // width
        cosines = points @ self.centroids[entry_nodes].T
        beam = entry_nodes[np.argsort(-cosines, kind="stable")]
        cosines = -np.sort(-cosines)
        is_open = np.ones(beam.shape, bool)
        visited = np.zeros((len(points), len(self.centroids)), bool)
        visited[:, entry_nodes] = True
        while len(active := np.flatnonzero(is_open.any(axis=1))):
            best = is_open[active].argmax(axis=1)
            is_open[active, best] = False
            neighbours = self.edges[beam[active, best]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            new_cosines = np.full(neighbours.shape, -np.inf)
            queries = points[active[np.nonzero(is_new)[0]]]
            new_cosines[is_new] = np.einsum(
                "ij,ij->i", self.centroids[neighbours[is_new]], queries
            )

            order = np.argsort(
                -np.hstack([cosines[active], new_cosines]), kind="stable"
            )[:, :width]
            for current, new in (
                (beam, neighbours),
                (cosines, new_cosines),
                (is_open, is_new),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), order, axis=1
                )
        return beam, cosines

    def assign(
        self, points: np.ndarray, max_replicas: int, max_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign points to posting lists. Return (point, list) index arrays, nearest list first.

        A boundary point is replicated to lists within `max_ratio` times its nearest distance. A
        list is pruned if it is closer to an already selected list than to the point, because a
        query that probes one will usually probe the other too.
        """
        nodes, distances = self.search(points, 3 * max_replicas)
        is_selected = distances <= max_ratio * distances[:, :1]
        for rank in range(nodes.shape[1] - 1):
            rows, later_ranks = np.nonzero(
                is_selected[:, rank, None] & is_selected[:, rank + 1 :]
            )
            later_ranks += rank + 1
            pairs = (
                self.centroids[nodes[rows, rank]],
                self.centroids[nodes[rows, later_ranks]],
            )
            centroid_distances = cosine_to_distance(np.einsum("ij,ij->i", *pairs))
            is_selected[rows, later_ranks] = (
                centroid_distances >= distances[rows, later_ranks]
            )
        is_selected &= is_selected.cumsum(axis=1) <= max_replicas
        return np.nonzero(is_selected)[0], nodes[is_selected]


def cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities between unit vectors to Euclidean distances."""
    return np.sqrt(np.maximum(2 - 2 * cosines, _MIN_DISTANCE**2))
