"""Hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009) for maximum inner product search."""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LLOYD_ITERATIONS = 12
# A branch is prioritised as if its best leaf scored this many standard deviations above its mean.
OPTIMISM = 2.5


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree in level order from node 0. ``slack`` estimates how far a best leaf may outscore its node."""

    centres: np.ndarray
    children: list[range]
    slack: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_rows: int, seed: int
    ) -> "KMeansTree":
        """Recursively cluster the distinct vectors of ``sample`` until no leaf has more than ``leaf_rows``."""
        rng = np.random.default_rng(seed)
        points = (
            np.unique(sample, axis=0) if len(sample) else np.zeros((1, sample.shape[1]))
        )
        node_rows, children = [np.arange(len(points))], []
        while len(children) < len(node_rows):
            rows = node_rows[len(children)]
            clusters = _run_kmeans(
                points[rows], min(branching, math.ceil(len(rows) / leaf_rows)), rng
            )
            children.append(range(len(node_rows), len(node_rows) + len(clusters)))
            node_rows.extend(rows[cluster] for cluster in clusters)
        centroids = np.stack([points[rows].mean(axis=0) for rows in node_rows])
        leaf_centroids = np.empty_like(points)
        for centroid, rows in zip(centroids, node_rows):
            leaf_centroids[rows] = centroid
        variances = np.array(
            [leaf_centroids[rows].var(axis=0).mean() for rows in node_rows]
        )
        return cls(centroids, children, OPTIMISM * np.sqrt(variances))

    def leaves(self, node: int = 0) -> list[int]:
        """Return the leaves under a node in depth-first order, so the leaves of each branch are contiguous."""
        return [
            leaf for child in self.children[node] for leaf in self.leaves(child)
        ] or [node]

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at every level."""
        assignments = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if (child_ids := self.children[node]) and len(rows):
                assignments[rows] = child_ids.start + _find_nearest_centroids(
                    vectors[rows], self.centres[child_ids.start : child_ids.stop]
                )
                stack.extend(
                    (child, rows[assignments[rows] == child]) for child in child_ids
                )
        return assignments

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, expanding branches lazily from a priority queue."""
        direction = query / np.linalg.norm(query)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not (child_ids := self.children[node]):
                yield node
                continue
            scores = (
                self.centres[child_ids.start : child_ids.stop] @ direction
                + self.slack[child_ids.start : child_ids.stop]
            )
            for entry in zip((-scores).tolist(), child_ids):
                heapq.heappush(queue, entry)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)


def _run_kmeans(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm and return the row indices of up to ``k`` clusters, or ``[]`` if there is only one."""
    centroids = points[rng.choice(len(points), k, replace=False)]
    clusters = []
    for _ in range(LLOYD_ITERATIONS if k > 1 else 0):
        labels = _find_nearest_centroids(points, centroids)
        clusters = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        centroids = np.stack([points[cluster].mean(axis=0) for cluster in clusters])
    return clusters if len(clusters) > 1 else []
