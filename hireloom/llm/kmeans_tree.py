"""A hierarchical k-means tree over unit vectors, with best-bin-first traversal (Muja and Lowe, VISAPP 2009)."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ROUNDS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. ``inner`` maps each internal node to (first child id, child centroids)."""

    inner: dict[int, tuple[int, np.ndarray]]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> "KMeansTree":
        """Split the sample by spherical k-means until no leaf has more than ``leaf_size`` distinct vectors."""
        rng, inner = np.random.default_rng(seed), {}
        rows_by_node = [np.arange(len(sample))]
        for node, rows in enumerate(rows_by_node):
            if len(rows) > leaf_size:
                centroids = _k_means(
                    sample[rows], min(branching, -(-len(rows) // leaf_size)), rng
                )
                nonempty_clusters, labels = np.unique(
                    (sample[rows] @ centroids.T).argmax(axis=1), return_inverse=True
                )
                if len(nonempty_clusters) > 1:
                    inner[node] = len(rows_by_node), centroids[nonempty_clusters]
                    rows_by_node.extend(
                        rows[labels == child] for child in range(len(nonempty_clusters))
                    )
        return cls(inner)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by following the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if node in self.inner:
                first_child, centroids = self.inner[node]
                labels = (vectors[rows] @ centroids.T).argmax(axis=1)
                stack.extend(
                    (first_child + child, rows[labels == child])
                    for child in np.unique(labels)
                )
        return leaves

    def best_bin_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, prioritizing unexplored branches by centroid cosine similarity."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while node in self.inner:
                first_child, centroids = self.inner[node]
                (_, node), *unexplored = sorted(
                    zip(
                        (-centroids @ query).tolist(),
                        range(first_child, first_child + len(centroids)),
                    )
                )
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node


def _k_means(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = vectors[rng.choice(len(vectors), n_clusters, replace=False)]
    for _ in range(_LLOYD_ROUNDS):
        sums = (
            np.eye(n_clusters, dtype=vectors.dtype)[
                (vectors @ centroids.T).argmax(axis=1)
            ].T
            @ vectors
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids
