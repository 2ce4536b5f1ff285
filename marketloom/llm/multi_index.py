"""Product quantizer for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with a separate codebook. A cell is a pair of centroids, so two
small codebooks give a fine grid. A query's squared distance to a cell is the sum over both halves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
# Rows per block, which bounds the size of the in-memory point-to-centroid distance matrix.
_BLOCK_ROWS = 2048


@dataclass(frozen=True)
class MultiIndexQuantizer:
    """Codebooks for the first and second halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> MultiIndexQuantizer:
        """Fit both codebooks with k-means, seeded from the first rows of a pre-shuffled sample."""
        return cls(
            *(_fit_kmeans(half, num_centroids) for half in _split_halves(sample))
        )

    def __len__(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first, second = _split_halves(vectors)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the squared distances from each half of a query to that half's centroids."""
        first, second = _split_halves(query)
        return ((self.first - first) ** 2).sum(axis=1), (
            (self.second - second) ** 2
        ).sum(axis=1)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield cell ids by ascending distance. The heap holds only the unvisited frontier."""
        first, second = self.distances(query)
        rows = first.argsort().tolist()
        columns = second.argsort().tolist()
        row_dists = first[rows].tolist()
        column_dists = second[columns].tolist()
        frontier = [(row_dists[0] + column_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield rows[row] * len(columns) + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + column_dists[0], row + 1, 0)
                )
            if column + 1 < len(columns):
                heapq.heappush(
                    frontier,
                    (row_dists[row] + column_dists[column + 1], row, column + 1),
                )


def _split_halves(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=-1)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (centroids**2).sum(axis=1)
    blocks = np.array_split(points, len(points) // _BLOCK_ROWS + 1)
    return np.concatenate(
        [(squared_norms - 2 * block @ centroids.T).argmin(axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        non_empty = cluster_sizes > 0
        centroids[non_empty] = sums[non_empty] / cluster_sizes[non_empty, None]
    return centroids
