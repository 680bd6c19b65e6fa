"""Cell assignment and traversal for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised by its own codebook, and a cell is a pair of centroids. The
distance from a query to a centroid is their negated inner product, which is additive across halves.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 15
_ROWS_PER_BATCH = 4_096


@dataclass(frozen=True)
class Codebooks:
    """Equal-sized centroid codebooks for the first and second halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> "Codebooks":
        """Run k-means on each half of the vectors in an already shuffled sample.

        The first ``num_centroids`` rows provide the initial centroids.
        """
        return cls(
            *(
                _fit_centroids(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        """The number of centroid pairs."""
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id, based on the nearest centroid for each half."""
        first, second = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances from each half of the query to that half's centroids."""
        first, second = np.array_split(query, 2)
        return -(self.first * first).sum(axis=1), -(self.second * second).sum(axis=1)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cell ids in ascending order of total distance to the query.

        With both codebooks sorted by distance, a cell can only follow the previous cell in its row,
        and a row can only start after the previous row has. A min-heap tracks this frontier.
        """
        (row_order, row_dists), (col_order, col_dists) = map(
            _sort_distances, self.distances(query)
        )
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, row, col = heapq.heappop(frontier)
            yield row_order[row] * len(col_dists) + col_order[col]
            if col + 1 < len(col_dists):
                heapq.heappush(
                    frontier, (row_dists[row] + col_dists[col + 1], row, col + 1)
                )
            if col == 0 and row + 1 < len(row_dists):
                heapq.heappush(
                    frontier, (row_dists[row + 1] + col_dists[0], row + 1, 0)
                )


def _sort_distances(distances: np.ndarray) -> tuple[list[int], list[float]]:
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)
    return np.concatenate(
        [(half_sq_norms - batch @ centroids.T).argmin(axis=1) for batch in batches]
    )


def _fit_centroids(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_LLOYD_ITERATIONS):
        labels = _find_nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        clusters, starts, counts = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids[clusters] = np.add.reduceat(points[order], starts) / counts[:, None]
    return centroids
