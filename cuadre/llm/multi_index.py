"""An inverted multi-index over unit vectors (Babenko and Lempitsky, "The Inverted Multi-Index", CVPR 2012)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np

K_MEANS_ITERATIONS = 10
_VECTOR_BATCH_SIZE = 2048


def _codebook_distances(vectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the codewords, minus each vector's squared norm."""
    return np.square(codebook).sum(axis=1) - 2 * vectors @ codebook.T


def _iter_batches(vectors: np.ndarray) -> Iterator[np.ndarray]:
    return (
        vectors[start : start + _VECTOR_BATCH_SIZE]
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE)
    )


def _fit_k_means(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = vectors[rng.choice(len(vectors), num_clusters, replace=False)]
    for _ in range(K_MEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _codebook_distances(batch, codebook).argmin(axis=1)
                for batch in _iter_batches(vectors)
            ]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(labels, minlength=num_clusters)[:, None]
        np.add.at(sums, labels, vectors)
        codebook = np.where(counts > 0, sums / np.maximum(counts, 1), codebook)
    return codebook


@dataclass(frozen=True)
class MultiIndex:
    """One codebook per vector half. Cell `i x size + j` pairs codeword i of `first` with codeword j of `second`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> "MultiIndex":
        """Fit two independent codebooks of `size` codewords, capped at the number of sample rows."""
        rng = np.random.default_rng(0)
        return cls(
            *(
                _fit_k_means(half, min(size, len(sample)), rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def size(self) -> int:
        """The number of codewords in each codebook."""
        return len(self.first)

    @property
    def width(self) -> int:
        """The vector dimension."""
        return self.first.shape[1] + self.second.shape[1]

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cells from nearest to farthest, using a vectorized multi-sequence algorithm.

        With the codewords ordered by distance, the next cell is always the first unvisited cell in some row of
        the grid, so only that frontier is tracked.
        """
        distances = map(
            _codebook_distances,
            np.array_split(vectors, 2, axis=1),
            (self.first, self.second),
        )
        row_dist, col_dist = distances
        col_order = np.argsort(col_dist, axis=1, kind="stable")
        col_dist = np.pad(
            np.take_along_axis(col_dist, col_order, axis=1),
            ((0, 0), (0, 1)),
            constant_values=np.inf,
        )
        idx = np.arange(len(vectors))
        visited = np.zeros(row_dist.shape, np.int64)
        frontier = row_dist + col_dist[:, :1]
        for _ in range(self.size**2):
            row = frontier.argmin(axis=1)
            yield row * self.size + col_order[idx, visited[idx, row]]
            visited[idx, row] += 1
            frontier[idx, row] = row_dist[idx, row] + col_dist[idx, visited[idx, row]]

    def nearest_cells(self, vectors: np.ndarray, probes: int) -> np.ndarray:
        """Return a matrix of each vector's `probes` nearest cells. The first column is its assigned cell."""
        return np.concatenate(
            [
                np.stack(list(islice(self.traverse(batch), probes)), axis=1)
                for batch in _iter_batches(vectors)
            ]
        )

    def probes_for_recall(
        self, vectors: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate the probes needed to reach `recall` on the hardest matches: random neighbours at exactly `cosine`."""
        orthogonal = np.random.default_rng(0).standard_normal(vectors.shape)
        orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        target_cells = self.nearest_cells(
            cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal, 1
        )[:, 0]
        hits = 0
        for probes, cells in enumerate(self.traverse(vectors), start=1):
            hits += np.count_nonzero(cells == target_cells)
            if hits >= recall * len(vectors):
                return probes
        return self.size**2
