"""An inverted multi-index (Babenko and Lempitsky, CVPR 2012) for unit vectors.

Each half of a vector has its own codebook. Their Cartesian product is a grid, so two small codebooks partition the
space into many cells, and a vector's nearest cells can be found from its distances to the two codebooks alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import positions_in_runs

_KMEANS_ITERATIONS = 10
_TRIAL_PAIRS = 2_000
_MAX_DISTANCES_PER_BLOCK = 1 << 20


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the first (`front`) and second (`back`) halves of a vector, with one centroid per row."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, centroids: int, rng: np.random.Generator) -> Self:
        return cls(
            *(
                _fit_kmeans(half, min(centroids, len(sample)), rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def width(self) -> int:
        return self.front.shape[1] + self.back.shape[1]

    def nearest_cells(self, vectors: np.ndarray, num_cells: int) -> np.ndarray:
        """Return the `num_cells` nearest cells per vector, nearest first. The first cell contains the vector."""
        blocks = _split_into_blocks(vectors, len(self.front))
        return np.concatenate(
            [
                np.column_stack(list(islice(self._traverse(block), num_cells)))
                for block in blocks
            ]
        )

    def probes_for_recall(
        self, sample: np.ndarray, cosine: float, recall: float, rng: np.random.Generator
    ) -> int:
        """Estimate the probes per vector needed to reach `recall` for pairs with exactly this cosine similarity.

        A pair is found if either vector probes the other's cell. More similar pairs need fewer probes, so this is the
        worst case.
        """
        anchors, targets = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
        directions = targets + rng.normal(scale=1e-3, size=targets.shape)
        directions = _l2_normalize(
            directions - anchors * (directions * anchors).sum(axis=1, keepdims=True)
        )
        neighbors = cosine * anchors + np.sqrt(1 - cosine**2) * directions
        blocks = zip(
            _split_into_blocks(anchors, len(self.front)),
            _split_into_blocks(neighbors, len(self.front)),
            strict=True,
        )
        probe_counts = np.concatenate([self._steps_to_meet(*block) for block in blocks])
        return int(np.quantile(probe_counts, recall, method="higher"))

    def _steps_to_meet(self, anchors: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
        target_cells = self.nearest_cells(np.concatenate([neighbors, anchors]), 1)[:, 0]
        probe_counts = np.zeros(len(anchors), int)
        unmatched = np.ones(len(anchors), bool)
        for cells in self._traverse(np.concatenate([anchors, neighbors])):
            probe_counts += unmatched
            unmatched &= (cells != target_cells).reshape(2, -1).all(axis=0)
            if not unmatched.any():
                break
        return probe_counts

    def _traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Run the vectorized multi-sequence algorithm, yielding every vector's next nearest cell at each step.

        For each front centroid, `queue` holds the distance to its nearest unvisited cell.
        """
        front_dists, back_dists = map(
            _relative_squared_distances,
            np.array_split(vectors, 2, axis=1),
            (self.front, self.back),
        )
        back_order = np.argsort(back_dists, axis=1)
        back_dists = np.pad(
            np.take_along_axis(back_dists, back_order, axis=1),
            ((0, 0), (0, 1)),
            constant_values=np.inf,
        )
        row_idx = np.arange(len(vectors))
        next_rank = np.zeros(front_dists.shape, int)
        queue = front_dists + back_dists[:, :1]
        for _ in range(len(self.front) * len(self.back)):
            front_idx = queue.argmin(axis=1)
            rank = next_rank[row_idx, front_idx]
            yield front_idx * len(self.back) + back_order[row_idx, rank]
            next_rank[row_idx, front_idx] = rank + 1
            queue[row_idx, front_idx] = (
                front_dists[row_idx, front_idx] + back_dists[row_idx, rank + 1]
            )


def to_unit_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Zero-pad vectors to `width` and L2-normalize them in double precision. Vectors must be finite and nonzero."""
    sizes = pc.list_value_length(embeddings).to_numpy()
    vectors = np.zeros((len(embeddings), width))
    vectors[np.repeat(np.arange(len(embeddings)), sizes), positions_in_runs(sizes)] = (
        pc.list_flatten(embeddings).to_numpy()
    )
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return _l2_normalize(np.ldexp(vectors, -exponents))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect the centroid ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _split_into_blocks(points: np.ndarray, centroids: int) -> list[np.ndarray]:
    return np.array_split(
        points, len(points) * centroids // _MAX_DISTANCES_PER_BLOCK + 1
    )


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                _relative_squared_distances(block, centroids).argmin(axis=1)
                for block in _split_into_blocks(points, num_clusters)
            ]
        )
        sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, values, num_clusters) for values in points.T]
        )
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
