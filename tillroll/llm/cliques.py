"""Detect large groups of near-identical vectors that can be linked without pairwise comparison.

By the triangle inequality, any two vectors within half the threshold angle of the same centre are linked. Such a ball
is therefore a clique, and only the vectors just outside it need to be compared with its members.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import sizes_to_offsets

# Sample vectors tried as centres, and blocks to process them in. Groups without a seed fall back to normal comparison.
_SEEDS, _SEED_BLOCKS = 2048, 32
_MAX_CLIQUES = 256

# Angular tolerance in radians, well above any floating-point rounding error.
_SAFETY_MARGIN = 1e-6


@dataclass(frozen=True)
class Cliques:
    """Cliques defined by their `centres` and the threshold `angle`. They act as index cells with IDs -1, -2, etc."""

    centres: np.ndarray
    angle: float

    @classmethod
    def fit(cls, sample: np.ndarray, threshold: float, least: int) -> Self:
        """Find cliques with `least` or more members in a sample of unit vectors, largest first."""
        angle, centres = math.acos(threshold), []
        blocks = np.array_split(sample[:_SEEDS], _SEED_BLOCKS)
        neighbour_counts = np.concatenate(
            [(block @ sample.T >= math.cos(angle / 2)).sum(axis=1) for block in blocks]
        )
        is_available = np.ones(len(sample), bool)
        for seed in np.argsort(-neighbour_counts, kind="stable")[
            : np.count_nonzero(neighbour_counts >= least)
        ]:
            if is_available[seed] and len(centres) < _MAX_CLIQUES:
                is_member = sample @ sample[seed] >= math.cos(angle / 2)
                centres.append(sample[is_member].mean(axis=0))
                is_available &= sample @ sample[seed] < threshold
        centres = np.reshape(centres, (-1, sample.shape[1]))
        return cls(centres / np.linalg.norm(centres, axis=1, keepdims=True), angle)

    def amend(self, vectors: np.ndarray, cells: np.ndarray) -> pa.Array:
        """Return each vector's cells, home cell first. For clique members, the clique replaces all grid cells.

        Each vector also probes every other clique that could contain a match, so no link to a member is missed.
        """
        angles = np.arccos(np.clip(vectors @ self.centres.T, -1, 1))
        in_clique = angles <= self.angle / 2 - _SAFETY_MARGIN
        is_home = in_clique & (np.cumsum(in_clique, axis=1) == 1)
        in_grid = np.broadcast_to(~is_home.any(axis=1, keepdims=True), cells.shape)
        clique_ids = np.broadcast_to(-1 - np.arange(len(self.centres)), is_home.shape)
        mask = np.hstack(
            [is_home, in_grid, ~is_home & (angles <= 1.5 * self.angle + _SAFETY_MARGIN)]
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(mask.sum(axis=1)),
            np.hstack([clique_ids, cells, clique_ids])[mask],
        )
