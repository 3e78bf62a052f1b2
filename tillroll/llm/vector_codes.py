"""4-bit scalar quantization of vectors, used to prune most candidate pairs with no false negatives.

Each code stores its quantization error. By the triangle inequality, the distance between two vectors is at least the
distance between their decoded forms minus both errors, so a pruned pair cannot meet the similarity threshold.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Quantization levels range from 0 to 15, so the midpoint represents the origin.
_QUANTIZATION_MIDPOINT = 7.5

# Distance margin, well above the precision lost by storing an error as float32.
_SAFETY_MARGIN = 1e-4


@dataclass(frozen=True)
class VectorCodes:
    """Quantizer for the residuals of unit vectors from an `origin`. A closer origin gives more precise codes."""

    origin: np.ndarray

    def encode(self, vectors: np.ndarray) -> pa.Array:
        residuals = vectors - self.origin
        records = np.zeros(len(vectors), self._layout)
        records["step"] = (
            np.abs(residuals).max(axis=1, initial=_SAFETY_MARGIN)
            / _QUANTIZATION_MIDPOINT
        )
        levels = np.rint(
            residuals / records["step"][:, None] + _QUANTIZATION_MIDPOINT
        ).astype(np.uint8)
        levels = np.pad(levels, ((0, 0), (0, len(self.origin) % 2)))
        records["levels"] = levels[:, ::2] << 4 | levels[:, 1::2]
        records["error"] = (
            np.linalg.norm(residuals - self._offsets(records), axis=1) + _SAFETY_MARGIN
        )
        return pa.array([record.tobytes() for record in records], pa.binary())

    def may_be_near(
        self, left: pa.Array, right: pa.Array, min_cosine: float
    ) -> np.ndarray:
        """Return a pairwise mask over two arrays of codes that is False where the vectors cannot reach `min_cosine`."""
        # Two balls intersect if the squared distance between their centres is at most the squared sum of their radii.
        (left, left_thresholds), (right, right_thresholds) = self._balls(
            left, min_cosine
        ), self._balls(right, min_cosine)
        return (
            np.column_stack([left, -left_thresholds])
            @ np.column_stack([right, np.ones(len(right))]).T
            >= right_thresholds
        )

    @property
    def _layout(self) -> np.dtype:
        return np.dtype(
            [
                ("step", "<f4"),
                ("error", "<f4"),
                ("levels", "u1", (math.ceil(len(self.origin) / 2),)),
            ]
        )

    def _offsets(self, records: np.ndarray) -> np.ndarray:
        levels = np.empty((len(records), 2 * records["levels"].shape[1]))
        levels[:, ::2], levels[:, 1::2] = np.divmod(records["levels"], 16)
        return (levels[:, : len(self.origin)] - _QUANTIZATION_MIDPOINT) * records[
            "step"
        ][:, None]

    def _balls(
        self, codes: pa.Array, min_cosine: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return balls that intersect for similar vectors: [centre, radius] rows and (|centre|^2 - radius^2) / 2."""
        records = np.frombuffer(
            b"".join(codes.to_numpy(zero_copy_only=False)), self._layout
        )
        centres = self._offsets(records)
        radii = records["error"].astype(float) + math.sqrt(2 - 2 * min_cosine) / 2
        return (
            np.column_stack([centres, radii]),
            ((centres**2).sum(axis=1) - radii**2) / 2,
        )
