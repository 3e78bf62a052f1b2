"""Compute shingle sets, min-max hash signatures (Ji et al., ICDM 2013) and exact Jaccard similarity."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    hash_words,
    sizes_to_offsets,
    positions_in_runs,
    run_starts,
    iter_run_slices,
    mix64,
)

# Number of shingles per batch when permuting and comparing long texts.
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinMaxHash:
    """Min-max hash LSH for near-duplicate detection, configured by a similarity threshold and a false negative rate.

    Each permutation contributes two signature values: the set's minimum and maximum hash. Each matches between two sets
    with probability equal to their Jaccard similarity, so it needs half as many permutations as standard MinHash. The
    band count is chosen so that a pair exactly at `threshold` shares no band with probability of about `miss_rate`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_permutations: int = 4
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0
            < self.miss_rate
            < 1
            <= min(self.shingle_words, self.band_permutations)
        ):
            raise ValueError(f"These settings are out of range: {self}")

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold ** (2 * self.band_permutations)
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. Too few words for a full shingle count as one."""
        word_hashes, word_counts = hash_words(texts)
        words_remaining = np.repeat(word_counts, word_counts) - positions_in_runs(
            word_counts
        )
        shingles = mix64(word_hashes)
        for offset in range(1, self.shingle_words):
            shingles[:-offset] += word_hashes[offset:] * (
                words_remaining[:-offset] > offset
            )
            shingles = mix64(shingles)
        starts = sizes_to_offsets(word_counts)[:-1]
        stops = starts + np.maximum(
            word_counts - self.shingle_words + 1, np.minimum(word_counts, 1)
        )
        sorted_shingles = (
            np.sort(shingles[start:stop])
            for start, stop in zip(starts, stops, strict=True)
        )
        return [hashes[run_starts(hashes)] for hashes in sorted_shingles]

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the minimum and maximum permuted hash for each set and permutation."""
        multipliers = self._odd_numbers(self.bands * self.band_permutations, np.uint32)
        min_hashes = np.full(
            (len(shingle_sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        max_hashes = np.zeros_like(min_hashes)
        for hashes, min_row, max_row in zip(
            shingle_sets, min_hashes, max_hashes, strict=True
        ):
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = multipliers[:, None] * hashes[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                np.minimum(min_row, permuted.min(axis=1), out=min_row)
                np.maximum(max_row, permuted.max(axis=1), out=max_row)
        return np.stack([min_hashes, max_hashes], axis=2)

    def buckets(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return an LSH bucket key for each set and band. Each band is hashed differently, so bands share no keys."""
        bands = self.signatures(shingle_sets).reshape(len(shingle_sets), self.bands, -1)
        return (
            (bands * self._odd_numbers(bands.shape[1:], np.uint64))
            .sum(axis=2)
            .view(np.int64)
        )

    def links(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return whether each pair's exact Jaccard similarity meets the threshold. Intended for a few hundred sets."""
        set_sizes = np.array([len(hashes) for hashes in shingle_sets])
        intersection_sizes = _pairwise_intersection_sizes(
            np.concatenate(shingle_sets), set_sizes
        )
        threshold = Fraction(str(self.threshold)).limit_denominator(10**6)
        return (intersection_sizes > 0) & (
            intersection_sizes * threshold.denominator
            >= (set_sizes[:, None] + set_sizes - intersection_sizes)
            * threshold.numerator
        )

    def _odd_numbers(self, shape: int | tuple[int, ...], dtype: type) -> np.ndarray:
        """Generate seeded random odd multipliers. Multiplying by an odd number permutes an unsigned type's values."""
        return (
            np.random.default_rng(self.seed).integers(
                np.iinfo(dtype).max, size=shape, dtype=dtype
            )
            | 1
        )


def _pairwise_intersection_sizes(
    hashes: np.ndarray, set_sizes: np.ndarray
) -> np.ndarray:
    """Count hashes shared by each pair of different sets, by multiplying incidence matrices of the repeated hashes."""
    sort_indices = np.argsort(hashes)
    hash_counts = np.diff(run_starts(hashes[sort_indices]), append=len(hashes))
    set_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)[sort_indices][
        np.repeat(hash_counts > 1, hash_counts)
    ]
    column_indices = np.repeat(
        np.arange(np.count_nonzero(hash_counts > 1)), hash_counts[hash_counts > 1]
    )
    intersection_sizes = np.zeros((len(set_sizes), len(set_sizes)), np.int64)
    for batch_slice in iter_run_slices(column_indices // _SHINGLE_BATCH_SIZE):
        batch_columns = column_indices[batch_slice] % _SHINGLE_BATCH_SIZE
        incidence_matrix = np.zeros((len(set_sizes), batch_columns[-1] + 1), np.float32)
        incidence_matrix[set_indices[batch_slice], batch_columns] = 1
        intersection_sizes += (incidence_matrix @ incidence_matrix.T).astype(np.int64)
    return intersection_sizes
