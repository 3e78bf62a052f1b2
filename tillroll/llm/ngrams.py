"""Tokenize a batch of texts, build its n-grams and compute their probabilities from counts."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    hash_words,
    sizes_to_offsets,
    positions_in_runs,
    iter_run_slices,
    mix64,
)

# Sentinel keys for the start token, the end token, and an n-gram that would extend past the start of a text.
_START, _END, _NO_GRAM = 1, 2, 3

# A context seen c times gives `_PRIOR * c ** _PRIOR_GROWTH` pseudo-counts to the next lower order. This approximates
# its number of distinct successors, as in Witten-Bell smoothing, which by Heaps' law grows as a power of c.
_PRIOR = 10.0
_PRIOR_GROWTH = 0.7


@dataclass(frozen=True)
class Tokens:
    """Texts split into words and wrapped in start and end tokens, stored as flattened `keys` and per-text `sizes`."""

    keys: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        word_hashes, sizes = hash_words(texts)
        keys = np.full(len(word_hashes) + 2 * len(sizes), _END, np.uint64)
        keys[sizes_to_offsets(sizes + 2)[:-1]] = _START
        keys[
            np.arange(len(word_hashes))
            + np.repeat(2 * np.arange(len(sizes)) + 1, sizes)
        ] = word_hashes
        return cls(keys, sizes + 2)

    def predicted(self) -> np.ndarray:
        """Return the keys excluding start tokens, which are only used as context."""
        return self._without_starts(self.keys)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by text, given one value per `predicted` token."""
        return np.add.reduceat(values, sizes_to_offsets(self.sizes - 1)[:-1])

    def grams(self, order: int) -> np.ndarray:
        """Return the key of the n-gram ending at each position, for every n up to `order`."""
        positions = positions_in_runs(self.sizes)
        ngrams = [self.keys]
        for context_len in range(1, order):
            ngrams.append(
                np.where(
                    positions >= context_len,
                    mix64(mix64(np.roll(ngrams[-1], 1)) + self.keys),
                    _NO_GRAM,
                )
            )
        return np.stack(ngrams)

    def log10_probabilities(
        self, counts: np.ndarray, unigram_mass: float
    ) -> np.ndarray:
        """Return each text's log10 probability, given the approximate counts of its `grams`.

        Unigrams use add-0.5 smoothing, and each higher order is interpolated with the one below it. An n-gram cannot be
        more frequent than its prefix or suffix, so capping its count corrects many of a filter's false positives.
        """
        positions = positions_in_runs(self.sizes)
        ngram_counts = counts[0]
        probs = (ngram_counts + 0.5) / unigram_mass
        for context_len in range(1, len(counts)):
            context_counts = np.where(
                positions >= context_len, np.roll(ngram_counts, 1), 0
            )
            ngram_counts = np.minimum(
                counts[context_len], np.minimum(context_counts, ngram_counts)
            )
            prior = _PRIOR * np.maximum(context_counts, 1) ** _PRIOR_GROWTH
            probs = (ngram_counts + prior * probs) / (context_counts + prior)
        return self.per_text(np.log10(np.minimum(self._without_starts(probs), 1)))

    def _without_starts(self, values: np.ndarray) -> np.ndarray:
        return np.delete(values, sizes_to_offsets(self.sizes)[:-1])


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id, partitioning the key space into equal ranges."""
    return (((keys >> 32) * num_shards) >> 32).view(np.int64)


def iter_shard_slices(keys: np.ndarray, num_shards: int) -> Iterator[tuple[int, slice]]:
    """Yield the id of each non-empty shard and its slice of `keys`, which must be sorted in ascending order."""
    shard_ids = get_shard_ids(keys, num_shards)
    return ((int(shard_ids[run.start]), run) for run in iter_run_slices(shard_ids))
