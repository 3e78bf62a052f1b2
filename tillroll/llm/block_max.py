"""Exact top-k search by dot product in a block-max inverted index (Ding and Suel, SIGIR 2011).

Vectors are grouped into blocks, and the index stores each term's maximum weight per block. This gives an upper bound
on the score of any vector in a block, so the postings of most blocks can be skipped.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tillroll.llm.arrays import sizes_to_offsets, positions_in_runs

_BLOCK_SIZE = 32

# Round scores so that floating-point summation order cannot affect tie-breaking.
_DECIMALS = 12


@dataclass(frozen=True)
class SparseRows:
    """CSR sparse vectors with positive weights. Row i spans `offsets[i]:offsets[i + 1]` of `terms` and `weights`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.offsets[index], self.offsets[index + 1])
        return self.terms[entries], self.weights[entries]

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> "SparseRows":
        sizes = np.diff(self.offsets)[rows]
        entries = np.repeat(self.offsets[rows], sizes) + positions_in_runs(sizes)
        return SparseRows(
            sizes_to_offsets(sizes), self.terms[entries], self.weights[entries]
        )


@dataclass(frozen=True)
class BlockMaxIndex:
    """Inverted index with postings sorted by term and row. `maxima` holds the maximum weight per term and block."""

    maxima: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, vectors: SparseRows, num_terms: int) -> Self:
        """Build an index over the vectors. Searches skip more blocks when adjacent rows are similar."""
        rows = vectors.owners()
        num_blocks = len(vectors) // _BLOCK_SIZE + 1
        list_ids = vectors.terms * num_blocks + rows // _BLOCK_SIZE
        maxima = np.zeros(num_terms * num_blocks)
        np.maximum.at(maxima, list_ids, vectors.weights)
        order = np.argsort(list_ids, kind="stable")
        sizes = np.bincount(list_ids, minlength=len(maxima))
        return cls(
            maxima.reshape(num_terms, num_blocks),
            sizes_to_offsets(sizes),
            rows[order],
            vectors.weights[order],
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows by positive dot product, and their scores. Ties go to the lower row index.

        Blocks are scanned in growing batches, by descending upper bound, until none can change the result.
        """
        upper_bounds = weights @ self.maxima[terms]
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.zeros(0, int)
        scores = np.zeros(0)
        step = 8
        while len(pending_blocks):
            batch_rows, batch_scores = self._scores(
                terms, weights, pending_blocks[:step]
            )
            rows = np.concatenate([rows, batch_rows])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[step:]
            step = 4 * step
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return rows, scores

    def _scores(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in the given blocks that match any query term, and their dot products."""
        list_ids = (blocks[:, None] + terms * self.maxima.shape[1]).ravel()
        sizes = self.offsets[list_ids + 1] - self.offsets[list_ids]
        postings = np.repeat(self.offsets[list_ids], sizes) + positions_in_runs(sizes)
        block, term = np.divmod(np.repeat(np.arange(len(list_ids)), sizes), len(terms))
        scores = np.bincount(
            block * _BLOCK_SIZE + self.rows[postings] % _BLOCK_SIZE,
            self.weights[postings] * weights[term],
        )
        hits = np.flatnonzero(scores)
        return blocks[hits // _BLOCK_SIZE] * _BLOCK_SIZE + hits % _BLOCK_SIZE, scores[
            hits
        ].round(_DECIMALS)
