"""A small byte-level convolutional text classifier and its training loop, in NumPy.

Each text is split into overlapping chunks. A chunk's byte embeddings pass through a convolution, max pooling and a
hidden layer to produce its features. These are mean- and max-pooled across chunks to produce one logit, so the score
reflects both the text as a whole and its worst section.

The filters are too narrow to detect repeated words, so each byte has a second embedding for repeated sequences.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import sizes_to_offsets, positions_in_runs, sigmoid

CHUNK_BYTES = 128

_FILTER_BYTES = 4
_OVERLAP_BYTES = 8
_SYMBOLS = 512
_EMBEDDING = 8
_FILTERS = 32
_FEATURES = 16
_REPEAT_WINDOW = 24
# This byte never occurs in UTF-8.
_PADDING = b"\xff"
# Sized so that a block's convolution fits in the CPU cache.
_CHUNKS_PER_BLOCK = 32

_BATCH_SIZE = 32
_LEARNING_RATE = 0.02


class Chunks(NamedTuple):
    """A batch of chunked texts. `data` has one row of symbols per chunk, and `counts` has each text's chunk count."""

    data: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], max_chunks: int | None = None) -> Self:
        """Split each text into chunks spaced evenly from start to end: enough to overlap, up to `max_chunks`."""
        padded = [text.ljust(CHUNK_BYTES, _PADDING) for text in texts]
        sizes = np.array([len(text) for text in padded])
        counts = (
            np.ceil((sizes - CHUNK_BYTES) / (CHUNK_BYTES - _OVERLAP_BYTES)).astype(int)
            + 1
        ).clip(1, max_chunks)
        spans = np.repeat(sizes - CHUNK_BYTES, counts)
        num_strides = np.repeat(np.maximum(counts - 1, 1), counts)
        starts = (
            np.repeat(sizes_to_offsets(sizes)[:-1], counts)
            + positions_in_runs(counts) * spans // num_strides
        )
        data = sliding_window_view(
            np.frombuffer(b"".join(padded), np.uint8), CHUNK_BYTES
        )[starts]
        return cls(
            np.concatenate(
                [
                    _encode_symbols(block)
                    for block in _split_into_blocks(data, 16 * _CHUNKS_PER_BLOCK)
                ]
            ),
            counts,
        )

    def with_excerpts(self, indices: np.ndarray, rng: np.random.Generator) -> "Chunks":
        """Augment the batch with one short text per selected text, made by randomly truncating its middle chunk."""
        excerpts = self.data[
            sizes_to_offsets(self.counts)[indices] + self.counts[indices] // 2
        ]
        excerpts[
            np.arange(CHUNK_BYTES) > rng.integers(CHUNK_BYTES, size=(len(indices), 1))
        ] = _PADDING[0]
        data = np.concatenate([self.data, _encode_symbols(excerpts.astype(np.uint8))])
        return Chunks(data, np.concatenate([self.counts, np.ones(len(indices), int)]))

    def of_texts(self, indices: np.ndarray) -> "Chunks":
        counts = self.counts[indices]
        return Chunks(
            self.data[
                np.repeat(sizes_to_offsets(self.counts)[indices], counts)
                + positions_in_runs(counts)
            ],
            counts,
        )


class ByteNetwork(NamedTuple):
    """Network weights by layer. Gradients use the same structure."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> Self:
        """Initialize a network with random weights and a zero output layer, so it predicts 0.5 for every text."""

        def normal(rows: int, columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (rows, columns)).astype(np.float32)

        fan_in = _FILTER_BYTES * _EMBEDDING
        hidden = normal(_FILTERS, _FEATURES, _FILTERS**-0.5)
        # Max-pooled activations are all well above 0. Zero-centred weights start each feature near tanh's midpoint.
        layers = (
            normal(_SYMBOLS, _EMBEDDING, 0.3),
            normal(fan_in, _FILTERS, fan_in**-0.5),
            hidden - hidden.mean(axis=0),
        )
        return cls(
            *layers,
            *(np.zeros(size, np.float32) for size in (_FEATURES, 2 * _FEATURES, 1))
        )

    def probabilities(self, chunks: Chunks) -> np.ndarray:
        conv_max = np.concatenate(
            [
                self._responses(block).max(axis=0)
                for block in _split_into_blocks(chunks.data)
            ]
        )
        return sigmoid(
            self._logits(
                _mean_max_pool(
                    self._features(conv_max.astype(np.float64)), chunks.counts
                )
            )
        )

    def gradients(self, chunks: Chunks, labels: np.ndarray) -> "ByteNetwork":
        """Compute mean cross-entropy gradients, backpropagating only through each filter's maximum in each chunk."""
        argmax = np.concatenate(
            [
                self._responses(block).argmax(axis=0)
                for block in _split_into_blocks(chunks.data)
            ]
        )
        windows = sliding_window_view(chunks.data, _FILTER_BYTES, axis=1)[
            np.arange(len(argmax))[:, None], argmax
        ]
        embedded = self.embedding[windows].reshape(*argmax.shape, -1)
        conv_max = np.einsum("cfi,if->cf", embedded, self.filters)
        features = self._features(conv_max)
        pooled = _mean_max_pool(features, chunks.counts)

        d_logits = (sigmoid(self._logits(pooled)) - labels) / len(labels)
        text_ids = np.repeat(np.arange(len(labels)), chunks.counts)
        is_max = features == pooled[text_ids, _FEATURES:]
        ties = np.add.reduceat(is_max, sizes_to_offsets(chunks.counts)[:-1])[text_ids]
        jacobian = (
            self.output[:_FEATURES] / chunks.counts[text_ids, None]
            + self.output[_FEATURES:] * is_max / ties
        )
        d_hidden = (d_logits[text_ids, None] * jacobian * (1 - features**2)).astype(
            conv_max.dtype
        )
        d_conv_max = d_hidden @ self.hidden.T
        d_embedded = (d_conv_max[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING)
        return ByteNetwork(
            embedding=np.column_stack(
                [
                    np.bincount(windows.ravel(), column, _SYMBOLS)
                    for column in d_embedded.T
                ]
            ),
            filters=np.einsum("cfi,cf->if", embedded, d_conv_max),
            hidden=conv_max.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=pooled.T @ d_logits,
            output_bias=d_logits.sum(keepdims=True),
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution output with shape (positions, chunks, filters)."""
        windows = sliding_window_view(chunks.T, _FILTER_BYTES, axis=0)
        embedded = self.embedding.take(windows, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(len(windows), len(chunks), -1)

    def _features(self, conv_max: np.ndarray) -> np.ndarray:
        return np.tanh(conv_max @ self.hidden + self.hidden_bias)

    def _logits(self, pooled: np.ndarray) -> np.ndarray:
        return pooled @ self.output + self.output_bias


def train_network(
    chunks: Chunks, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train a network with Adam on random mini-batches, using learning rate warmup and linear decay to 0.

    Few texts are shorter than a chunk, so the data is augmented with short excerpts to train on padded input.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if not len(labels):
        return network
    excerpt_indices = np.arange(0, len(labels), 4)
    chunks = chunks.with_excerpts(excerpt_indices, rng)
    labels = np.concatenate([labels, labels[excerpt_indices]])
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=_BATCH_SIZE)
        gradients = network.gradients(chunks.of_texts(batch), labels[batch])
        lr = (
            _LEARNING_RATE
            * min(step / 20, 1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weights -= lr * m / (np.sqrt(v) + 1e-8)
    return network


def _encode_symbols(chunks: np.ndarray) -> np.ndarray:
    """Encode bytes as symbols, adding 256 where a 4-gram repeats one up to `_REPEAT_WINDOW` bytes back in the chunk."""
    transposed = np.ascontiguousarray(chunks.T, np.uint32)
    four_grams = (
        transposed[:-3]
        | transposed[1:-2] << 8
        | transposed[2:-1] << 16
        | transposed[3:] << 24
    )
    is_repeat = np.zeros(transposed.shape, bool)
    for lag in range(1, _REPEAT_WINDOW + 1):
        is_repeat[lag:-3] |= four_grams[lag:] == four_grams[:-lag]
    return chunks + (is_repeat.T & (chunks != _PADDING[0])) * np.uint16(256)


def _split_into_blocks(
    chunks: np.ndarray, block_size: int = _CHUNKS_PER_BLOCK
) -> list[np.ndarray]:
    return [
        chunks[start : start + block_size]
        for start in range(0, len(chunks), block_size)
    ]


def _mean_max_pool(features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = sizes_to_offsets(counts)[:-1]
    means = np.add.reduceat(features, starts) / counts[:, None].astype(features.dtype)
    return np.hstack([means, np.maximum.reduceat(features, starts)])
