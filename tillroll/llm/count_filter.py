"""A log-frequency Bloom filter (Talbot and Osborne, ACL 2007): approximate counts in about two bytes per key.

Each count is quantised to a level on a logarithmic scale, and its key is inserted once per level up to that level.
A lookup probes successive levels until the first miss. The error is one-sided: a level can be overestimated (by one,
with a probability of about 1%) but never underestimated. The filter is an array of 64-bit words, and each insertion
sets bits in a single word, so a probe needs only one memory read.
"""

import numpy as np

from tillroll.llm.arrays import positions_in_runs, mix64

_BITS_PER_INSERTION = 12
_BITS_SET_PER_INSERTION = 5
_PROBE_BATCH_SIZE = 16_000

# Minimum count for each level, growing by a factor of 1.5: 1, 2, 3, 4, 6, 8, 12, 18, ...
_LEVEL_MIN_COUNTS = np.ceil(1.5 ** np.arange(100))

# Estimated count for each level: 0 for level 0, otherwise the geometric mean of its minimum and maximum counts.
LEVEL_COUNT_ESTIMATES = np.concatenate(
    [[0], np.sqrt(_LEVEL_MIN_COUNTS[:-1] * (_LEVEL_MIN_COUNTS[1:] - 1))]
)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(_LEVEL_MIN_COUNTS[:-1], counts, side="right")


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given keys and counts. Keys must be distinct unsigned integers."""
    levels = quantize_counts(counts)
    words = np.zeros(int(levels.sum()) * _BITS_PER_INSERTION // 64 + 64, np.uint64)
    for batch in np.array_split(np.arange(len(keys)), len(keys) // 50_000 + 1):
        insert_levels = positions_in_runs(levels[batch]).astype(np.uint64) + 1
        np.bitwise_or.at(
            words,
            *_get_word_indices_and_masks(
                np.repeat(keys[batch], levels[batch]), insert_levels, len(words)
            ),
        )
    return words


def probe_levels(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up the level of each key. Keys are probed in batches to bound memory usage."""
    return np.concatenate(
        [
            _probe_batch(words, batch)
            for batch in np.array_split(keys, len(keys) // _PROBE_BATCH_SIZE + 1)
        ]
    )


def _probe_batch(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Look up one batch of keys. Most levels are low, so each round probes twice as many for the remaining keys."""
    key_levels = np.zeros(len(keys), np.uint8)
    remaining = np.arange(len(keys))
    start_level = 1
    while len(remaining) and start_level < len(LEVEL_COUNT_ESTIMATES):
        levels = np.arange(
            start_level,
            min(2 * start_level, len(LEVEL_COUNT_ESTIMATES)),
            dtype=np.uint64,
        )
        word_indices, masks = _get_word_indices_and_masks(
            keys[remaining], levels[:, None], len(words)
        )
        consecutive_hits = np.logical_and.accumulate(
            words[word_indices] & masks == masks
        )
        key_levels[remaining] += consecutive_hits.sum(axis=0, dtype=np.uint8)
        remaining = remaining[consecutive_hits[-1]]
        start_level = 2 * start_level
    return key_levels


def _get_word_indices_and_masks(
    keys: np.ndarray, levels: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each (key, level) pair in a filter of `num_words` words."""
    hashes = mix64(keys + levels * 0x9E3779B97F4A7C15)
    masks = np.zeros_like(hashes)
    for bit in range(_BITS_SET_PER_INSERTION):
        masks |= np.uint64(1) << ((hashes >> (6 * bit)) & 63)
    return (((hashes >> 32) * num_words) >> 32).view(np.int64), masks
