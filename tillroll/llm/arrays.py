"""NumPy and Arrow helpers for processing batches of text in Spark tasks."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillroll.session import using_settings

# Process texts in sub-batches of about this size to bound task memory, regardless of the input batch size.
_ARROW_BATCH_BYTES = 2 << 20


def per_text(
    batch_fn: Callable[[pa.Array], Sequence], schema_ddl: str, text_col: str = "text"
) -> Column:
    """Apply `batch_fn` to sub-batches of text to build a struct column. It must return one array per schema field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(columns: Sequence) -> pa.Array:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    @F.arrow_udf(schema)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_struct_array(batch_fn(texts[batch_slice]))
                for batch_slice in pieces(texts)
            ]
        )

    return apply_in_batches(sanitize_text(text_col))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the size of Arrow batches sent to Python, as Spark holds several off-heap copies of each."""
    return using_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_ARROW_BATCH_BYTES)}
    )


def sanitize_text(text_col: str) -> Column:
    """Prepare text for tasks by replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def pieces(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about `_ARROW_BATCH_BYTES` each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy()
    return iter_run_slices((np.cumsum(sizes) - sizes) // _ARROW_BATCH_BYTES)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    return (
        slice(start, stop)
        for start, stop in pairwise([*run_starts(values).tolist(), len(values)])
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_runs(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run, given the run lengths."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words in order, and the word count of each text.

    Texts are tokenized on ASCII whitespace, and only ASCII letters are lowercased.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encode_utf8(encoded.dictionary)),
        np.uint64,
        len(encoded.dictionary),
    )
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_non_empty]
    return hashes[encoded.indices.to_numpy()[is_non_empty]], np.bincount(
        text_indices, minlength=len(texts)
    )


def encode_utf8(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
