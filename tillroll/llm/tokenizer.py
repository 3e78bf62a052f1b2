"""Text tokenization with a public byte-level BPE vocabulary, loaded from a tiktoken ranks file."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.errors import JobError
from tillroll.llm.arrays import sanitize_text

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# The pre-tokenization pattern that these vocabularies expect before BPE merges are applied.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# BPE merging is quadratic in the length of an unbroken run, so texts are encoded in chunks. Chunks end at the end of a
# word, which no token can span; only a run of 10,000 characters with no word ending is split at the length limit.
_CHUNK_PATTERN = re.compile(r".{1,10000}+\Z|.{0,9999}\S(?=[ \n])|.{1,10000}", re.DOTALL)


def token_ids(text_column: str = "text", vocabulary_path: str | None = None) -> Column:
    """Return the text's token ids plus an end-of-text token. Null and empty texts have no tokens.

    The end-of-text id follows the vocabulary's last id. The vocabulary defaults to `DEFAULT_VOCABULARY` in the
    TOKENIZER_DIR directory. Only the machine that builds the query needs the file.
    """
    return _make_encode_udf(lambda tokens: tokens, "array<int>", vocabulary_path)(
        sanitize_text(text_column)
    )


def token_count(
    text_column: str = "text", vocabulary_path: str | None = None
) -> Column:
    """Return the number of tokens that `token_ids` produces."""
    return _make_encode_udf(len, "bigint", vocabulary_path)(sanitize_text(text_column))


def _make_encode_udf(
    postprocess: Callable[[np.ndarray], object],
    return_type: str,
    vocabulary_path: str | None,
) -> Callable[..., Column]:
    vocab_bytes = _resolve_vocabulary_path(vocabulary_path).read_bytes()

    @F.arrow_udf(return_type)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocab_bytes.splitlines())
        }
        encoder = tiktoken.Encoding(
            "listed", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for texts in batches:
            yield pa.array(
                [postprocess(_encode_text(encoder, text.as_py())) for text in texts]
            )

    return encode


def _encode_text(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    encoded_chunks = [
        encoder.encode_to_numpy(chunk, disallowed_special=())
        for chunk in _CHUNK_PATTERN.findall(text)
    ]
    return np.concatenate([*encoded_chunks, [encoder.n_vocab] * bool(text)]).astype(
        np.int32
    )


def _resolve_vocabulary_path(vocabulary_path: str | None) -> Path:
    if vocabulary_path:
        return Path(vocabulary_path)
    if "TOKENIZER_DIR" not in os.environ:
        raise JobError(
            f"Name a vocabulary file, or set TOKENIZER_DIR to the folder that holds {DEFAULT_VOCABULARY}."
        )
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
