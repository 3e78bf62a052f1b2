"""Score text quality with a byte-level convolutional network (`byte_network`).

The network is trained on a bounded sample of labelled rows. Its few thousand weights are serialized with each task, so
scoring is a single pass over every byte of every text, with no shuffle.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillroll.llm.arrays import encode_utf8, sizes_to_offsets, per_text
from tillroll.llm.byte_network import CHUNK_BYTES, ByteNetwork, Chunks, train_network
from tillroll.llm.rows import (
    expand_struct,
    sample_labelled_examples,
    with_struct_fields,
)

THRESHOLD = 0.5


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_chunks_per_example: int = 12,
    steps: int = 300,
    seed: int = 0,
) -> ByteNetwork:
    """Train a network on up to `max_examples` documents that have a `quality` of 0 or 1 in `labels`.

    Each example contributes up to `max_chunks_per_example` chunks spread across its text, which also bounds the sample
    size in bytes. Null ids and labels are ignored. Duplicate ids or texts count once, as positive if any of their
    labels is positive. With no examples, the network scores every text 0.5.
    """

    def chunk_texts(texts: pa.Array) -> list[pa.Array]:
        chunks = Chunks.of(encode_utf8(texts), max_chunks_per_example)
        return [
            pa.ListArray.from_arrays(
                sizes_to_offsets(chunks.counts) * CHUNK_BYTES, chunks.data.ravel()
            )
        ]

    examples = sample_labelled_examples(documents, labels, "quality", max_examples)
    sample = examples.select(
        "doc_id",
        "label",
        expand_struct(per_text(chunk_texts, "symbols array<smallint>")),
    )
    sample = sample.toArrow().sort_by("doc_id")
    chunk_data = pc.list_flatten(sample["symbols"]).to_numpy().reshape(-1, CHUNK_BYTES)
    chunk_counts = pc.list_value_length(sample["symbols"]).to_numpy() // CHUNK_BYTES
    return train_network(
        Chunks(chunk_data, chunk_counts), sample["label"].to_numpy(), steps, seed
    )


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add a `score` column with the probability that the row's full `text` is high quality.

    Null text is scored as empty text, which is one chunk of padding. Rows with null or duplicate ids are scored like
    any other, and empty input returns no rows. An existing `score` column is overwritten.
    """
    scores = per_text(
        lambda texts: [network.probabilities(Chunks.of(encode_utf8(texts)))],
        "score double",
    )
    return with_struct_fields(documents, scores)
