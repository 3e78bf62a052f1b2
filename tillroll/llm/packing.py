"""Pack documents into training sequences of several permitted lengths using variable-capacity best fit.

A document is split only if it exceeds the maximum sequence length. Pieces are distributed evenly across bounded-size
shards, and each shard is packed with best fit decreasing for variable-sized bins (Crainic et al., 2011). A piece goes
to the open sequence, of any length, that it fits most tightly. If none fits, a new sequence is opened at the length
with the lowest cost per token that can hold it. Finally, each sequence shrinks to the shortest length that fits.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import sizes_to_offsets
from tillroll.llm.rows import materialize_with_cleanup
from tillroll.operators.skew import salted_join

_PIECE_FIELDS = ("doc_id", "text_hash", "copy", "start", "length")


@dataclass(frozen=True)
class SequenceLengths:
    """Permitted sequence lengths and their training cost model, in units of one token's feed-forward compute.

    Each sequence has a fixed `overhead`. Attention cost is quadratic in the length, and equals the feed-forward cost
    at `attention_parity` tokens.
    """

    permitted: Sequence[int] = (512, 1024, 2048, 4096, 8192)
    overhead: float = 128.0
    attention_parity: float = 32768.0

    def __post_init__(self) -> None:
        if not self.permitted or min(self.permitted) < 1:
            raise ValueError(
                f"Sequences need at least one length, and none below 1, not {self.permitted}."
            )

    def cost(self, length: int) -> float:
        return self.overhead + length + length**2 / self.attention_parity

    def to_open(self, num_tokens: int) -> int:
        """Return the length with the lowest cost per token that fits `num_tokens`, preferring the shorter on ties."""
        return min(
            (length for length in sorted(self.permitted) if length >= num_tokens),
            key=lambda n: self.cost(n) / n,
        )

    def downsized(self, token_counts: np.ndarray) -> np.ndarray:
        """Return the shortest, and therefore cheapest, length that fits each token count."""
        lengths = np.sort(self.permitted)
        return lengths[np.searchsorted(lengths, token_counts)]


def pack_documents(
    documents: DataFrame,
    size: Column,
    lengths: SequenceLengths = SequenceLengths(),
    pieces_per_shard: int = 20_000,
) -> DataFrame:
    """Return one row per packed sequence: `sequence_id`, `capacity`, `n_tokens` and its ordered `pieces`.

    `size` is a document's token count, such as `tokenizer.token_count()`. A piece identifies its document by `doc_id`
    and `text_hash`, and spans `length` tokens from the zero-based `start`. Every token of every row is in exactly one
    piece: duplicate rows are each packed and distinguished by `copy`, and null ids are treated like any other. Rows
    with a null or non-positive size produce no pieces, and empty input produces no sequences. Other columns are
    ignored. Ties are broken by id, so the result does not depend on row order or partitioning.
    """
    max_length = max(lengths.permitted)
    doc_sizes = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        size.cast("bigint").alias("size"),
    )
    doc_sizes = materialize_with_cleanup(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("copies"))
    ).where(F.col("size") > 0)
    spans = doc_sizes.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(max_length)))
    )
    spans = spans.withColumn(
        "length", F.least(F.col("size") - F.col("start"), F.lit(max_length))
    )
    num_shards = math.ceil(
        (spans.agg(F.sum("copies")).first()[0] or 1) / pieces_per_shard
    )

    # Assign a row's copies to shards round-robin, and explode the individual copies only after the shuffle.
    last_copy = F.col("copies") - 1
    sharded = spans.withColumn(
        "turn",
        F.explode(F.sequence(F.lit(0), F.least(last_copy, F.lit(num_shards - 1)))),
    )
    first_shard = F.pmod(F.xxhash64("doc_id", "text_hash", "start"), F.lit(num_shards))
    sharded = sharded.withColumn(
        "shard", (first_shard + F.col("turn")) % num_shards
    ).repartition("shard")
    pieces = sharded.withColumn(
        "copy", F.explode(F.sequence("turn", last_copy, F.lit(num_shards)))
    ).select("shard", *_PIECE_FIELDS)

    piece_type = pieces.select(*_PIECE_FIELDS).schema.simpleString()
    schema = f"sequence_id bigint, capacity bigint, n_tokens bigint, pieces array<{piece_type}>"
    return pieces.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(shard, lengths), schema
    )


def with_tokens(
    sequences: DataFrame, documents: DataFrame, tokens: Column, padding: int
) -> DataFrame:
    """Add `tokens` to the sequences from `pack_documents`, padded to capacity with the `padding` token.

    `tokens` must be the array whose size was used for packing, such as `tokenizer.token_ids()`.
    """
    join_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")
    doc_tokens = documents.select(join_key, tokens.alias("tokens")).dropDuplicates(
        ["key"]
    )
    pieces = sequences.select(
        "sequence_id", F.posexplode("pieces").alias("place", "piece")
    )
    pieces = salted_join(
        pieces.withColumn("key", F.struct("piece.doc_id", "piece.text_hash")),
        doc_tokens,
        "key",
    )
    token_slice = F.slice(
        "tokens",
        F.col("piece.start").cast("int") + 1,
        F.col("piece.length").cast("int"),
    )
    piece_tokens = pieces.select(
        "sequence_id", F.struct("place", token_slice.alias("tokens")).alias("part")
    )
    sequence_tokens = piece_tokens.groupBy("sequence_id").agg(
        F.flatten(F.sort_array(F.collect_list("part"))["tokens"]).alias("tokens")
    )
    pad_tokens = F.array_repeat(
        F.lit(padding), (F.col("capacity") - F.col("n_tokens")).cast("int")
    )
    return (
        sequences.drop("tokens")
        .join(sequence_tokens, "sequence_id")
        .withColumn("tokens", F.concat("tokens", pad_tokens))
    )


def pack_best_fit(sizes: Sequence[int], lengths: SequenceLengths) -> list[int]:
    """Pack pieces in the given order using best fit, and return each piece's sequence index."""
    open_bins: list[tuple[int, int]] = []
    assignments, num_sequences = [], 0
    for size in sizes:
        best_fit_idx = bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, sequence_id = open_bins.pop(best_fit_idx)
        else:
            free_space = lengths.to_open(size)
            sequence_id = num_sequences
            num_sequences += 1
        if free_space > size:
            insort(open_bins, (free_space - size, sequence_id))
        assignments.append(sequence_id)
    return assignments


def _pack_shard(shard: pa.Table, lengths: SequenceLengths) -> pa.Table:
    pieces = shard.select(_PIECE_FIELDS).sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in _PIECE_FIELDS[:-1]),
        ]
    )
    sizes = pieces["length"].to_numpy()
    sequence_ids = np.array(pack_best_fit(sizes.tolist(), lengths))
    token_counts = np.bincount(sequence_ids, sizes).astype(np.int64)
    sorted_pieces = (
        pieces.take(np.argsort(sequence_ids, kind="stable"))
        .to_struct_array()
        .combine_chunks()
    )
    return pa.table(
        {
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + np.arange(len(token_counts)),
            "capacity": lengths.downsized(token_counts),
            "n_tokens": token_counts,
            "pieces": pa.ListArray.from_arrays(
                sizes_to_offsets(np.bincount(sequence_ids)), sorted_pieces
            ),
        }
    )
