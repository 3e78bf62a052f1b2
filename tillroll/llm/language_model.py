"""Score texts with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

All training n-grams are counted, with no pruning. The filter is sharded by n-gram hash, the shard count scales with
corpus size, and each shard is aggregated and built by one task. A filter within the size limit is broadcast, so scoring
shuffles no text. For a larger filter, lookups are shuffled to the shards instead, with identical results.

The model also keeps exact token counts for a unigram base score. A bounded number of the most frequent tokens are
broadcast, and the rest are joined. Tokens are identified by 64-bit hashes. For the filter, the upper half of an
n-gram's hash selects the shard and only the lower half is shuffled; see `_to_shard_local_keys`.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    sizes_to_offsets,
    pieces,
    run_starts,
    iter_run_slices,
    sanitize_text,
)
from tillroll.llm.count_filter import LEVEL_COUNT_ESTIMATES, build_filter, probe_levels
from tillroll.llm.ngrams import Tokens, iter_shard_slices, get_shard_ids
from tillroll.llm.rows import materialize_with_cleanup
from tillroll.operators.skew import salted_join
from tillroll.scratch import keeping_only_result
from tillroll.session import get_shuffle_partitions, using_settings

# Maps n-gram keys, sorted ascending, to their quantized count levels.
_Probe = Callable[[np.ndarray], np.ndarray]
_Scorer = Callable[[pa.RecordBatch, _Probe], pa.RecordBatch]

_MAX_BUFFERED_NGRAMS = 4_000_000
_SCORED_SCHEMA = "doc_id bigint, n_tokens bigint, score double, known bigint, gain double, rare array<bigint>"


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` holds the `count` per `token`; `filters` holds the filter `words` per `shard`."""

    order: int
    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    filters: DataFrame
    shards: int

    @property
    def unigram_mass(self) -> float:
        """The total token count, with add-0.5 smoothing over the vocabulary and the unknown token."""
        return self.train_tokens + 0.5 * (self.distinct_tokens + 1)


def train_language_model(
    documents: DataFrame, order: int = 2, shard_grams: int = 4_000_000
) -> LanguageModel:
    """Train a model by counting the n-grams in `text`, with about `shard_grams` occurrences per shard.

    Each text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Null text is treated as
    empty, and duplicate rows are counted each time. Empty input yields a model with an empty vocabulary.
    """
    if order < 1:
        raise ValueError(f"The order must be at least 1, not {order}.")
    texts = documents.select(sanitize_text("text").alias("text"))
    token_counts = _map_text_batches(texts, _count_tokens, "token bigint, count bigint")
    vocabulary = _store_in_small_batches(
        token_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()

    num_shards = num_tokens * order // shard_grams + 1
    counts_schema = "shard bigint, keys binary, counts binary"
    ngram_counts = _map_text_batches(
        texts, lambda piece: _count_ngrams(piece, order, num_shards), counts_schema
    )
    filters = _store_in_small_batches(
        ngram_counts.groupBy("shard").applyInArrow(
            _build_shard, "shard bigint, size bigint, words binary"
        )
    )
    return LanguageModel(order, vocabulary, num_tokens, vocab_size, filters, num_shards)


@keeping_only_result
def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    broadcast_bytes: int = 128 << 20,
    broadcast_tokens: int = 500_000,
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` and `score` for each row.

    `score` is the log10 probability of the whole text under the n-gram model. `base_score` uses exact unigram counts
    with add-0.5 smoothing instead. Null or empty text is scored as just the end token. Ids are integers used only as
    labels, so null and duplicate ids are kept. Other columns are ignored, and empty input yields no rows. The two
    broadcast limits do not affect the results.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    top_tokens, gains = _get_top_tokens(model.vocabulary, broadcast_tokens)
    scorer = _make_scorer(model.order, model.unigram_mass, top_tokens, gains)
    can_broadcast = (
        model.filters.agg(F.sum("size")).first()[0] or 0
    ) <= broadcast_bytes
    scored = (_score_with_broadcast if can_broadcast else _score_with_shuffle)(
        texts, model, scorer
    )
    if len(top_tokens) < model.distinct_tokens:
        scored = _add_rare_token_scores(scored, model.vocabulary)
    base_score = F.col("gain") + F.col("n_tokens") * math.log10(
        0.5 / model.unigram_mass
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        F.col("known").alias("n_known"),
        base_score.alias("base_score"),
        "score",
    )


def _store_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize using small Arrow batches. Each batch is held in several buffers, and the filter needs the memory."""
    with using_settings(
        df.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "3900k"}
    ):
        return materialize_with_cleanup(df)


def _store_with_row_ids(df: DataFrame) -> DataFrame:
    return _store_in_small_batches(
        df.withColumn("row", F.monotonically_increasing_id())
    )


def _map_text_batches(
    texts: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            func(batch[chunk_slice])
            for batch in batches
            for chunk_slice in pieces(batch["text"])
        )

    return texts.mapInArrow(map_chunks, schema)


def _count_tokens(piece: pa.RecordBatch) -> pa.RecordBatch:
    tokens, counts = np.unique(
        Tokens.of(piece["text"]).predicted().view(np.int64), return_counts=True
    )
    return pa.record_batch({"token": tokens, "count": counts})


def _count_ngrams(piece: pa.RecordBatch, order: int, num_shards: int) -> pa.RecordBatch:
    keys, counts = np.unique(Tokens.of(piece["text"]).grams(order), return_counts=True)
    return _partition_by_shard(num_shards, keys, counts=counts.astype(np.uint32))


def _to_shard_local_keys(keys: np.ndarray) -> np.ndarray:
    """Return the lower 32 bits of each key, which identify it within its shard.

    With four million n-grams in a shard, one in a thousand collides with another, and both get their combined count.
    Like the filter's own error, which is ten times as frequent, a collision never causes an underestimate.
    """
    return keys.astype(np.uint32)


def _partition_by_shard(
    num_shards: int, keys: np.ndarray, **extra_arrays: np.ndarray
) -> pa.RecordBatch:
    """Return one row per shard, with its slice of the sorted `keys` and of any extra arrays packed as raw bytes."""
    shard_ids = get_shard_ids(keys, num_shards)
    offsets = np.append(run_starts(shard_ids), len(keys))
    packed = {
        name: _pack_binary(values, offsets)
        for name, values in {"keys": _to_shard_local_keys(keys), **extra_arrays}.items()
    }
    return pa.record_batch({"shard": shard_ids[offsets[:-1]], **packed})


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of `values`, split at `offsets`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _unpack_binary(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def _build_shard(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one shard's filter, merging counts whenever the buffer fills so duplicate n-grams do not accumulate."""
    partial_counts, num_buffered = [], 0
    for batch in batches:
        partial_counts.append(
            (
                _unpack_binary(batch["keys"], np.uint32),
                _unpack_binary(batch["counts"], np.uint32),
            )
        )
        num_buffered += len(partial_counts[-1][0])
        if num_buffered > _MAX_BUFFERED_NGRAMS:
            partial_counts = [_sum_counts_by_key(partial_counts)]
            num_buffered = 0
    words = build_filter(*_sum_counts_by_key(partial_counts))
    yield pa.record_batch(
        {"shard": [key[0].as_py()], "size": [words.nbytes], "words": [words.tobytes()]}
    )


def _sum_counts_by_key(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (keys, counts) array pairs into distinct keys and their total counts."""
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    return keys[sort_indices[starts]], np.add.reduceat(
        counts[sort_indices], starts, dtype=np.int64
    )


def _token_gain() -> Column:
    """Return the base score gain of a token with this `count`, relative to an unknown token."""
    return F.log10(2 * F.col("count") + 1)


def _get_top_tokens(vocabulary: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `limit` of the most frequent tokens, sorted by hash, and their gains."""
    log_count = F.floor(F.log2("count"))
    histogram = sorted(vocabulary.groupBy(log_count).count().collect(), reverse=True)
    num_top_buckets = np.count_nonzero(
        np.cumsum([size for _, size in histogram]) <= limit
    )
    top_tokens = vocabulary.where(
        log_count.isin([bucket for bucket, _ in histogram[:num_top_buckets]])
    )
    top_tokens = (
        top_tokens.select("token", _token_gain().alias("gain"))
        .toArrow()
        .sort_by("token")
    )
    return top_tokens["token"].to_numpy(), top_tokens["gain"].to_numpy()


def _make_scorer(
    order: int, unigram_mass: float, top_tokens: np.ndarray, gains: np.ndarray
) -> _Scorer:
    """Return a function that scores a chunk. Tokens not in `top_tokens` are listed in `rare` and add no gain yet."""
    # Append a maximum-value sentinel so binary search always returns a valid index.
    top_tokens, gains = np.append(top_tokens, np.iinfo(np.int64).max), np.append(
        gains, 0.0
    )

    def score_chunk(piece: pa.RecordBatch, probe: _Probe) -> pa.RecordBatch:
        tokens = Tokens.of(piece["text"])
        keys, inverse_indices = np.unique(
            tokens.grams(order).ravel(), return_inverse=True
        )
        counts = LEVEL_COUNT_ESTIMATES[probe(keys)][inverse_indices].reshape(order, -1)

        target_tokens = tokens.predicted().view(np.int64)
        distinct_tokens, inverse_indices = np.unique(target_tokens, return_inverse=True)
        vocab_indices = np.searchsorted(top_tokens, distinct_tokens)[inverse_indices]
        is_known = top_tokens[vocab_indices] == target_tokens
        return pa.record_batch(
            {
                "doc_id": piece["doc_id"],
                "n_tokens": tokens.sizes - 1,
                "score": tokens.log10_probabilities(counts, unigram_mass),
                "known": tokens.per_text(is_known),
                "gain": tokens.per_text(gains[vocab_indices] * is_known),
                "rare": pa.ListArray.from_arrays(
                    sizes_to_offsets(tokens.per_text(~is_known)),
                    target_tokens[~is_known],
                ),
            }
        )

    return score_chunk


def _score_with_broadcast(
    texts: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    """Broadcast each filter shard and score map-side. Materialize the scores so the broadcasts can be destroyed."""
    broadcast = texts.sparkSession.sparkContext.broadcast
    num_shards = model.shards
    shard_broadcasts = {
        row.shard: broadcast(np.frombuffer(row.words, np.uint64))
        for row in model.filters.toLocalIterator()
    }

    def probe(keys: np.ndarray) -> np.ndarray:
        levels = np.zeros(len(keys), np.uint8)
        for shard_id, shard_slice in iter_shard_slices(keys, num_shards):
            if shard_id in shard_broadcasts:
                levels[shard_slice] = probe_levels(
                    shard_broadcasts[shard_id].value,
                    _to_shard_local_keys(keys[shard_slice]),
                )
        return levels

    with ExitStack() as stack:
        for shard_broadcast in shard_broadcasts.values():
            stack.callback(shard_broadcast.destroy)
        return _store_with_row_ids(
            _map_text_batches(texts, lambda piece: scorer(piece, probe), _SCORED_SCHEMA)
        )


def _score_with_shuffle(
    texts: DataFrame, model: LanguageModel, scorer: _Scorer
) -> DataFrame:
    """Shuffle each chunk's distinct n-grams to their shards, then score the chunk with the returned levels."""
    order, num_shards = model.order, model.shards

    def pack_chunk(piece: pa.RecordBatch) -> pa.RecordBatch:
        list_columns = [
            pa.ListArray.from_arrays([0, len(piece)], column)
            for column in piece.columns
        ]
        return pa.record_batch(list_columns, piece.column_names)

    def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, chunk_texts in zip(
                batch["piece"], batch["text"], strict=True
            ):
                keys = np.sort(Tokens.of(chunk_texts.values).grams(order), axis=None)
                lookups = _partition_by_shard(num_shards, keys[run_starts(keys)])
                yield lookups.append_column("piece", pa.repeat(chunk_id, len(lookups)))

    def score_chunk(chunk_row: pa.Table, lookup_results: pa.Table) -> pa.Table:
        piece = pa.record_batch(
            {name: chunk_row[name][0].values for name in ("doc_id", "text")}
        )
        levels = _unpack_binary(lookup_results.sort_by("shard")["levels"], np.uint8)
        return pa.Table.from_batches([scorer(piece, lambda keys: levels)])

    chunks = _map_text_batches(
        texts, pack_chunk, "doc_id array<bigint>, text array<string>"
    )
    chunks = _store_in_small_batches(
        chunks.withColumn("piece", F.monotonically_increasing_id())
    )
    lookups = chunks.mapInArrow(
        build_lookups, "shard bigint, keys binary, piece bigint"
    )
    shard_inputs = lookups.unionByName(
        model.filters.drop("size"), allowMissingColumns=True
    )
    # Shards are equally sized, so round-robin assignment avoids the skew that hash partitioning would cause.
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    shard_inputs = shard_inputs.repartitionById(
        num_partitions, (F.col("shard") % num_partitions).cast("int")
    )
    shard_inputs = shard_inputs.sortWithinPartitions(
        "shard", F.asc_nulls_first("piece")
    )
    lookup_results = _store_in_small_batches(
        shard_inputs.mapInArrow(
            _process_shard_lookups, "piece bigint, shard bigint, levels binary"
        )
    )
    return _store_with_row_ids(
        chunks.groupBy("piece")
        .cogroup(lookup_results.groupBy("piece"))
        .applyInArrow(score_chunk, _SCORED_SCHEMA)
    )


def _process_shard_lookups(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve lookups from a stream in which each shard's filter row immediately precedes its lookup rows.

    More shards mean fewer keys per lookup, so a batch's lookups for the same shard are probed in a single call.
    """
    current_filter = {}
    empty_filter = np.zeros(1, np.uint64)
    for rows in (
        batch[run]
        for batch in batches
        for run in iter_run_slices(batch["shard"].to_numpy())
    ):
        shard_id = rows["shard"][0].as_py()
        if rows["words"][0].is_valid:
            current_filter = {shard_id: _unpack_binary(rows["words"][:1], np.uint64)}
            rows = rows[1:]
        if len(rows):
            levels = probe_levels(
                current_filter.get(shard_id, empty_filter),
                _unpack_binary(rows["keys"], np.uint32),
            )
            offsets = sizes_to_offsets(
                pc.binary_length(rows["keys"]).to_numpy()
                // np.dtype(np.uint32).itemsize
            )
            yield pa.record_batch(
                {
                    "piece": rows["piece"],
                    "shard": rows["shard"],
                    "levels": _pack_binary(levels, offsets),
                }
            )


def _add_rare_token_scores(scored: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join the `rare` tokens to the vocabulary and add their contributions to `known` and `gain`."""
    matched_tokens = salted_join(
        scored.select("row", F.explode("rare").alias("token")), vocabulary, "token"
    )
    # Sum as decimals so the result does not depend on row order.
    gain = F.sum(_token_gain().cast("decimal(18, 15)")).cast("double")
    rare_totals = matched_tokens.groupBy("row").agg(
        F.count("*").alias("more_known"), gain.alias("more_gain")
    )
    totals = {
        name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
        for name in ("known", "gain")
    }
    return scored.join(rare_totals, "row", "left").withColumns(totals)
