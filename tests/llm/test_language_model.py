"""Tests for the Bloom filter language model, validated against exact counts."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    tokenize_ascii,
    create_documents_df,
    make_document_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows
from tillroll.llm.count_filter import (
    LEVEL_COUNT_ESTIMATES,
    build_filter,
    quantize_counts,
    probe_levels,
)
from tillroll.llm.language_model import score_texts, train_language_model
from tillroll.session import using_settings


def walk(seed, count=40):
    """Generate text from a Markov chain in which each word has only three possible successors."""
    rng, word_id = random.Random(seed), 0
    return " ".join(
        f"W{(word_id := (3 * word_id + rng.randrange(3)) % 101)}" for _ in range(count)
    )


TRAINING_DOCUMENTS = (
    make_document_rows(map(walk, range(200))) + EDGE_CASE_DOCUMENTS[:-1]
)
SCORING_DOCUMENTS = (
    make_document_rows([walk(0), walk(1000), "unknown w1"]) + EDGE_CASE_DOCUMENTS
)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        with_conflicting_columns(create_documents_df(spark, TRAINING_DOCUMENTS)),
        order=3,
        shard_grams=3000,
    )


@pytest.mark.parametrize("kind", [np.uint32, np.uint64])
def test_filter_never_underestimates_and_rarely_overestimates(kind):
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(
        np.iinfo(kind).max + 1, size=(2, 100_000), dtype=kind
    )
    counts = rng.zipf(2, len(keys))
    counts[0] = 10**15
    bloom_filter = build_filter(keys, counts)
    level_errors = probe_levels(bloom_filter, keys) - quantize_counts(counts)
    assert level_errors.min() == 0 and np.mean(level_errors > 0) < 0.02
    assert np.mean(probe_levels(bloom_filter, absent_keys) > 0) < 0.02
    assert np.allclose(
        LEVEL_COUNT_ESTIMATES[quantize_counts(counts)], counts, rtol=0.23
    )


def test_probing_many_frequent_keys_uses_bounded_memory():
    keys = np.arange(100, dtype=np.uint32)
    bloom_filter = build_filter(keys, np.full(len(keys), 10**6))
    query_keys = np.tile(keys, 5_000)
    tracemalloc.start()
    try:
        assert probe_levels(bloom_filter, query_keys).min() == quantize_counts(10**6)
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()


def test_token_counts_and_base_scores_are_exact(spark, model):
    counts = Counter(
        token
        for _, text, _ in TRAINING_DOCUMENTS
        for token in [*tokenize_ascii(text), None]
    )
    unigram_mass = counts.total() + 0.5 * (len(counts) + 1)

    def build_expected_row(doc_id, text, source):
        token_counts = [counts[token] for token in [*tokenize_ascii(text), None]]
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            math.fsum(
                math.log10((count + 0.5) / unigram_mass) for count in token_counts
            ),
        )

    assert model.train_tokens == counts.total()
    scored_df = score_texts(
        with_conflicting_columns(create_documents_df(spark, SCORING_DOCUMENTS)), model
    )
    assert_rows_equal(
        scored_df.drop("score"), [build_expected_row(*row) for row in SCORING_DOCUMENTS]
    )


def test_scores_approximate_exact_model_and_prefer_correct_word_order(spark, model):
    def tokenize_with_boundaries(text):
        return ("start", *tokenize_ascii(text), "end")

    def compute_exact_score(text):
        tokens = tokenize_with_boundaries(text)
        score = 0.0
        for stop in range(2, len(tokens) + 1):
            probability = (counts[tokens[stop - 1 : stop]] + 0.5) / model.unigram_mass
            for start in range(stop - 2, max(stop - 4, -1), -1):
                prior = 10 * max(counts[tokens[start : stop - 1]], 1) ** 0.7
                probability = (counts[tokens[start:stop]] + prior * probability) / (
                    counts[tokens[start : stop - 1]] + prior
                )
            score += math.log10(probability)
        return score

    sequences = [tokenize_with_boundaries(text) for _, text, _ in TRAINING_DOCUMENTS]
    counts = Counter(
        sequence[i : i + n]
        for sequence in sequences
        for n in (1, 2, 3)
        for i in range(len(sequence) - n + 1)
    )
    held_out_texts = [walk(2000, 300), " ".join(reversed(walk(2000, 300).split()))]
    forward, backward = (
        score_texts(
            create_documents_df(spark, make_document_rows(held_out_texts)), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [forward.score, backward.score] == pytest.approx(
        [compute_exact_score(text) for text in held_out_texts], rel=0.03
    )
    assert backward.score < forward.base_score < forward.score


@pytest.mark.usefixtures("as_if_large")
def test_scores_match_when_model_is_too_large_to_broadcast(spark, model):
    df = create_documents_df(spark, SCORING_DOCUMENTS).repartition(3)
    assert_rows_equal(
        score_texts(df, model, broadcast_bytes=0, broadcast_tokens=20),
        collect_rows(score_texts(df, model)),
    )


@pytest.mark.usefixtures("as_if_large")
def test_scores_match_when_most_shards_are_empty_and_lookups_span_batches(spark):
    sparse_model = train_language_model(
        create_documents_df(spark, make_document_rows(["w1 w3 w9"] * 20)), shard_grams=1
    )
    assert sparse_model.filters.count() < sparse_model.shards / 10
    df = create_documents_df(
        spark, make_document_rows([f"w1 w3 w9 {walk(seed)}" for seed in range(8)])
    ).repartition(5)
    with using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert_rows_equal(
            score_texts(df, sparse_model, broadcast_bytes=0),
            collect_rows(score_texts(df, sparse_model)),
        )


@pytest.mark.parametrize("broadcast_bytes", [0, -1])
def test_handles_empty_tables(spark, broadcast_bytes):
    empty_model = train_language_model(create_documents_df(spark, []))
    assert_rows_equal(
        score_texts(
            create_documents_df(spark, make_document_rows(["a b"])),
            empty_model,
            broadcast_bytes,
        ),
        [(0, 3, 0, 0.0, 0.0)],
    )
    assert score_texts(
        create_documents_df(spark, []), empty_model, broadcast_bytes
    ).isEmpty()
