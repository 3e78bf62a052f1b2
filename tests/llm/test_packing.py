"""Tests for best-fit sequence packing: hand-computed placements and the text-to-sequence round trip."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_rows
from tillroll.errors import JobError
from tillroll.llm.packing import (
    SequenceLengths,
    pack_best_fit,
    pack_documents,
    with_tokens,
)
from tillroll.llm.tokenizer import token_count, token_ids

# The cost per token is lowest at sequence length 20.
LENGTHS = SequenceLengths((10, 20, 40), overhead=4, attention_parity=100)


def run_packing(spark, sizes, **options):
    docs_df = create_documents_df(
        spark, make_document_rows("x" * size for size in sizes)
    )
    return pack_documents(docs_df, F.length("text"), LENGTHS, **options)


def test_new_sequence_uses_lowest_cost_length_that_fits():
    assert [LENGTHS.to_open(size) for size in (1, 20, 21)] == [20, 20, 40]


def test_best_fit_minimizes_remaining_capacity_across_sequence_lengths():
    assert pack_best_fit([30, 14, 13, 6, 8, 7, 3], LENGTHS) == [0, 1, 2, 1, 0, 2, 3]


def test_splits_only_long_documents_and_shrinks_sequences_to_fit(spark):
    actual = [
        (
            row.capacity,
            [(piece.doc_id, piece.start, piece.length) for piece in row.pieces],
        )
        for row in run_packing(spark, [70, 14, 9, 7]).orderBy("sequence_id").collect()
    ]
    assert actual == [
        (40, [(0, 0, 40)]),
        (40, [(0, 40, 30), (2, 0, 9)]),
        (20, [(1, 0, 14)]),
        (10, [(3, 0, 7)]),
    ]


def test_sharding_preserves_tokens_limits_padding_and_balances_duplicate_rows(spark):
    rng = random.Random(1)
    rows = (
        make_document_rows("x" * rng.randrange(100) for _ in range(1000))
        + [(None, "seven x", "a")] * 1000
    )
    first, second = (
        pack_documents(
            create_documents_df(spark, rows).repartition(num_partitions),
            F.length("text"),
            LENGTHS,
            300,
        ).collect()
        for num_partitions in (1, 5)
    )
    assert sorted(first) == sorted(second)
    assert len({row.sequence_id for row in first}) == len(first)
    assert all(
        row.n_tokens == sum(piece.length for piece in row.pieces) <= row.capacity
        for row in first
    )
    total_tokens = sum(len(text) for _, text, _ in rows)
    assert (
        total_tokens
        == sum(row.n_tokens for row in first)
        > 0.9 * sum(row.capacity for row in first)
    )
    assert (
        max(
            Counter(row.sequence_id >> 32 for row in first for _ in row.pieces).values()
        )
        < 400
    )


def test_edge_case_tokens_round_trip_through_packing(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    sequences = with_tokens(
        pack_documents(docs_df, token_count()), docs_df, token_ids(), padding=-1
    ).collect()
    spans_by_doc = {}
    for sequence in sequences:
        assert sequence.tokens[sequence.n_tokens :] == [-1] * (
            sequence.capacity - sequence.n_tokens
        )
        tokens = iter(sequence.tokens)
        for *doc_key, start, length in sequence.pieces:
            spans_by_doc.setdefault(tuple(doc_key), {})[start] = tuple(
                next(tokens) for _ in range(length)
            )
    reconstructed = Counter(
        (key[0], sum((spans[start] for start in sorted(spans)), ()))
        for key, spans in spans_by_doc.items()
    )
    assert reconstructed == Counter(
        (doc_id, tuple(ids))
        for doc_id, ids in collect_rows(docs_df.select("doc_id", token_ids()))
        if ids
    )


def test_tokenization_follows_vocabulary_for_any_text_length(spark):
    texts = [
        "Hello world",
        "<|endoftext|>",
        " " + prose(1),
        (" " + prose(1)) * 100,
        " " * 200_000,
        "ab" * 100_000,
    ]
    encoded = (
        create_documents_df(spark, make_document_rows(texts))
        .select(token_ids())
        .collect()
    )
    hello_ids, special_ids, single_ids, repeated_ids, *long_runs = (
        row[0] for row in encoded
    )
    assert hello_ids == [15496, 995, 50256]
    assert special_ids.count(50256) == 1
    assert repeated_ids[:-1] == single_ids[:-1] * 100
    assert all(long_runs)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(create_documents_df(spark, []), token_count()).isEmpty()


def test_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(JobError, match="TOKENIZER_DIR"):
        token_count()
