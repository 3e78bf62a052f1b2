"""Tests for the byte-level network: gradients, chunking and held-out accuracy. Low-quality texts are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    make_document_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from tillroll.llm.byte_network import CHUNK_BYTES, ByteNetwork, Chunks
from tillroll.llm.quality import THRESHOLD, score_quality, train_quality_model


def text_of(seed):
    """Generate a sample text. Every fourth seed produces one of three low-quality variants."""
    text = prose(seed, 20 + seed % 150)
    low_quality_variants = (
        text.upper().replace(" ", "!! "),
        text.replace(" ", " ### "),
        f"{text.split()[0]} " * 80,
    )
    return text if seed % 4 else low_quality_variants[seed % 3]


@pytest.fixture(scope="module")
def network(spark):
    labels = [(doc_id, int(doc_id % 4 > 0), None) for doc_id in range(200)] + [
        (None, 1, 1),
        (0, None, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_document_rows(map(text_of, range(200))))
    )
    return train_quality_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels), max_examples=160, steps=120
    )


def test_gradients_match_finite_differences():
    def compute_loss(network):
        probabilities = network.probabilities(chunks)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    rng = np.random.default_rng(0)
    chunks = Chunks.of([prose(1).encode(), b"", b"short one"])
    labels = np.array([True, False, True])
    network = ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteNetwork.untrained(rng))
    )
    for name, gradient in network.gradients(chunks, labels)._asdict().items():
        step = rng.normal(0, 1e-7, gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                network._replace(**{name: getattr(network, name) + sign * step})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


@pytest.mark.parametrize("size", [CHUNK_BYTES, CHUNK_BYTES + 1, 2 * CHUNK_BYTES, 5000])
def test_every_byte_window_is_contained_in_a_chunk(size):
    text = np.random.default_rng(size).bytes(size)
    chunks = [chunk.astype(np.uint8).tobytes() for chunk in Chunks.of([text]).data]
    assert all(
        any(text[start : start + 8] in chunk for chunk in chunks)
        for start in range(size)
    )


def test_classifies_held_out_texts_accurately(spark, network):
    scored_rows = score_quality(
        create_documents_df(spark, make_document_rows(map(text_of, range(1000, 1300)))),
        network,
    ).collect()
    assert (
        np.mean(
            [(row.score >= THRESHOLD) == (row.doc_id % 4 > 0) for row in scored_rows]
        )
        > 0.98
    )


def test_low_quality_suffix_lowers_score_of_long_text(network):
    clean_score, corrupted_score = network.probabilities(
        Chunks.of([(prose(1, 9000) + suffix).encode() for suffix in ("", text_of(0))])
    )
    assert THRESHOLD < clean_score > corrupted_score


def test_scores_edge_case_documents(spark, network):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    scored_df = score_quality(docs_df, network)
    assert scored_df.columns == docs_df.columns
    assert_rows_equal(
        scored_df.where("score BETWEEN 0 AND 1").select("doc_id", "text", "source"),
        EDGE_CASE_DOCUMENTS,
    )
    scores = dict(scored_df.select("text", "score").collect())
    assert scores[None] == pytest.approx(scores[""])
    assert score_quality(create_documents_df(spark, []), network).isEmpty()


def test_scores_are_one_half_without_training_examples(spark):
    untrained_model = train_quality_model(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert_rows_equal(
        score_quality(
            create_documents_df(spark, make_document_rows(["a", None])), untrained_model
        ).select("score"),
        [(0.5,)] * 2,
    )
