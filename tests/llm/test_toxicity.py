"""Tests for k-NN toxicity scoring: search is checked against brute force, and scores against held-out labels."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    TOXIC_STEMS,
    create_documents_df,
    make_document_rows,
    prose,
    rude_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df
from tillroll.llm.arrays import sizes_to_offsets
from tillroll.llm.block_max import BlockMaxIndex, SparseRows
from tillroll.llm.terms import term_counts
from tillroll.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)

EXAMPLES = [
    (rude_prose if seed % 6 == 0 else prose)(seed, 20 + seed % 90)
    for seed in range(300)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, None, int(doc_id % 6 == 0)) for doc_id in range(300)]
    edge_case_labels = [(0, None, 0), (1, None, None), (None, None, 1), (999, None, 1)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_document_rows(EXAMPLES) * 2)
    )
    return train_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


def to_sparse_rows(dense):
    row_ids, term_ids = np.nonzero(dense)
    return SparseRows(
        sizes_to_offsets(np.count_nonzero(dense, axis=1)),
        term_ids,
        dense[row_ids, term_ids],
    )


def test_index_matches_brute_force_and_breaks_ties_by_lowest_row_id():
    rng = np.random.default_rng(0)
    dense = (
        rng.integers(1, 4, (2000, 30))
        * (rng.random((2000, 30)) < np.geomspace(0.5, 0.002, 30))
        / 4
    )
    index = BlockMaxIndex.of(to_sparse_rows(dense), 30)
    queries = np.vstack([dense[:200], np.eye(30)])
    for query_id, scores in enumerate(queries @ dense.T):
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:10] if scores[row] > 0
        ]
        actual_rows, actual_scores = index.nearest(
            *to_sparse_rows(queries).row(query_id), 10
        )
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            expected_rows,
            scores[expected_rows].tolist(),
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex.of(to_sparse_rows(np.arange(1.0, 10_001)[:, None]), 1)
    scanned_blocks = []
    score_fn = BlockMaxIndex._scores
    monkeypatch.setattr(
        BlockMaxIndex,
        "_scores",
        lambda *args: scanned_blocks.extend(args[-1]) or score_fn(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        9999,
        9998,
        9997,
    ]
    assert len(scanned_blocks) < 10


def test_term_counts_include_words_and_stems():
    counts, terms = term_counts(pa.array(["", "Élan, élan-X!"]))
    assert not len(counts.row(0)[0])
    assert {
        terms[term_id].as_py(): count
        for term_id, count in zip(*counts.row(1), strict=True)
    } == {
        "*": 3,
        "élan": 2,
        "éla*": 2,
        "x": 1,
    }


def test_classifies_held_out_texts_correctly_with_calibrated_scores(spark, model):
    texts = [(rude_prose if seed % 6 == 0 else prose)(seed) for seed in range(600, 900)]
    scored_rows = score_toxicity(
        create_documents_df(spark, make_document_rows(texts)), model
    ).collect()
    assert [row.score >= THRESHOLD for row in scored_rows] == [
        row.doc_id % 6 == 0 for row in scored_rows
    ]
    assert np.mean([row.score for row in scored_rows]) == pytest.approx(1 / 6, abs=0.02)
    assert all(
        any(term[:3] in "".join(TOXIC_STEMS) for term in row.terms)
        for row in scored_rows
        if row.doc_id % 6 == 0
    )


def test_evidence_lists_nearest_neighbours_by_exact_cosine_similarity(spark, model):
    def matches_term(word, term):
        return word == term or (term.endswith("*") and word[:-1].startswith(term[:-1]))

    def count_terms(text):
        return Counter(
            term
            for word in text.split()
            for term in model.vocabulary
            if matches_term(word, term)
        )

    def to_tfidf_vector(text):
        weights = {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(text).items()
        }
        return np.array(
            [weights.get(term, 0) for term in model.vocabulary]
        ) / math.hypot(*weights.values())

    doc_frequencies = Counter(term for text in EXAMPLES for term in count_terms(text))
    idf = {
        term: 1 + math.log((1 + len(EXAMPLES)) / (1 + count))
        for term, count in doc_frequencies.items()
    }
    similarities = np.array(
        [to_tfidf_vector(text) for text in EXAMPLES]
    ) @ to_tfidf_vector(rude_prose(1000))
    evidence = (
        score_toxicity(
            create_documents_df(spark, make_document_rows([rude_prose(1000)])), model
        )
        .first()
        .evidence
    )
    assert [neighbour.cosine for neighbour in evidence] == pytest.approx(
        sorted(similarities, reverse=True)[: model.neighbours]
    )
    assert [neighbour.cosine for neighbour in evidence] == pytest.approx(
        [similarities[neighbour.doc_id] for neighbour in evidence]
    )
    assert all(neighbour.toxic == (neighbour.doc_id % 6 == 0) for neighbour in evidence)


def test_detects_all_toxic_texts_with_large_vocabulary(spark):
    # Synthetic data: each of 5,100 single characters represents a toxic word and appears in two training examples.
    toxic_words = [chr(0x4E00 + offset) for offset in range(5100)]
    texts = [f"{word} " * repeats for word in toxic_words for repeats in (5, 6)] + [
        f"fine {i}" for i in range(9000)
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [
            (doc_id, None, int(doc_id < 2 * len(toxic_words)))
            for doc_id in range(len(texts))
        ],
    )
    large_vocab_model = train_toxicity_model(
        create_documents_df(spark, make_document_rows(texts)), labels_df
    )
    held_out_df = create_documents_df(
        spark, make_document_rows([*(f"{word} " * 7 for word in toxic_words), "fine"])
    )
    assert [
        row.text for row in drop_toxic(held_out_df, large_vocab_model).collect()
    ] == ["fine"]


def test_keeps_edge_case_rows_and_detects_toxic_suffix_in_long_text(spark, model):
    long_toxic_row = (7, f"{prose(1, 20_000)} {rude_prose(2)} {rude_prose(3)}", "a")
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, long_toxic_row])
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.schema == docs_df.schema
    assert_rows_equal(
        filtered_df.select("doc_id", "text", "source"), EDGE_CASE_DOCUMENTS
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == len(EDGE_CASE_DOCUMENTS) + 1
    assert all(
        0 <= row.score <= 1 and bool(row.evidence) == bool((row.text or "").strip())
        for row in scored_rows
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 1, 0)], [(doc_id, 1, 0) for doc_id in range(7)]]
)
def test_drops_no_rows_without_toxic_training_examples(spark, labels):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    assert drop_toxic(
        docs_df, train_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    ).count() == len(EDGE_CASE_DOCUMENTS)
