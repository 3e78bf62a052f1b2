"""Tests for near-duplicate detection, validated against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    tokenize_ascii,
    make_large_documents,
    create_documents_df,
    replace_words,
    get_component_ids,
    make_document_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, counting_rows
from tillroll.llm.min_max_hash import MinMaxHash
from tillroll.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tillroll.scratch import materialize
from tillroll.session import using_settings

HASHING = MinMaxHash(shingle_words=3, threshold=0.85)


def shingles(text):
    words = tokenize_ascii(text)
    return {
        tuple(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    }


def test_min_and_max_hash_match_rates_approximate_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(2**64, size=(100, 100), dtype=np.uint64)
    matches = HASHING.signatures(hashes[:, :80]) == HASHING.signatures(hashes[:, 20:])
    assert matches.shape[1] == HASHING.bands * HASHING.band_permutations
    assert matches.mean(axis=(0, 1)) == pytest.approx([0.6, 0.6], abs=0.02)


@pytest.mark.usefixtures("as_if_large")
def test_small_blocks_match_brute_force_for_sparse_groups_chains_and_threshold_pairs(
    spark,
):
    texts = (
        [replace_words(prose(1, 100), seed % 7, seed) for seed in range(120)]
        + [prose(2)] * 30
        + [prose(3)]
    )
    for seed in range(25):
        texts.append(replace_words(texts[-1], 1, 1000 + seed))
    texts += [
        prose(4, 22),
        prose(4, 19),
        prose(5, 22),
        prose(5, 18),
        "a b",
        "A\tb ",
        "a b c",
        "É",
        "é",
        "",
        "",
        None,
    ]
    random.Random(0).shuffle(texts)

    doc_shingles = list(enumerate(map(shingles, texts)))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(doc_shingles, 2)
        if a and 100 * len(a & b) >= 85 * len(a | b)
    ]
    component_ids = get_component_ids(range(len(texts)), edges)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, make_document_rows(texts)), HASHING, block_texts=8
    )
    assert_rows_equal(
        groups_df,
        [
            (
                doc_id,
                len(shingle_set),
                component_ids[doc_id],
                component_ids[doc_id] == doc_id,
            )
            for doc_id, shingle_set in doc_shingles
        ],
    )


def test_shuffle_volume_is_linear_for_large_dense_group(spark):
    docs_df = create_documents_df(
        spark, make_document_rows(f"{prose(1)} {i}" for i in range(3000))
    )
    with counting_rows(spark) as metrics:
        assert_rows_equal(
            near_duplicate_groups(docs_df, HASHING, block_texts=16)
            .select("component_id")
            .distinct(),
            [(0,)],
        )
    assert metrics["shuffled"] < 3000 * 5 * HASHING.bands


def test_text_batch_memory_is_bounded(spark):
    class SizeLimitedMinMaxHash(MinMaxHash):
        def shingle_sets(self, texts):
            if texts.get_total_buffer_size() > 3 << 20:
                raise MemoryError(f"A batch of {texts.get_total_buffer_size()} bytes")
            return super().shingle_sets(texts)

    # Synthetic near-duplicate pairs, padded with spaces to 12 MB in total.
    texts = (f"{prose(i // 2)} {i}".ljust(100_000) for i in range(120))
    with using_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        groups_df = near_duplicate_groups(
            create_documents_df(spark, make_document_rows(texts)).coalesce(1),
            SizeLimitedMinMaxHash(),
        )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"), [(i, i - i % 2) for i in range(120)]
    )


def test_small_results_from_many_tasks_are_written_to_few_files(spark, monkeypatch):
    def materialize_and_count_files(df):
        materialized_df = materialize(df)
        file_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    file_counts = []
    texts = (f"{prose(i // 2)} {i}" for i in range(200))
    monkeypatch.setattr("tillroll.llm.rows.materialize", materialize_and_count_files)
    with using_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        groups_df = near_duplicate_groups(
            create_documents_df(spark, make_document_rows(texts)).coalesce(1), HASHING
        )
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"), [(i, i - i % 2) for i in range(200)]
    )
    assert max(file_counts) <= 4


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                *EDGE_CASE_DOCUMENTS,
                (7, replace_words(LONG_TEXT, 100, 0), "a"),
                (2, "", None),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [row for row in EDGE_CASE_DOCUMENTS if row[1] != prose(5)] + [
        (5, prose(5), "b"),
        (2, "", None),
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "source"), expected)


@pytest.mark.usefixtures("as_if_large")
def test_texts_without_duplicates_are_not_shuffled(spark):
    retained_rows = [
        (1, prose(1), "a"),
        (None, prose(2), "b"),
        (2, None, None),
        (2, None, None),
        *make_large_documents(),
    ]
    duplicate_rows = [
        (1, prose(1), "a"),
        (None, f"{prose(1)} more", "b"),
        (None, prose(2), "b"),
        (3, prose(1), None),
    ]
    docs_df = create_documents_df(spark, retained_rows + duplicate_rows)
    with counting_rows(spark) as metrics:
        assert_rows_equal(drop_near_duplicates(docs_df), retained_rows)
    assert 0 < metrics["shuffled_bytes"] < 1_500_000


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
