"""Tests for embedding near-deduplication and its index, validated against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.corpus import get_component_ids, with_conflicting_columns
from tests.support import assert_rows_equal, counting_rows
from tillroll.llm.embedding_dedup import CosineSearch, embedding_groups, measure_recall
from tillroll.llm.multi_index import MultiIndex
from tillroll.llm.vector_codes import VectorCodes

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * l2_normalize(
        noise - vectors * (noise * vectors).sum(1, keepdims=True)
    )


def test_nearest_cells_returns_all_cells_sorted_by_distance():
    rng = np.random.default_rng(0)
    vectors = l2_normalize(rng.normal(size=(200, 7)))
    index = MultiIndex.fit(vectors, 5, rng)
    centroids = np.array(
        [[*front, *back] for front in index.front for back in index.back]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        index.nearest_cells(vectors, 99).tolist()
        == np.argsort(distances, axis=1).tolist()
    )


@pytest.mark.parametrize("width", [2, 7, 64, 769])
@pytest.mark.parametrize("cosine", [0.1, 0.95, 1.0])
def test_codes_have_no_false_negatives_at_threshold(width, cosine):
    rng = np.random.default_rng(width)
    vectors = l2_normalize(
        np.vstack(
            [
                rng.normal(size=(300, width)),
                rng.standard_cauchy((300, width)),
                np.eye(width),
            ]
        )
    )
    neighbors = make_vectors_at_cosine(vectors, cosine, rng)
    for quantizer in map(VectorCodes, (vectors.mean(axis=0), vectors[0])):
        assert (
            quantizer.may_be_near(
                quantizer.encode(vectors), quantizer.encode(neighbors), cosine
            )
            .diagonal()
            .all()
        )


@pytest.mark.parametrize("shared_part", [0, 2])
def test_codes_are_compact_and_prune_unrelated_vectors_despite_shared_offset(
    shared_part,
):
    vectors = l2_normalize(
        np.random.default_rng(4).normal(size=(300, 256)) + shared_part
    )
    quantizer = VectorCodes(vectors.mean(axis=0))
    encoded = quantizer.encode(vectors)
    assert len(encoded[0].as_py()) == 256 // 2 + 8
    assert np.array_equal(
        quantizer.may_be_near(encoded, encoded, 0.95), np.eye(300, dtype=bool)
    )
    assert quantizer.may_be_near(encoded[:0], encoded[5:9], 0.95).shape == (0, 4)


def test_finds_only_pairs_above_threshold_while_probing_few_cells(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1200, 32)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:1000], 0.9501, rng),
            make_vectors_at_cosine(base[1000:], 0.9499, rng),
        ]
    )
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    search = CosineSearch(cell_size=8)
    groups_df = embedding_groups(df, search)
    matched_ids = [row.vec_id for row in groups_df.collect() if row.n_links]
    assert all(vec_id % 1200 < 1000 for vec_id in matched_ids)
    assert (
        measure_recall(df, groups_df, search, queries=2400)
        == len(matched_ids) / 2000
        > 0.97
    )
    assert (
        MultiIndex.fit(vectors, 18, rng).probes_for_recall(vectors, 0.95, 0.99, rng)
        < 18**2 / 10
    )


@pytest.mark.usefixtures("as_if_large")
def test_clusters_duplicates_and_chain_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.normal(size=(150, 16)))
    chain = [[math.cos(step / 4), math.sin(step / 4), *[0] * 14] for step in range(12)]
    # A sparse cluster around a dense one, plus two dense clusters that are partially connected to each other.
    centroids = np.vstack(
        [base[[0, 0, 2]], make_vectors_at_cosine(base[[2]], 0.955, rng)]
    ).repeat(60, axis=0)
    clusters = [
        make_vectors_at_cosine(centroids[:60], 0.96, rng),
        make_vectors_at_cosine(centroids[60:], 0.995, rng),
    ]
    vectors = rng.permutation(
        np.vstack([base, *clusters, clusters[1][:9], base[[1] * 40], chain])
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95
    component_ids = get_component_ids(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    search = CosineSearch(target_recall=1, cell_size=32, block_size=25)
    groups_df = embedding_groups(
        spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA), search
    )
    assert_rows_equal(
        groups_df,
        [
            (
                vec_id,
                int(adjacency[vec_id].sum()) - 1,
                component_id,
                vec_id == component_id,
            )
            for vec_id, component_id in component_ids.items()
        ],
    )


def test_shuffle_is_linear_in_dense_cluster_size(spark):
    vectors = make_vectors_at_cosine(
        l2_normalize(np.ones((4000, 8))), 0.999, np.random.default_rng(3)
    )
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    with counting_rows(spark) as metrics:
        groups_df = embedding_groups(df, CosineSearch(block_size=9))
    assert_rows_equal(
        groups_df.select("n_links", "component_id").distinct(), [(3999, 0)]
    )
    assert metrics["shuffled"] < 20 * 4000


@pytest.mark.usefixtures("as_if_large")
def test_each_extra_probe_of_unskewed_cell_shuffles_one_row(spark, monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(1000, 32))
    df = spark.createDataFrame(enumerate(vectors.tolist()), SCHEMA)
    shuffled_rows = {}
    for probes in (5, 25):
        monkeypatch.setattr(
            MultiIndex, "probes_for_recall", lambda *_, probes=probes: probes
        )
        with counting_rows(spark) as metrics:
            embedding_groups(df, CosineSearch(cell_size=16))
        shuffled_rows[probes] = metrics["shuffled"]
    assert shuffled_rows[25] - shuffled_rows[5] == pytest.approx(20 * 1000, rel=0.05)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    similar_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (None, [1e300, 1e300]),
        (21, [1e-300, 1e-300, 0.0]),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*enumerate(invalid_vectors), *similar_rows, (None, [-1.0])], SCHEMA
        )
    )
    groups_df = embedding_groups(df)
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), None]
    ]
    assert_rows_equal(
        groups_df,
        singletons + [(vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_rows],
    )
    assert measure_recall(df, groups_df) == 1


def test_empty_input_returns_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    groups_df = embedding_groups(df)
    assert (groups_df.count(), measure_recall(df, groups_df)) == (0, 1)
