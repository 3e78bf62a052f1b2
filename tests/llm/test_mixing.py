"""Tests for source mixing: manually computed targets, and how closely the sampled copies meet them."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    tokenize_ascii,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_query_plan, collect_rows
from tillroll.llm.mixing import (
    Mixture,
    mix_sources,
    named_weights,
    plan_mix,
    cyclic_weights,
)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"Z": 10, "a": 60, "b": 500, "é": 0, None: 430}
    df = create_documents_df(
        spark, [(1, "w " * size, source) for source, size in sizes.items()]
    )
    # With weights 5, 2, 1, 5 and 2, "é" and "Z" exceed their caps immediately, and "a" only after redistribution.
    plan_df = plan_mix(df, Mixture(cyclic_weights([5, 2, 1]), budget=0.74))
    expected = [("Z", 20.0), ("a", 120.0), ("b", 200.0), ("é", 0.0), (None, 400.0)]
    assert_rows_equal(plan_df.select("source", "target"), expected)
    assert "Python" not in get_query_plan(plan_df)


@pytest.mark.usefixtures("as_if_large")
def test_sampling_meets_targets_within_half_a_document_and_depends_only_on_seed(spark):
    def build_plan(num_partitions, seed):
        mixture = Mixture(named_weights({"hot": 1, "a": 0.6, None: 9}), seed=seed)
        return plan_mix(
            create_documents_df(spark, rows).repartition(num_partitions), mixture
        ).drop("text")

    rng = random.Random(0)
    sources = ["hot", "hot", "hot", "a", None, "unnamed"]
    rows = [
        (doc_id, "w " * rng.randrange(41), rng.choice(sources))
        for doc_id in range(1200)
    ]
    plan_df = build_plan(1, seed=0)
    totals_df = plan_df.groupBy("source", "target").agg(
        F.sum(F.col("size") * F.col("copies")), F.collect_set("copies")
    )
    for source, target, sampled_size, copies in totals_df.collect():
        assert abs(sampled_size - target) <= 20
        assert (
            set(copies)
            == {"hot": {0, 1}, "a": {1, 2}, None: {2}, "unnamed": {0}}[source]
        )
    assert (
        set(collect_rows(build_plan(7, seed=0)))
        == set(collect_rows(plan_df))
        != set(collect_rows(build_plan(1, seed=1)))
    )


def test_unreachable_budget_upsamples_edge_case_rows_to_cap(spark):
    df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_DOCUMENTS))
    mixture = Mixture(cyclic_weights([1]), budget=9)
    mixed_df = mix_sources(df, mixture)
    assert mixed_df.dtypes == df.dtypes
    # Source "a" has no words, so it contributes no rows.
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "source"),
        [row for row in EDGE_CASE_DOCUMENTS if row[2] != "a"] * 2,
    )
    expected = [
        (doc_id, len(tokenize_ascii(text)), 0 if source == "a" else 2)
        for doc_id, text, source in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(
        plan_mix(df, mixture).select("doc_id", "size", "copies"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(
        create_documents_df(spark, []), Mixture(cyclic_weights([1]))
    ).isEmpty()
