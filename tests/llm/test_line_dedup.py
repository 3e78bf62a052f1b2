"""Tests for boilerplate removal, validated against exact distinct site counts per line."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_large_documents,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, counting_rows, get_query_plan
from tillroll.llm.line_dedup import (
    drop_boilerplate,
    build_line_sketches,
    merge_line_sketches,
    remove_boilerplate,
)


def test_removes_only_lines_on_enough_distinct_sites(spark):
    rows = [
        (1, "menu\nown\n\nown\n menu\r", "a"),
        (2, "own\ntwo sites\n\nmenu", "a"),
        (3, "\nmenu\ntwo sites\n", "b"),
        (4, "menu", "c"),
        (5, "two sites\nMenu\nmenu\n\n", None),
        (6, "\n", "c"),
    ]
    cleaned_df = remove_boilerplate(create_documents_df(spark, rows), min_sites=3)
    expected_texts = [
        "own\n\nown",
        "own\ntwo sites\n",
        "\ntwo sites\n",
        "",
        "two sites\nMenu\n\n",
        "\n",
    ]
    assert_rows_equal(
        cleaned_df.drop("source"),
        zip(range(1, 7), expected_texts, [2, 1, 1, 1, 1, 0], strict=True),
    )
    assert "Python" not in get_query_plan(cleaned_df)


@pytest.mark.usefixtures("as_if_large")
def test_uses_exact_counts_for_lines_within_sketch_error_of_threshold(spark):
    site_counts = [700, *range(1995, 2005), 3000]
    texts = [
        "\n".join(f"on {site_count}" for site_count in site_counts if site < site_count)
        for site in range(3000)
    ]
    df = create_documents_df(
        spark, [(site, text, f"site {site}") for site, text in enumerate(texts)]
    )
    partial_sketches = (
        build_line_sketches(df.where(condition))
        for condition in ("doc_id < 1500", "doc_id >= 1000")
    )
    estimates = sorted(
        row[0]
        for row in merge_line_sketches(*partial_sketches)
        .select(F.hll_sketch_estimate("sketch"))
        .collect()
    )
    assert site_counts != estimates == pytest.approx(site_counts, rel=0.05)
    cleaned_row = remove_boilerplate(df, min_sites=2000).where("doc_id = 0").first()
    assert cleaned_row.text == "\n".join(
        f"on {site_count}" for site_count in site_counts if site_count < 2000
    )


@pytest.mark.usefixtures("as_if_large")
def test_keeps_edge_case_rows_unless_entirely_boilerplate(spark):
    long_text = "\n".join(map(str, range(50_000)))
    boilerplate_rows = [(None, "menu\n ", site) for site in "wxyz"] + [
        (9, long_text.replace("\n", "\nmenu\n"), "a")
    ] * 2
    df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS + boilerplate_rows)
    )
    cleaned_df = drop_boilerplate(df, min_sites=4)
    assert cleaned_df.dtypes == df.dtypes
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "source"),
        EDGE_CASE_DOCUMENTS + [(9, long_text, "a")] * 2,
    )


@pytest.mark.usefixtures("as_if_large")
def test_texts_without_boilerplate_are_not_shuffled(spark):
    clean_rows = [(site, prose(site), f"site {site}") for site in range(10)]
    boilerplate_rows = [
        (doc_id, f"menu\n{text}", site) for doc_id, text, site in clean_rows
    ]
    df = create_documents_df(spark, boilerplate_rows + make_large_documents())
    with counting_rows(spark) as metrics:
        assert_rows_equal(
            drop_boilerplate(df, copy_threshold=0.8),
            clean_rows + make_large_documents(),
        )
    assert 0 < metrics["shuffled_bytes"] < 1_500_000


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(create_documents_df(spark, [])).isEmpty()
