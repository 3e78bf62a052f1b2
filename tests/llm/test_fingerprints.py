"""Tests for threshold-scaled sketches, validated against full shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_words,
    make_document_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df, get_query_plan
from tillroll.llm import fingerprints
from tillroll.llm.fingerprints import (
    to_fingerprint,
    estimate_containment,
    estimate_jaccard,
    sketch,
)


def get_shingles(text):
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def sketch_text_pairs(spark, pairs, scale=fingerprints.SCALE):
    pairs_df = create_df(spark, "first string, second string", pairs)
    return pairs_df.withColumns(
        {"one": sketch("first", scale), "other": sketch("second", scale)}
    )


def test_estimates_are_exact_at_scale_one(spark):
    pairs = [
        (prose(1), replace_words(prose(1), num_edits, 0)) for num_edits in (0, 1, 5, 60)
    ] + [("a b", "A  b"), ("a b", "a b c")]
    shingle_sets = [(get_shingles(left), get_shingles(right)) for left, right in pairs]
    result_df = sketch_text_pairs(spark, pairs, 1).select(
        estimate_jaccard("one", "other"), estimate_containment("one", "other", 1)
    )
    assert_rows_equal(
        result_df,
        [(len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_sets],
    )


def test_detects_containment_in_much_longer_text(spark):
    excerpt = " ".join(LONG_TEXT.split()[-400:])
    df = sketch_text_pairs(
        spark, [(excerpt, LONG_TEXT), (f"{excerpt} {prose(2, 400)}", LONG_TEXT)]
    )
    full_overlap, half_overlap = df.select(
        estimate_containment("one", "other"),
        estimate_jaccard("one", "other"),
        F.size("other"),
    ).collect()
    assert full_overlap[0] == 1 and full_overlap[1] < 0.01
    assert half_overlap[0] == pytest.approx(0.5, abs=0.15)
    assert full_overlap[2] == pytest.approx(120_000 / fingerprints.SCALE, rel=0.03)


def test_sketches_merge_downsample_and_round_trip(spark):
    words = prose(3, 500).split()
    df = sketch_text_pairs(spark, [(" ".join(words[:254]), " ".join(words[250:]))])
    invariants = (
        fingerprints.merge_sketches("one", "other") == sketch(F.lit(" ".join(words))),
        fingerprints.downsample_sketch(F.col("one"), 32) == sketch("first", 32),
        fingerprints.from_fingerprint(to_fingerprint("one")) == F.col("one"),
    )
    assert_rows_equal(df.select(*invariants), [(True, True, True)])


def test_handles_null_blank_and_short_texts(spark):
    df = sketch_text_pairs(
        spark, [(None, " \n"), (None, "a"), ("a", "b"), ("a", "A")], scale=10**9
    )
    result_df = df.select(
        F.length(to_fingerprint("one")),
        estimate_jaccard("one", "other"),
        estimate_containment("one", "one", 10**9),
    )
    assert_rows_equal(
        result_df, [(0, 1.0, None), (0, 0.0, None), (16, 0.0, None), (16, 1.0, None)]
    )
    assert "Python" not in get_query_plan(result_df)


@pytest.mark.usefixtures("as_if_large")
def test_corpus_containment_handles_edge_case_rows(spark):
    corpus_sketch = fingerprints.build_corpus_sketch(
        create_documents_df(
            spark, make_document_rows([f"{prose(4)} {prose(5)}", None])
        ),
        1,
    )
    df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    ).withColumn("Containment", F.lit("old"))
    result_df = fingerprints.with_corpus_containment(df, corpus_sketch, 1)
    assert result_df.columns == [*df.columns[:-1], "containment"]
    expected = [
        (row[0], float(row[1] == prose(5)) if (row[1] or "").strip() else None)
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(result_df.select("doc_id", "containment"), expected)
    assert fingerprints.with_corpus_containment(
        create_documents_df(spark, []), corpus_sketch, 1
    ).isEmpty()
