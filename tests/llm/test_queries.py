"""Tests for the corpus queries and pipeline, run against a data directory."""

from collections import Counter
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_words,
    prose,
    rude_prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    run_sql,
    get_scale_factor_dir,
)
from tillroll.llm import queries
from tillroll.llm.__main__ import main
from tillroll.llm.tables import SCHEMAS, read_table
from tillroll.scratch import materialize

SQL_BY_QUERY = {
    path.stem: path.read_text(encoding="utf-8")
    for path in sorted(files("tillroll.llm").glob("*.sql"))
}


def write_corpus(spark, data_dir, rows, labels):
    create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    ).write.parquet(str(data_dir / "documents.parquet"))
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_sql_expressible_columns_match_reference_sql(spark, name):
    expected = run_sql(get_scale_factor_dir("sf0.001"), SQL_BY_QUERY[name], SCHEMAS)
    assert_rows_equal(
        getattr(queries, name)(spark, get_scale_factor_dir("sf0.001")).select(
            *expected.column_names
        ),
        collect_rows(expected),
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifiers_are_accurate_on_held_out_labels(spark, query, label):
    data_dir = get_scale_factor_dir("sf0.01")
    scored_df = (
        query(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .where("held_out")
    )
    assert (
        scored_df.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[
            0
        ]
        > 0.95
    )


def test_cli_writes_query_result_to_directory(spark, tmp_path):
    main(
        ["page_texts", get_scale_factor_dir("sf0.001"), str(tmp_path / "texts")], spark
    )
    texts_df = spark.read.parquet(str(tmp_path / "texts"))
    assert (
        texts_df.where("n_chars > 0").count()
        == read_table(spark, get_scale_factor_dir("sf0.001"), "pages").count()
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    clean_texts = {doc_id: prose(doc_id, 100) for doc_id in range(100, 220)}
    toxic_texts = {doc_id: rude_prose(doc_id) for doc_id in range(300, 340)}
    duplicate_texts = {
        400: clean_texts[100],
        401: replace_words(clean_texts[101], 1, 0),
    }
    rows = [
        (doc_id, f"{text}\nmenu", f"site {doc_id % 12}")
        for doc_id, text in (clean_texts | toxic_texts | duplicate_texts).items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in toxic_texts))
        for doc_id in clean_texts | toxic_texts
        if doc_id % 4
    ]
    data_dir = write_corpus(spark, tmp_path, rows + EDGE_CASE_DOCUMENTS, labels)

    docs_df = input_df = with_conflicting_columns(
        read_table(spark, data_dir, "documents")
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    filtered, cleaned, deduplicated, mixed, sequences = results

    edge_case_ids = {row[0] for row in EDGE_CASE_DOCUMENTS}
    assert {row.doc_id for row in filtered} == {
        *clean_texts,
        *duplicate_texts,
        *edge_case_ids,
    }
    assert {
        row.doc_id: row.text for row in cleaned if row.doc_id not in edge_case_ids
    } == clean_texts | duplicate_texts
    assert all(row.n_chars == len(row.text) for row in cleaned if row.text)
    assert {row.doc_id for row in deduplicated} == {*clean_texts, *edge_case_ids}
    assert (
        max(Counter(row.doc_id for row in mixed if row.doc_id in clean_texts).values())
        == 2
    )
    packed_counts = Counter(
        piece.doc_id
        for sequence in sequences
        for piece in sequence.pieces
        if piece.start == 0
    )
    assert packed_counts == Counter(row.doc_id for row in mixed if row.text)


def test_keeps_one_intact_copy_of_document_duplicated_across_sources(spark):
    def wrap_lines(text):
        return "\n".join(
            " ".join(text.split()[start : start + 20]) for start in range(0, 200, 20)
        )

    # Cases: only exact duplicates, exact and near duplicates, and only near duplicates closer to the original than to each other.
    originals, rows = {doc_id: prose(doc_id, 200) for doc_id in (100, 200, 300)}, []
    for (base_id, text), (num_exact, num_near) in zip(
        originals.items(), [(12, 0), (12, 15), (1, 30)], strict=True
    ):
        texts = [text] * num_exact + [
            replace_words(text, 4, seed) for seed in range(num_near)
        ]
        rows += [
            (base_id + site, f"{wrap_lines(duplicate)}\nmenu", f"site {site}")
            for site, duplicate in enumerate(texts)
        ]
    unique_texts = {site: prose(site, 10) for site in range(10)}
    rows += [
        (site, f"{text}\n{prose(50, 50)}\nmenu", f"site {site}")
        for site, text in unique_texts.items()
    ]
    rows += [
        (50 + doc_id, text, "mirror")
        for doc_id, text, _ in rows
        if doc_id in unique_texts
    ] + [(99, "menu", "mirror")]

    cleaned_df = materialize(
        corpus_pipeline.without_boilerplate(spark, create_documents_df(spark, rows), "")
    )
    deduplicated_df = corpus_pipeline.without_near_duplicates(spark, cleaned_df, "")
    intact_texts = {doc_id: wrap_lines(text) for doc_id, text in originals.items()}
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), (unique_texts | intact_texts).items()
    )


@pytest.mark.usefixtures("as_if_large")
def test_boilerplate_removal_preserves_lines_shared_with_less_similar_copies(spark):
    lines = [prose(seed, 20) for seed in range(10)]
    texts = [
        "\n".join([*lines[:3], *(replace_words(line, 1, seed) for line in lines[3:])])
        for seed in range(12)
    ]
    rows = [
        (site, text, f"site {site}")
        for site, text in enumerate(["\n".join(lines), *texts])
    ]
    assert_rows_equal(
        corpus_pipeline.without_boilerplate(
            spark, create_documents_df(spark, rows), ""
        ).drop("n_chars"),
        rows,
    )


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
