"""Queries that run each corpus operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import quality, toxicity
from tillroll.llm.embedding_dedup import embedding_groups, measure_recall
from tillroll.llm.html_text import extract_main_text
from tillroll.llm.language_model import score_texts, train_language_model
from tillroll.llm.line_dedup import remove_boilerplate
from tillroll.llm.min_max_hash import MinMaxHash
from tillroll.llm.mixing import Mixture, plan_mix, cyclic_weights
from tillroll.llm.near_duplicates import near_duplicate_groups
from tillroll.llm.packing import pack_documents
from tillroll.llm.tables import in_fold, read_table
from tillroll.llm.tokenizer import token_count

MIXTURE = Mixture(cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training sequences of 512 to 8,192 tokens, each with the document spans it contains."""
    return pack_documents(read_table(spark, data_dir, "documents"), token_count())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and supporting evidence. A quarter of the labels are held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = toxicity.train_toxicity_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model)
    return scored.select(
        *_prediction_columns(held_out, toxicity.THRESHOLD), "terms", "evidence"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and group at a cosine threshold of 0.95, with `recall` against brute force."""
    embeddings = read_table(spark, data_dir, "embeddings")
    groups = embedding_groups(embeddings)
    return groups.withColumn("recall", F.lit(measure_recall(embeddings, groups)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", _char_count())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under an n-gram model trained with a fifth of the corpus held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    model = train_language_model(documents.where(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(documents, model).withColumn("held_out", held_out)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return cleaned.select("doc_id", "text", _char_count(), "removed_lines")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        MinMaxHash(shingle_words=3, threshold=0.85),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to `MIXTURE`."""
    planned = plan_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source"),
        MIXTURE,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A third of the labels are held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    network = quality.train_quality_model(
        documents, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = quality.score_quality(documents.select("doc_id", "text"), network)
    return scored.select(*_prediction_columns(held_out, quality.THRESHOLD))


def _prediction_columns(held_out: Column, threshold: float) -> list[Column | str]:
    return [
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    ]


def _char_count() -> Column:
    return F.length("text").cast("bigint").alias("n_chars")
