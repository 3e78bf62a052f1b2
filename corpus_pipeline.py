"""Pipeline from raw documents to packed training sequences: filter, clean, deduplicate, mix and pack.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the data directory. Its output is written to
Parquet and becomes the next stage's `docs`. Every stage except the last preserves its input columns, including extras.
Null texts are treated as empty, ids may be null or duplicated, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.line_dedup import drop_boilerplate
from tillroll.llm.min_max_hash import MinMaxHash
from tillroll.llm.mixing import mix_sources
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.packing import pack_documents
from tillroll.llm.queries import MIXTURE
from tillroll.llm.rows import shuffle_cleanup
from tillroll.llm.tables import read_table
from tillroll.llm.tokenizer import token_count
from tillroll.llm.toxicity import drop_toxic, train_toxicity_model
from tillroll.scratch import keeping_only_result


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbor vote over `labels`. Keep all if there are no labels."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in at least ten sources and ten distinct texts, and recompute `n_chars`.

    Exact and near duplicates count as one text, so a heavily duplicated document reaches the next stage, which keeps
    one copy. Documents containing only boilerplate are dropped. Those that were already null or empty are unchanged.
    """
    cleaned_df = drop_boilerplate(docs, copy_threshold=MinMaxHash().threshold)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per connected component of texts sharing 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to `MIXTURE`. Copies keep the original id."""
    return mix_sources(docs, MIXTURE)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per training sequence, with its token spans. Null and empty texts have no tokens."""
    return pack_documents(docs, token_count())


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_near_duplicates),
    ("source_mixing", mixed_to_weights),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in `sf_dir`. Shared scratch space holds one stage's input and output at a time."""

    @keeping_only_result
    def run_through_stage(stage_index: int) -> DataFrame:
        _, stage = STAGES[stage_index]
        return stage(
            spark,
            (
                run_through_stage(stage_index - 1)
                if stage_index
                else read_table(spark, sf_dir, "documents")
            ),
            sf_dir,
        )

    with shuffle_cleanup(spark):
        return run_through_stage(len(STAGES) - 1)
