"""DataFrame helpers shared by the corpus operators.

Operators that pass their input columns through pack them into a single `row` struct, which avoids name collisions
with intermediate columns.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.prefilter import split_by_keys
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize
from tillroll.session import can_broadcast, using_settings

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("bigint")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def document_key() -> Column:
    """Build a composite key that identifies documents despite null or duplicate ids. Keys sort by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("nameless"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query's shuffle files are deleted from the executors as soon as it finishes."""
    return using_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_with_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and delete its upstream shuffle files, which are no longer needed."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Rebalance and materialize a small result, so its file count depends on data size rather than task count."""
    return materialize_with_cleanup(df.hint("rebalance"))


def join_lookup_table(
    documents: DataFrame, join_key: Column, lookup_df: DataFrame, sparse: bool = False
) -> DataFrame:
    """Pack each document into a `row` struct and left join the lookup table on `key`, salting hot keys.

    Set `sparse` if the lookup table is materialized and matches only some documents, so the rest skip the shuffle.
    """

    def join_lookup(df: DataFrame) -> DataFrame:
        return salted_join(df, lookup_df, "key", "left", salt_by=["row.doc_id"])

    packed = documents.select(join_key.alias("key"), F.struct("*").alias("row"))
    if not sparse or can_broadcast(lookup_df):
        return join_lookup(packed)
    candidates, unmatched = split_by_keys(packed, "key", lookup_df)
    return join_lookup(candidates).unionByName(unmatched, allowMissingColumns=True)


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the `row` struct into columns and add `extra_cols`, overwriting any fields with the same names."""
    row = F.col("row")
    for name in extra_cols:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns so that downstream filters cannot make Spark evaluate it twice."""
    return F.inline(F.array(struct))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the struct's fields as columns, overwriting any columns with the same names."""
    extended = df.select(F.struct("*").alias("row"), expand_struct(struct))
    return unpack_row(extended, *extended.columns[1:])


def bounded_sample(df: DataFrame, key_col: str, limit: int) -> DataFrame:
    """Sample up to `limit` rows, selected and ordered by the hash of `key_col`, whose values must be unique."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64(key_col), 11) / 2.0**53
    # Downsample first so that each task does not emit its own top `limit` rows.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.where(uniform_hash < fraction).orderBy(uniform_hash).limit(limit)


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Return `doc_id`, `text` and a boolean `label` for up to `limit` labelled documents, sampled by id hash.

    Null ids and labels are ignored. Examples are deduplicated by id and by text, and are positive if any label is.
    """
    doc_labels = (
        labels.where(F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.bool_or(F.col(label_col) != 0).alias("label"))
    )
    matched_labels = materialize_with_cleanup(
        doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    sampled = documents.select("doc_id", "text").join(
        F.broadcast(bounded_sample(matched_labels, "doc_id", limit)), "doc_id"
    )
    texts = sampled.groupBy("doc_id", "label").agg(
        F.min(null_to_empty("text")).alias("text")
    )
    return texts.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.bool_or("label").alias("label")
    )
