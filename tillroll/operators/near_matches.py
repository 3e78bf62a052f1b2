"""Fuzzy matching of texts within an edit distance of two, without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize
from tillroll.session import get_shuffle_partitions

MAX_EDITS = 2

# Up to this block size, comparing all pairs is cheaper than generating join keys.
_SMALL_BLOCK_SIZE = 16
# The number of two-character deletion variants is quadratic in the text length.
_SHORT_TEXT_LENGTH = 64


def find_near_matches(
    rows: DataFrame,
    small_block: int = _SMALL_BLOCK_SIZE,
    short_text: int = _SHORT_TEXT_LENGTH,
) -> DataFrame:
    """Find pairs of distinct `text` values in the same `block` whose Levenshtein distance is at most two.

    Returns one row per match: block, text, other_text and edits. An edit inserts, deletes or replaces one code point.

    Texts are compared only if they share a join key, which near matches always do. Two short texts become equal after
    deleting at most two characters from each. Two long texts share a third of the shorter one at nearly the same
    offset. The cost of a large block therefore grows linearly with its size rather than quadratically.
    """
    texts = rows.select("block", "text").distinct()
    block_sizes = (
        texts.groupBy("block")
        .agg(F.count("*").alias("block_size"))
        .where(F.col("block_size") > 1)
    )
    texts = materialize(
        salted_join(texts, block_sizes, "block").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )

    length = F.length("text")
    # Each text explodes into hundreds of keys, so repartition across all tasks regardless of Spark's size estimate.
    large_blocks = texts.where(F.col("block_size") > small_block)
    large_blocks = large_blocks.repartition(
        get_shuffle_partitions(rows.sparkSession), "number"
    )
    keys = (
        texts.where(F.col("block_size") <= small_block)
        .select("number", F.xxhash64("block").alias("key"))
        .union(_deletion_keys(large_blocks.where(length <= short_text + MAX_EDITS)))
        .union(_segment_keys(large_blocks.where(length > short_text)))
    )
    # Most keys belong to a single text and can be dropped before the self-join.
    key_count = F.count("*").over(Window.partitionBy("key"))
    shared_keys = materialize(
        keys.withColumn("holders", key_count)
        .where(F.col("holders") > 1)
        .select("number", "key")
    )
    candidates = salted_join(
        shared_keys, shared_keys.toDF("other_number", "key"), "key", many_to_many=True
    )
    candidates = (
        candidates.where(F.col("number") < F.col("other_number"))
        .select("number", "other_number")
        .distinct()
    )

    left_texts = texts.select("number", "block", "text")
    right_texts = left_texts.toDF("other_number", "block", "other_text")
    text_pairs = candidates.join(left_texts, "number").join(
        right_texts, ["other_number", "block"]
    )
    distance = F.levenshtein("text", "other_text", MAX_EDITS)
    return text_pairs.select(
        "block", "text", "other_text", distance.alias("edits")
    ).where(F.col("edits") >= 0)


def _deletion_keys(texts: DataFrame) -> DataFrame:
    """Generate a join key for each way to delete up to two characters, later position first. Position 0 is a no-op."""
    first_deletions = texts.withColumn(
        "late", _explode_range(0, F.length("text"))
    ).withColumn("text", _delete_char_at("late"))
    second_deletions = first_deletions.withColumn(
        "early", _explode_range(0, F.greatest(F.col("late") - 1, F.lit(0)))
    )
    return second_deletions.select(
        "number", F.xxhash64("block", _delete_char_at("early")).alias("key")
    )


def _segment_keys(texts: DataFrame) -> DataFrame:
    """Generate a join key for each third of an equal-length or slightly shorter match, at every possible shift."""
    num_segments = MAX_EDITS + 1
    alignments = (
        texts.withColumn(
            "length", _explode_range(F.length("text") - MAX_EDITS, F.length("text"))
        )
        .withColumn("segment", _explode_range(0, num_segments - 1))
        .withColumn("shift", _explode_range(-MAX_EDITS, MAX_EDITS))
    )
    width = F.floor(F.col("length") / num_segments)
    segment_text = F.substring(
        "text",
        F.greatest(F.col("segment") * width + F.col("shift") + 1, F.lit(1)),
        width,
    )
    return alignments.select(
        "number", F.xxhash64("block", "length", "segment", segment_text).alias("key")
    )


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _delete_char_at(position_column: str) -> Column:
    return F.concat(
        F.left("text", F.col(position_column) - 1),
        F.substr("text", F.col(position_column) + 1),
    )
