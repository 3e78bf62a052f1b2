"""Distinguish near-duplicate texts from distinct texts that share a template, using only built-in functions.

Both cases have many lines in common. However, a near duplicate's remaining lines are edits of lines in the other text,
whereas a templated page's remaining lines are unique to it.

Each text is bucketed by its lowest shingle hashes and compared with the most likely original in each bucket, so the
cost is linear in the number of texts regardless of group size. Every link is verified against the full texts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.fingerprints import estimate_jaccard, sketch
from tillroll.llm.rows import expand_struct, evaluate_once, materialize_with_cleanup
from tillroll.operators.components import connected_components
from tillroll.operators.prefilter import prefilter_by_keys
from tillroll.operators.skew import salted_join
from tillroll.scratch import keeping_only_result

# With this many buckets, two texts with a similarity of 0.8 have less than a 1 in 100,000 chance of sharing none.
_NUM_BUCKETS = 8
# The Jaccard similarity of two texts that each share half of their shingles with the other.
_MIN_SIMILARITY = 1 / 3


@keeping_only_result
def copy_groups(texts: DataFrame, threshold: float) -> DataFrame:
    """Map each `node` to the `leader` of its near-duplicate group. Nodes without near duplicates are omitted.

    Expects one row per distinct `text`, with its `node`, its number of exact `copies`, and `rest`, the text with
    common lines removed. Two texts are linked if their Jaccard similarity is at least the threshold. They are also
    linked if they share half of their shingles and most word bigrams of their `rest` values occur in the other text.
    """
    min_similarity = min(threshold, _MIN_SIMILARITY)
    pairs = _find_candidate_pairs(texts, min_similarity)
    node_texts = texts.select("node", F.struct("text", "rest").alias("copy"))
    candidate_originals = prefilter_by_keys(
        node_texts.toDF("other", "original"), "other", pairs
    )
    originals = materialize_with_cleanup(
        candidate_originals.join(pairs.select("other").distinct(), "other", "left_semi")
    )
    candidate_copies = salted_join(
        pairs, prefilter_by_keys(node_texts, "node", pairs), "node"
    )
    text_pairs = salted_join(candidate_copies, originals, "other", salt_by=["node"])

    shingles = F.array(sketch("copy.text", scale=1), sketch("original.text", scale=1))
    similarity = evaluate_once(
        shingles, lambda pair: estimate_jaccard(pair[0], pair[1])
    )
    is_link = evaluate_once(
        similarity,
        lambda score: (score >= threshold)
        | ((score >= min_similarity) & _is_edited_copy("copy", "original")),
    )
    labelled_pairs = materialize_with_cleanup(
        text_pairs.select("node", "other", is_link.alias("is_link"))
    )
    return connected_components(labelled_pairs.where("is_link").drop("is_link"))


def _find_candidate_pairs(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each `node` with the top-ranked `other` in each of its buckets, unless sizes rule out `min_similarity`."""

    def build_signature(hashes: Column) -> Column:
        return F.struct(
            F.size(hashes).alias("size"),
            F.slice(hashes, 1, _NUM_BUCKETS).alias("buckets"),
        )

    # An original consists of the common lines, so it has the shortest `rest`.
    rank = F.struct(
        F.length("rest").alias("rest"), (-F.col("copies")).alias("rarity")
    ).alias("rank")
    signatures = materialize_with_cleanup(
        texts.select(
            "node",
            rank,
            expand_struct(evaluate_once(sketch("text", scale=1), build_signature)),
        )
    )
    bucketed = signatures.select(
        "node", "rank", "size", F.explode("buckets").alias("bucket")
    )
    representatives = bucketed.groupBy("bucket").agg(
        F.min(F.struct("rank", "node", "size")).alias("head")
    )
    pairs = salted_join(bucketed.drop("rank"), representatives, "bucket").where(
        F.col("node") != F.col("head.node")
    )
    candidates = pairs.where(
        F.least("size", "head.size") >= min_similarity * F.greatest("size", "head.size")
    )
    return materialize_with_cleanup(
        candidates.select("node", F.col("head.node").alias("other")).distinct()
    )


def _is_edited_copy(left: str, right: str) -> Column:
    def hash_bigrams(text_col: str) -> Column:
        return sketch(text_col, scale=1, shingle_words=2)

    def count_hits_minus_misses(rest_col: str, text_col: str) -> Column:
        return evaluate_once(
            hash_bigrams(rest_col),
            lambda bigrams: 2
            * F.size(F.array_intersect(bigrams, hash_bigrams(text_col)))
            - F.size(bigrams),
        )

    return (
        count_hits_minus_misses(f"{left}.rest", f"{right}.text")
        + count_hits_minus_misses(f"{right}.rest", f"{left}.text")
        > 0
    )
