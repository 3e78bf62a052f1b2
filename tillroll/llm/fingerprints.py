"""Document fingerprints as threshold-scaled sketches (FracMinHash; Irber et al., 2022), using only built-in functions.

A sketch contains every shingle hash in the lowest `1 / scale` of the hash range. All texts are downsampled by the same
rule, so sketch size grows with text length, sketches merge by union, and the overlap of two sketches estimates the
overlap of their texts even when the lengths differ widely.

All public functions except the last two are column expressions that depend only on their arguments, so duplicate rows,
extra columns and empty tables need no special handling. Null text is treated as empty, and identical texts produce
identical sketches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import (
    document_key,
    join_lookup_table,
    evaluate_once,
    materialize_with_cleanup,
    unpack_row,
    split_words,
)
from tillroll.operators.skew import salted_join

SCALE = 8
SHINGLE_WORDS = 5


def sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Return the full text's shingle hashes, downsampled to `scale` and sorted ascending. Ignores case and spacing.

    A text shorter than one shingle is treated as a single shingle, and a text with no words has an empty sketch. If no
    hash passes the threshold, the minimum hash is kept so that short texts remain distinguishable.
    """

    def hash_shingles(words: Column) -> Column:
        def hash_at(start: Column) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(
                    *(F.get(words, start + offset) for offset in range(shingle_words))
                ),
                1,
            )

        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - shingle_words, F.lit(0))
        )
        return F.when(F.size(words) > 0, F.transform(starts, hash_at)).otherwise(
            F.array()
        )

    word_hashes = F.transform(split_words(F.lower(text)), lambda word: F.xxhash64(word))
    return downsample_sketch(evaluate_once(word_hashes, hash_shingles), scale)


def downsample_sketch(hashes: Column, scale: int) -> Column:
    """Downsample a sketch to a larger scale. The result is identical to a sketch built at that scale."""

    def apply_threshold(values: Column) -> Column:
        max_hash = F.greatest(F.lit(_hash_threshold(scale)), F.array_min(values))
        return evaluate_once(
            max_hash, lambda limit: F.filter(values, lambda value: value <= limit)
        )

    return F.sort_array(F.array_distinct(evaluate_once(hashes, apply_threshold)))


def merge_sketches(*sketches: Column | str, scale: int = SCALE) -> Column:
    """Merge several texts' sketches into a sketch of the union of their shingles."""
    return downsample_sketch(F.concat(*sketches), scale)


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Return 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(left) + F.size(right) - intersection_size
        ),
        F.lit(1.0),
    )


def estimate_containment(
    query: Column | str, reference: Column | str, scale: int = SCALE
) -> Column:
    """Estimate the fraction of `query` shingles present in `reference`. Return null if the query text is too short."""
    sampled = _filter_hashes(query, scale)
    return F.try_divide(F.size(F.array_intersect(sampled, reference)), F.size(sampled))


def to_fingerprint(hashes: Column | str) -> Column:
    """Encode a sketch as a string with 16 lower-case hex digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def from_fingerprint(fingerprint: Column | str) -> Column:
    """Decode a string produced by `to_fingerprint` into a sketch."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("bigint"))


def build_corpus_sketch(documents: DataFrame, scale: int = SCALE) -> DataFrame:
    """Build the merged sketch of every `text`. It has one row per `hash` because it grows with the corpus."""
    return documents.select(
        F.explode(_filter_hashes(sketch("text", scale), scale)).alias("hash")
    ).distinct()


def with_corpus_containment(
    documents: DataFrame, corpus_sketch: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Add each document's `containment` in a sketch built by `build_corpus_sketch` at the same scale.

    Rows with null or duplicate IDs are processed normally. An existing `containment` column is replaced.
    """
    sampled_hash = F.explode(_filter_hashes(sketch("text", scale), scale)).alias("hash")
    hashes = materialize_with_cleanup(
        documents.select(document_key().alias("key"), sampled_hash)
    )
    joined = salted_join(
        hashes, corpus_sketch.select("hash", F.lit(True).alias("found")), "hash", "left"
    )
    containment_by_key = joined.groupBy("key").agg(
        (F.count("found") / F.count("*")).alias("containment")
    )
    return unpack_row(
        join_lookup_table(documents, document_key(), containment_by_key), "containment"
    )


def _filter_hashes(hashes: Column | str, scale: int) -> Column:
    return F.filter(hashes, lambda value: value <= _hash_threshold(scale))


def _hash_threshold(scale: int) -> int:
    if scale < 1:
        raise ValueError(f"The scale must be at least 1, not {scale}.")
    return (2**63 - 1) // scale
