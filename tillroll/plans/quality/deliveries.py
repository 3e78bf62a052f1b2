"""Duplicate detection for delivered order files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import null_as_empty
from tillroll.layout import ORDER_COLUMNS
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize, materialize_with_count


def find_duplicate_deliveries(
    orders: DataFrame, row_hash: Column | None = None
) -> DataFrame:
    """Find deliveries with exactly the same rows as an earlier one, counting duplicate rows and ignoring row order.

    Candidates are selected by row count and sum of row hashes, then compared with their original row by row. False
    positives from hash collisions are rechecked against each other, so `row_hash` only affects performance.
    """
    normalized_orders = orders.withColumns(
        {name: null_as_empty(name) for name in ORDER_COLUMNS}
    )
    row_hash = F.xxhash64(*ORDER_COLUMNS) if row_hash is None else row_hash
    unresolved = materialize(
        normalized_orders.groupBy("delivery_id").agg(
            F.min("received_at").alias("received_at"),
            F.count("*").alias("row_count"),
            F.sum(row_hash.cast("decimal(19,0)")).alias("hash_sum"),
        )
    )
    duplicates = None
    while True:
        candidates = materialize(_find_duplicate_candidates(unresolved))
        false_positives, false_positive_count = materialize_with_count(
            _find_false_positives(normalized_orders, candidates)
        )
        confirmed = candidates.join(false_positives, "delivery_id", "left_anti")
        duplicates = (
            confirmed if duplicates is None else duplicates.unionByName(confirmed)
        )
        if not false_positive_count:
            return duplicates.select("delivery_id", "original_delivery_id", "row_count")
        unresolved = candidates.join(false_positives, "delivery_id", "left_semi").drop(
            "original_delivery_id"
        )


def _find_duplicate_candidates(deliveries: DataFrame) -> DataFrame:
    fingerprint_columns = ["row_count", "hash_sum"]
    earliest_id = F.min_by("delivery_id", F.struct("received_at", "delivery_id"))
    originals = deliveries.groupBy(*fingerprint_columns).agg(
        earliest_id.alias("original_delivery_id")
    )
    return salted_join(deliveries, originals, fingerprint_columns).where(
        F.col("delivery_id") != F.col("original_delivery_id")
    )


def _find_false_positives(orders: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the candidates containing a row that occurs a different number of times in their original.

    Both deliveries have the same total row count, so comparing in one direction is sufficient.
    """
    join_keys = ["original_delivery_id", *ORDER_COLUMNS, "count"]
    group_members = candidates.select(
        F.explode(F.array("delivery_id", "original_delivery_id")).alias("delivery_id"),
        "original_delivery_id",
    )
    member_orders = salted_join(
        orders.select("delivery_id", *ORDER_COLUMNS),
        group_members.distinct(),
        "delivery_id",
    )
    counts = materialize(member_orders.groupBy(*member_orders.columns).count())
    is_original = F.col("delivery_id") == F.col("original_delivery_id")
    unmatched = salted_join(
        counts.where(~is_original),
        counts.where(is_original).select(join_keys),
        join_keys,
        "left_anti",
    )
    return unmatched.select("delivery_id").distinct()
