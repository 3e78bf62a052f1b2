"""Impute a customer's age bucket from their purchase history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.customers import AGE_LABELS, age_bucket
from tillroll.functions.orders import extract_product_level
from tillroll.operators.rows import drop_null_ids, drop_cancelled
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize


def impute_age_buckets(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the `known_bucket` and an `estimated_bucket` for each customer with a non-cancelled order.

    The estimate uses naive Bayes on the number of distinct items bought per product line. Scoring is leave-one-out:
    each customer's contribution is subtracted from the counts, so their own age never leaks into the estimate and the
    known buckets can be used to measure accuracy.
    """
    bucket = age_bucket()
    unambiguous_bucket = F.when(F.min(bucket) == F.max(bucket), F.min(bucket))
    known_buckets = (
        drop_null_ids(customers)
        .groupBy("id")
        .agg(unambiguous_bucket.alias("known_bucket"))
    )
    purchases = drop_cancelled(drop_null_ids(orders)).select("id", "item").distinct()
    item_counts = purchases.groupBy(
        "id", extract_product_level("product_line").alias("line")
    ).agg(F.count("*").alias("items"))
    item_counts = materialize(salted_join(item_counts, known_buckets, "id"))

    line_totals = materialize(
        item_counts.groupBy("line").agg(
            _sum_per_bucket(F.col("items")).alias("line_items")
        )
    )
    smoothing = max(line_totals.count(), 1)
    log_likelihood_terms = (
        F.sum(_to_decimal(F.col("items") * F.log1p(count)))
        for count in _leave_one_out_sums("line_items", "items")
    )
    buyers = salted_join(item_counts, line_totals, "line").groupBy("id", "known_bucket")
    buyers = materialize(
        buyers.agg(
            F.sum("items").alias("items"), F.array(*log_likelihood_terms).alias("fit")
        )
    )

    totals = buyers.agg(
        F.struct(
            _sum_per_bucket(F.lit(1)).alias("buyers"),
            _sum_per_bucket(F.col("items")).alias("items"),
        )
    )
    buyers = buyers.withColumns({"totals": totals.scalar(), "one": F.lit(1)})
    leave_one_out_totals = zip(
        _leave_one_out_sums("totals.buyers", "one"),
        _leave_one_out_sums("totals.items", "items"),
        strict=True,
    )
    scores = F.array(
        *(
            F.log1p(bucket_buyers)
            + F.col("fit")[index]
            - F.col("items") * F.log(bucket_items + smoothing)
            for index, (bucket_buyers, bucket_items) in enumerate(leave_one_out_totals)
        )
    )
    best_bucket = F.element_at(
        F.lit(list(AGE_LABELS)),
        F.array_position(scores, F.array_max(scores)).cast("int"),
    )
    return buyers.select("id", "known_bucket", best_bucket.alias("estimated_bucket"))


def _amount_if_in_bucket(label: str, amount: Column) -> Column:
    return F.when(F.col("known_bucket") == label, amount).otherwise(0)


def _sum_per_bucket(amount: Column) -> Column:
    """Sum `amount` for each known bucket, returning an array in `AGE_LABELS` order."""
    return F.array(
        *(F.sum(_amount_if_in_bucket(label, amount)) for label in AGE_LABELS)
    )


def _leave_one_out_sums(sums_col: str, amount_col: str) -> list[Column]:
    """Subtract the current customer's contribution from each of the `_sum_per_bucket` sums."""
    return [
        F.col(sums_col)[index] - _amount_if_in_bucket(label, F.col(amount_col))
        for index, label in enumerate(AGE_LABELS)
    ]


def _to_decimal(term: Column) -> Column:
    """Cast to decimal so that sums, and therefore ties, do not depend on row order."""
    return term.cast("decimal(18,6)")
