"""Approximate distinct buyer counts using HyperLogLog sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.customers import age_bucket_or_unknown
from tillroll.operators.pairs import aggregate_buyer_totals
from tillroll.operators.rows import filter_dated_orders, drop_null_ids, drop_cancelled
from tillroll.sources.tables import Table

# A sketch has 2**14 registers: at most about 8 KB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def estimate_buyers_by_segment(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count non-cancelled customer-order pairs exactly and estimate distinct buyers, by gender and age bucket."""
    totals = aggregate_buyer_totals(
        customers,
        drop_cancelled(orders),
        ["gender", age_bucket_or_unknown().alias("age_bucket")],
    )
    return totals.groupBy("gender", "age_bucket").agg(
        F.sum("pairs").alias("kept_pairs"),
        F.hll_sketch_estimate(F.hll_sketch_agg("id", _HLL_LG_CONFIG_K)).alias("buyers"),
    )


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Build one `sketch` of buyer ids per `order_date`. Each is a few kilobytes and can be merged over any date range."""
    orders_by_date = filter_dated_orders(drop_cancelled(drop_null_ids(orders))).groupBy(
        "order_date"
    )
    return orders_by_date.agg(F.hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("sketch"))


def merge_into_sketches(orders: DataFrame, sketch_table: Table) -> None:
    """Merge the orders' buyers into the stored daily sketches. The merge is idempotent and handles late-arriving orders."""
    sketches = build_daily_sketches(orders)
    if sketch_table.exists():
        sketches = (
            sketches.union(sketch_table.read())
            .groupBy("order_date")
            .agg(_union_sketches(F.col("sketch")).alias("sketch"))
        )
    sketch_table.replace(sketches)


def estimate_buyers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate distinct buyers between `start_date` and `end_date`, inclusive."""
    return (
        sketches.where(F.col("order_date").between(start_date, end_date))
        .agg(_estimate_distinct_count(F.col("sketch")))
        .first()[0]
    )


def estimate_trailing_buyers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct buyers over trailing calendar-day windows ending on each date that has a sketch."""
    exploded = sketches.withColumn(
        "days_back", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
    )
    estimates = exploded.groupBy(
        F.date_add("order_date", "days_back").alias("order_date")
    ).agg(
        F.min("days_back").alias("nearest"),
        *(
            _estimate_distinct_count(
                F.when(F.col("days_back") < days, F.col("sketch"))
            ).alias(f"buyers_{days}d")
            for days in window_days
        ),
    )
    return estimates.where(F.col("nearest") == 0).drop("nearest")


def _estimate_distinct_count(sketch: Column) -> Column:
    return F.hll_sketch_estimate(_union_sketches(sketch))


def _union_sketches(sketch: Column) -> Column:
    # A task with no sketches to merge emits an empty one with Spark's default lgConfigK, so sizes may differ.
    return F.hll_union_agg(sketch, allowDifferentLgConfigK=True)
