"""Standalone transformations for the report's detail rows and totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.customers import age_bucket
from tillroll.functions.numbers import null_as_zero, sum_amounts
from tillroll.operators.pairs import aggregate_buyer_totals, join_customer_orders
from tillroll.operators.report import (
    choose_dimension,
    aggregate_report_cells,
    sum_by_age_bucket,
)
from tillroll.operators.rows import drop_cancelled


def order_details(
    customers: DataFrame, orders: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Join non-cancelled orders to customers, returning the id, name, age, gender and order total as raw strings."""
    joined = join_customer_orders(
        customers,
        drop_cancelled(orders),
        ["full_name", "age", "gender"],
        ["order_total"],
        sizes,
    )
    return joined.select(
        F.col("id").alias("customer_id"), "full_name", "age", "gender", "order_total"
    )


def total_by_gender(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum non-cancelled order value by raw gender value. Null genders form their own group."""
    totals = aggregate_buyer_totals(customers, drop_cancelled(orders), ["gender"])
    return totals.groupBy("gender").agg(sum_amounts("total").alias("order_total"))


def total_by_age_bucket(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum non-cancelled order value for each of the five age buckets, excluding customers without a valid age."""
    totals = aggregate_buyer_totals(
        customers, drop_cancelled(orders), [age_bucket().alias("age_bucket")]
    )
    buckets = sum_by_age_bucket(totals, ["total"])
    return buckets.select(
        "position", "age_bucket", F.col("total").cast("double").alias("order_total")
    )


def dimension_coverage(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the non-cancelled customer-order pairs that have a gender, an age bucket or neither.

    Returns a single row, which also includes the dimension that the report will use.
    """

    def count_pairs_where(condition: Column) -> Column:
        return null_as_zero(F.sum(F.when(condition, F.col("pairs"))))

    has_gender = F.col("gender").isNotNull()
    has_bucket = F.col("age_bucket").isNotNull()
    coverage = aggregate_report_cells(customers, orders).agg(
        null_as_zero(F.sum("pairs")).alias("kept_pairs"),
        count_pairs_where(has_gender).alias("with_gender"),
        count_pairs_where(has_bucket).alias("with_age_bucket"),
        count_pairs_where(~has_gender & ~has_bucket).alias("with_neither"),
    )
    return coverage.withColumn(
        "dimension", choose_dimension(F.col("kept_pairs"), F.col("with_gender"))
    )
