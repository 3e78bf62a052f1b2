"""Order value over time. Windows run over pre-aggregated totals, with at most one row per day in each partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.customers import age_bucket
from tillroll.functions.dates import month_label, month_index
from tillroll.functions.numbers import safe_divide
from tillroll.functions.orders import order_amount
from tillroll.operators.pairs import (
    aggregate_buyer_totals,
    join_customer_orders_weighted,
)
from tillroll.operators.report import sum_by_age_bucket
from tillroll.operators.rows import filter_dated_orders, drop_cancelled


def monthly_totals_by_age_bucket(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly totals by age bucket, with the ratio of each total to the previous calendar month's.

    Every month with at least one customer-order pair includes all five age buckets.
    """
    month = F.trunc("order_date", "month").alias("month")
    buyer_totals = aggregate_buyer_totals(
        customers,
        filter_dated_orders(drop_cancelled(orders)),
        [age_bucket().alias("age_bucket")],
        [month],
    )
    monthly_totals = sum_by_age_bucket(
        buyer_totals.where(F.col("age_bucket").isNotNull()),
        ["pairs", "total"],
        per=["month"],
    )
    previous_month_window = (
        Window.partitionBy("age_bucket")
        .orderBy(month_index("month"))
        .rangeBetween(-1, -1)
    )
    return monthly_totals.select(
        month_label("month").alias("order_month"),
        "age_bucket",
        F.col("pairs").alias("kept_pairs"),
        F.col("total").cast("double").alias("order_total"),
        safe_divide(F.col("total"), F.sum("total").over(previous_month_window)).alias(
            "growth_ratio"
        ),
    )


def rolling_totals_by_gender(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute daily and trailing 7- and 28-calendar-day totals by gender, for each day with a customer-order pair."""

    def rolling_total(days: int) -> Column:
        window = (
            Window.partitionBy("gender")
            .orderBy(F.unix_date("order_date"))
            .rangeBetween(1 - days, 0)
        )
        return F.sum("total").over(window).cast("double").alias(f"total_{days}d")

    sales = join_customer_orders_weighted(
        customers,
        filter_dated_orders(drop_cancelled(orders)),
        ["gender"],
        ["order_date", "order_total"],
    )
    daily_totals = sales.groupBy("gender", "order_date").agg(
        F.sum(order_amount() * F.col("copies")).alias("total")
    )
    day_total = F.col("total").cast("double").alias("day_total")
    return daily_totals.select(
        "gender", "order_date", day_total, rolling_total(7), rolling_total(28)
    )
