"""Sales breakdown queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.sales import items, segments, trends
from tillroll.sources.datasets import read_customers, read_orders
from tillroll.sources.tables import resolve_output_table


def order_trend_by_age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly order value and growth by age bucket."""
    return trends.monthly_totals_by_age_bucket(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def rolling_total_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily order value by gender, with one-week and four-week rolling windows."""
    return trends.rolling_totals_by_gender(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write the dashboard cube of gender, age bucket and month to `namespace`, or to a new namespace by default."""
    cube_table = resolve_output_table(spark, "dashboard_cube", namespace)
    cube_table.replace(
        segments.build_dashboard_cube(
            read_customers(spark, data_dir), read_orders(spark, data_dir)
        )
    )
    return cube_table.read()


def cancellation_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation rate and cancelled order value by gender and age bucket."""
    return segments.cancellations_by_segment(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def total_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order value and buyer count per one-degree grid cell."""
    return segments.total_by_location(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def top_items_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items by order value for each gender in the report."""
    return items.top_items_by_gender(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def total_by_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order value by product line, garment and colour, with subtotals."""
    return items.product_hierarchy(read_orders(spark, data_dir))


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's mean and median rating, along with the source-provided average rating."""
    return items.rating_summary(read_orders(spark, data_dir))


def order_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose value is an outlier for their item."""
    return items.find_value_outliers(read_orders(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-purchased items for each item."""
    return items.find_co_purchased_items(read_orders(spark, data_dir))
