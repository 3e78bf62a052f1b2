"""Entry points that run the approximate queries against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.rows import drop_null_ids
from tillroll.operators.skew import find_heavy_keys
from tillroll.plans.estimates import buyers, values
from tillroll.sources.datasets import read_customers, read_orders
from tillroll.sources.tables import resolve_output_table


def approx_buyers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by gender and age bucket."""
    return buyers.estimate_buyers_by_segment(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def approx_active_buyers(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Store daily buyer sketches and use them to estimate daily, weekly and monthly active buyers."""
    sketch_table = resolve_output_table(spark, "daily_buyer_sketches", namespace)
    buyers.merge_into_sketches(read_orders(spark, data_dir), sketch_table)
    return buyers.estimate_trailing_buyers(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of order value by gender."""
    return values.percentiles_by_gender(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def approx_heavy_order_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitter ids, such as resellers and guest accounts, with at least `share` of all orders that have an id."""
    heavy_keys = find_heavy_keys(
        drop_null_ids(read_orders(spark, data_dir)), "id", share
    )
    return heavy_keys.withColumnRenamed("key_rows", "estimated_rows")


def sampled_total_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the gender report using a stratified sample that covers rare gender values."""
    return values.sampled_total_by_gender(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )
