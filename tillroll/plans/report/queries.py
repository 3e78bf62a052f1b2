"""Queries for the report and its components over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.report import make_report, require_pairs
from tillroll.plans.report import totals
from tillroll.scratch import make_scratch_path, scratch_scope
from tillroll.sources.datasets import read_customers, read_orders


def total_by_available_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's chart data: order value by gender, falling back to age bucket if no buyer has a gender."""
    return make_report(read_customers(spark, data_dir), read_orders(spark, data_dir))


def total_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum non-cancelled order value by the buyer's gender."""
    return totals.total_by_gender(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def total_by_age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum non-cancelled order value by the buyer's age bucket."""
    return totals.total_by_age_bucket(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined rows that the report aggregates. Raises an error if there are none."""
    customers = read_customers(spark, data_dir)
    orders = read_orders(spark, data_dir)
    return totals.order_details(
        customers, orders, sizes=require_pairs(customers, orders)
    )


def dimension_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completeness of gender and age across the reported orders."""
    return totals.dimension_coverage(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )
