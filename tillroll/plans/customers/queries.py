"""Entry points that run the customer analyses against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.customers import identity, value
from tillroll.sources.datasets import read_customers, read_orders

SCORING_DAY = date(2025, 1, 1)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each customer's order history into one row."""
    return value.lifetime_value(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def top_customers_by_age_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 customers by total order value in each age bucket."""
    return value.top_by_age_bucket(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of first-time buyers."""
    return value.cohort_retention(read_orders(spark, data_dir))


def buyer_flows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's new, retained and returning buyers, and how many of them lapse the next month."""
    return value.buyer_flows(read_orders(spark, data_dir))


def customer_value_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by total order value and assign ABC classes to show revenue concentration."""
    return value.value_classes(read_orders(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = SCORING_DAY
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5, relative to all other buyers."""
    return value.compute_rfm_scores(read_orders(spark, data_dir), as_of)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that belong to the same person."""
    return identity.identity_groups(read_customers(spark, data_dir))


def similar_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate accounts with the same address and a similar name."""
    return identity.similar_pairs(read_customers(spark, data_dir))
