"""Queries for each intermediate report step over a data directory, for debugging unexpected totals.

Each query is followed by its DuckDB SQL equivalent; see `tillroll.duckdb_sql`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.customers import age_bucket, parse_age
from tillroll.functions.numbers import to_number, to_whole_number
from tillroll.functions.orders import order_amount
from tillroll.functions.text import as_label
from tillroll.operators.pairs import join_customer_orders
from tillroll.operators.report import (
    BY_GENDER,
    age_bars,
    aggregate_report_cells,
    report_from_cells,
    materialize_cells,
)
from tillroll.operators.rows import empty_strings_to_null, drop_cancelled
from tillroll.plans.report.totals import order_details
from tillroll.sources.datasets import read_customers, read_orders


def staged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers as staged, with empty strings converted to null and no other changes."""
    return empty_strings_to_null(read_customers(spark, data_dir))


STAGED_CUSTOMERS_SQL = "SELECT * FROM customer_text"


def kept_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-cancelled orders, including those with a null status."""
    return empty_strings_to_null(drop_cancelled(read_orders(spark, data_dir)))


KEPT_ORDERS_SQL = (
    "SELECT * FROM order_text WHERE order_status IS DISTINCT FROM 'CANCELLED'"
)


def matched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all orders, including cancelled ones, to customer names on an exact id match."""
    order_columns = ["order_datetime", "order_status", "order_total"]
    return join_customer_orders(
        read_customers(spark, data_dir),
        read_orders(spark, data_dir),
        ["full_name"],
        order_columns,
    )


MATCHED_ORDERS_SQL = (
    "SELECT id, order_datetime, order_status, order_total, full_name FROM pair"
)


def reported_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five report columns of each non-cancelled customer-order pair. The result is lazy and may be empty."""
    return order_details(read_customers(spark, data_dir), read_orders(spark, data_dir))


REPORTED_COLUMNS_SQL = (
    "SELECT id AS customer_id, full_name, age, gender, order_total FROM kept_pair"
)


def order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw total and its parsed value, which is null if the total is not numeric."""
    orders = empty_strings_to_null(read_orders(spark, data_dir))
    return orders.select(
        "id", "order_total", to_number("order_total").cast("double").alias("number")
    )


ORDER_NUMBERS_SQL = "SELECT id, order_total, number::DOUBLE AS number FROM sale"


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-cancelled order's raw total and its reported amount, which is 0 if the total is not numeric."""
    return kept_orders(spark, data_dir).select(
        "id", "order_total", order_amount().cast("double").alias("amount")
    )


ORDER_AMOUNTS_SQL = "SELECT id, order_total, amount::DOUBLE AS amount FROM kept_sale"


def whole_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw age and its parsed value, truncated toward zero."""
    return staged_customers(spark, data_dir).select(
        "id", "age", to_whole_number("age").alias("whole_years")
    )


WHOLE_AGES_SQL = "SELECT id, age, TRY_CAST(years AS BIGINT) AS whole_years FROM buyer"


def known_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's age in whole years, converting the missing-value sentinel -1 to null."""
    return staged_customers(spark, data_dir).select(
        "id", "age", parse_age().alias("age_years")
    )


KNOWN_AGES_SQL = (
    "SELECT id, age, nullif(TRY_CAST(years AS BIGINT), -1) AS age_years FROM buyer"
)


def age_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's raw age and age bucket, which is null for customers excluded from the age report."""
    return staged_customers(spark, data_dir).select(
        "id", "age", age_bucket().alias("age_bucket")
    )


AGE_BUCKETS_SQL = "SELECT id, age, age_bucket FROM buyer"


def gender_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's gender and the chart label that their orders are reported under."""
    return staged_customers(spark, data_dir).select(
        "id", "gender", as_label(F.col("gender")).alias("label")
    )


GENDER_LABELS_SQL = (
    "SELECT id, gender, coalesce(gender, 'nan') AS label FROM customer_text"
)


def checked_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregates by gender and age bucket that both reports are built from.

    Raises an error if no non-cancelled order matches a customer.
    """
    cells, _ = materialize_cells(_load_report_cells(spark, data_dir))
    return cells.withColumn("total", F.col("total").cast("double"))


CHECKED_CELLS_SQL = """
    SELECT gender, age_bucket, count(*) AS pairs, sum(amount)::DOUBLE AS total FROM kept_pair GROUP BY ALL
"""


def usable_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row indicating whether any reported order has a gender, and whether any has an age bucket."""
    return _load_report_cells(spark, data_dir).agg(
        *((F.count(name) > 0).alias(f"has_{name}") for name in ("gender", "age_bucket"))
    )


USABLE_DIMENSIONS_SQL = "SELECT count(gender) > 0 AS has_gender, count(age_bucket) > 0 AS has_age_bucket FROM kept_pair"


def ordered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart bars for both dimensions, with genders ordered by code point (null last) and ages ascending."""
    cells, _ = materialize_cells(_load_report_cells(spark, data_dir), may_be_empty=True)
    return (
        report_from_cells(cells, may_be_empty=True)
        .where(F.col("dimension") == BY_GENDER)
        .union(age_bars(cells))
    )


ORDERED_BARS_SQL = """
    SELECT * FROM gender_bar WHERE (SELECT count(gender) > 0 FROM kept_pair) UNION ALL SELECT * FROM age_bar
"""


def _load_report_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_report_cells(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )
