"""Cast raw string tables to typed schemas. Malformed values never raise errors, and no rows are dropped."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.customers import age_bucket, parse_age
from tillroll.functions.dates import month_label
from tillroll.functions.numbers import to_number
from tillroll.functions.orders import order_amount, order_date
from tillroll.operators.rows import empty_strings_to_null
from tillroll.sources.tables import Table


def cast_customers(customers: DataFrame) -> DataFrame:
    """Parse customer ages as whole years, add the age bucket, and cast coordinates to doubles."""
    return empty_strings_to_null(customers).select(
        "id",
        "full_name",
        "address",
        parse_age().alias("age_years"),
        age_bucket().alias("age_bucket"),
        "gender",
        _as_double("latitude"),
        _as_double("longitude"),
        "email_adress",
    )


def cast_orders(orders: DataFrame) -> DataFrame:
    """Parse order dates, add the order month, and cast value, list price, units and ratings to doubles."""
    return empty_strings_to_null(orders).select(
        "id",
        order_date().alias("order_date"),
        month_label(order_date()).alias("order_month"),
        "order_status",
        order_amount().cast("double").alias("order_total"),
        "item",
        to_number(F.replace("total_sales", F.lit(",")))
        .cast("double")
        .alias("total_sales"),
        *map(_as_double, ("order_count", "rating", "average_rating")),
        "delivery_id",
    )


def write_monthly_partitions(
    typed_orders: DataFrame, table: Table, keep_other_months: bool = False
) -> None:
    """Overwrite a table partitioned by month, or only the input's months if `keep_other_months` is set.

    Undated rows go to their own partition. The rebalance hint produces well-sized files for each month and splits
    large months across multiple tasks.
    """
    table.replace_partitions(
        typed_orders.hint("rebalance", "order_month"),
        "order_month",
        keep_others=keep_other_months,
    )


def _as_double(column: str) -> Column:
    return to_number(column).cast("double").alias(column)
