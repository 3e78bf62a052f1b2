"""Joins between orders and customers.

A pair is an order and a customer row whose id strings match exactly. An id with several customer rows produces several
pairs per order. Aggregations avoid this fan-out: customer rows that match on the columns a report needs are counted
as `copies`, and the orders are weighted by that count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.orders import order_amount
from tillroll.operators.rows import empty_strings_to_null, drop_null_ids
from tillroll.operators.skew import count_rows_per_key, salted_join
from tillroll.session import estimate_size_bytes, can_broadcast

Columns = Sequence[Column | str]


def count_rows_per_id(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each id's orders as `left_rows` and its customer rows as `right_rows`."""
    return count_rows_per_key(drop_null_ids(orders), drop_null_ids(customers), "id")


def join_customer_orders(
    customers: DataFrame,
    orders: DataFrame,
    customer_columns: Columns,
    order_columns: Columns,
    id_counts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per order-customer pair, with its id, `order_columns` and `customer_columns`.

    Pass the result of `count_rows_per_id` as `id_counts` to skip the scan for hot keys.
    """
    return salted_join(
        empty_strings_to_null(drop_null_ids(orders)).select("id", *order_columns),
        empty_strings_to_null(drop_null_ids(customers)).select("id", *customer_columns),
        "id",
        many_to_many=True,
        sizes=id_counts,
    )


def join_customer_orders_weighted(
    customers: DataFrame,
    orders: DataFrame,
    customer_columns: Columns,
    order_columns: Columns,
) -> DataFrame:
    """Like `join_customer_orders`, but collapse an order's duplicate pairs into one row, with their count in `copies`.

    Use this for high-cardinality order columns, such as day or item, where pre-aggregating per buyer saves nothing.
    """
    return salted_join(
        empty_strings_to_null(drop_null_ids(orders)).select("id", *order_columns),
        count_customer_rows(customers, customer_columns),
        "id",
    )


def aggregate_buyer_totals(
    customers: DataFrame,
    orders: DataFrame,
    customer_columns: Columns,
    order_columns: Columns = (),
) -> DataFrame:
    """Return the number of `pairs` and their `total` amount, grouped by id, `customer_columns` and `order_columns`.

    Orders are pre-aggregated before the shuffle, so even the hottest id reaches the join as a few rows. The order
    columns must therefore have low cardinality, like a month or a flag.
    """
    sales = empty_strings_to_null(drop_null_ids(orders)).groupBy("id", *order_columns)
    sales = sales.agg(F.count("*").alias("pairs"), F.sum(order_amount()).alias("total"))
    weighted_totals = {
        name: F.col(name) * F.col("copies") for name in ("pairs", "total")
    }
    return (
        sales.join(count_customer_rows(customers, customer_columns), "id")
        .withColumns(weighted_totals)
        .drop("copies")
    )


def count_customer_rows(
    customers: DataFrame, customer_columns: Columns = ()
) -> DataFrame:
    """Count customer rows as `copies`, grouped by id and `customer_columns`."""
    return (
        empty_strings_to_null(drop_null_ids(customers))
        .groupBy("id", *customer_columns)
        .agg(F.count("*").alias("copies"))
    )


def prefilter_customers(customers: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter customers to the ids in the batch, so that a small batch does not shuffle a large customer table.

    Returns all customers if the batch's ids are too large to broadcast, or about as numerous as the customers.
    """
    batch_ids = batch.select("id").distinct()
    if not can_broadcast(batch_ids) or estimate_size_bytes(
        batch_ids
    ) >= estimate_size_bytes(customers.select("id")):
        return customers
    return customers.join(batch_ids, "id", "left_semi")
