"""Deduplicate resent order rows and trace them to their original delivery."""

import logging

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_amounts
from tillroll.functions.orders import is_cancelled, order_amount
from tillroll.functions.text import null_as_empty
from tillroll.layout import ORDER_COLUMNS
from tillroll.operators.rows import empty_strings_to_null
from tillroll.operators.skew import split_hot_keys, salted_join
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources.tables import Table

_logger = logging.getLogger(__name__)

_FIRST_DELIVERY_COLUMN = "first_delivery_id"


def with_first_delivery(orders: DataFrame) -> DataFrame:
    """Add `first_delivery_id`: the earliest delivery with a row that matches the order on all string columns.

    Non-skewed rows are shuffled once, for a window. Hot keys (heavily duplicated rows) are aggregated before any shuffle.
    """
    regular_orders, hot_orders = split_hot_keys(
        orders.withColumns({name: null_as_empty(name) for name in ORDER_COLUMNS}),
        ORDER_COLUMNS,
    )
    first_delivery = F.min_by("delivery_id", F.struct("received_at", "delivery_id"))
    # Lead with the hash so that the sort rarely needs to compare strings.
    annotated = regular_orders.withColumn(
        _FIRST_DELIVERY_COLUMN,
        first_delivery.over(
            Window.partitionBy(F.xxhash64(*ORDER_COLUMNS), *ORDER_COLUMNS)
        ),
    )
    if hot_orders is not None:
        hot_first_deliveries = materialize(
            hot_orders.groupBy(*ORDER_COLUMNS).agg(
                first_delivery.alias(_FIRST_DELIVERY_COLUMN)
            )
        )
        annotated = annotated.unionByName(
            salted_join(hot_orders, hot_first_deliveries, ORDER_COLUMNS)
        )
    return empty_strings_to_null(annotated)


@scratch_scope()
def store_without_resends(orders: DataFrame, table: Table) -> int:
    """Overwrite the table with orders deduplicated across deliveries, and return the number of rows dropped.

    Duplicates within one delivery are real purchases and are kept. To deduplicate a table in place, pass `table.read()`.
    """
    observation = Observation()
    annotated = with_first_delivery(orders).observe(
        observation, F.count_if(is_resent()).alias("rows")
    )
    table.replace(annotated.where(~is_resent()).drop(_FIRST_DELIVERY_COLUMN))
    _logger.info("Dropped %d resent rows from %s.", observation.get["rows"], table)
    return observation.get["rows"]


def find_delivery_overlaps(orders: DataFrame) -> DataFrame:
    """Count resent rows and sum their non-cancelled value, by delivery and original delivery.

    This also detects files that were only partially resent.
    """
    overlaps = (
        with_first_delivery(orders)
        .where(is_resent())
        .groupBy("delivery_id", _FIRST_DELIVERY_COLUMN)
    )
    return overlaps.agg(
        F.count("*").alias("resent_rows"),
        sum_amounts(F.when(~is_cancelled(), order_amount())).alias("resent_total"),
    )


def is_resent() -> Column:
    """Return whether a row from `with_first_delivery` duplicates one in an earlier delivery."""
    return F.col("delivery_id") != F.col(_FIRST_DELIVERY_COLUMN)
