"""Consolidate all backlog folders into one customers table and one orders table, and report across them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import csv_text
from tillroll.functions.customers import age_bucket_or_unknown
from tillroll.functions.numbers import sum_amounts
from tillroll.layout import (
    CUSTOMER_COLUMNS,
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    ORDERS_FILES,
)
from tillroll.operators.pairs import aggregate_buyer_totals
from tillroll.operators.rows import drop_null_ids, drop_cancelled
from tillroll.operators.skew import salted_join
from tillroll.plans.landing.files import (
    select_customers_files,
    header_positions,
    parse_records_by_position,
    with_header,
)
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources.tables import Table


@scratch_scope()
def consolidate(
    files: DataFrame, customers: Table, orders: Table, refused: Table
) -> None:
    """Overwrite the tables with all folders' customers and orders, and with the files rejected for a header mismatch.

    A rejected or missing file does not block other files, even in the same folder.
    """
    customers_files, orders_files = (
        input_files.withColumn("fits", csv_text.fits(F.col("header"), list(fields)))
        for input_files, fields in (
            (select_customers_files(files), CUSTOMER_FIELDS),
            (_select_orders_files(files), ORDER_FIELDS),
        )
    )
    refused.replace(
        customers_files.unionByName(orders_files)
        .where("NOT fits")
        .select("folder_id", "file_id", "header")
    )
    customers.replace(_merge_customer_records(customers_files.where("fits")))
    orders.replace(
        parse_records_by_position(
            orders_files.where("fits"), header_positions(ORDER_FIELDS)
        )
    )


def totals_by_segment(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate non-cancelled orders, buyers and order value by gender and age bucket. Customer ids must be unique."""
    totals = aggregate_buyer_totals(
        customers,
        drop_cancelled(orders),
        ["gender", age_bucket_or_unknown().alias("age_bucket")],
    )
    return totals.groupBy("gender", "age_bucket").agg(
        F.sum("pairs").alias("kept_orders"),
        F.count("*").alias("buyers"),
        sum_amounts("total").alias("order_total"),
    )


def _select_orders_files(files: DataFrame) -> DataFrame:
    """Select the orders files, skipping the fallback file name in the few folders that also have the preferred one."""
    candidates = files.where(F.col("file_name").isin(*ORDERS_FILES))
    folder_flags = candidates.groupBy("folder_id").agg(
        (F.min("file_name") != F.max("file_name")).alias("has_both")
    )
    flagged = salted_join(
        candidates,
        materialize(folder_flags.where("has_both")),
        "folder_id",
        "left",
        salt_by=["file_id"],
    )
    return with_header(
        flagged.where(
            F.isnull("has_both") | (F.col("file_name") == ORDERS_FILES[0])
        ).drop("has_both")
    )


def _merge_customer_records(files: DataFrame) -> DataFrame:
    """Deduplicate customers by id, keeping the latest non-null value of each column."""
    records = parse_records_by_position(
        files,
        header_positions(CUSTOMER_FIELDS),
        keep=["modified_at", "file_id"],
        numbered=True,
    )
    sort_key = F.struct("modified_at", "file_id", "index")
    latest = (
        F.max_by(name, F.when(F.isnotnull(name), sort_key)).alias(name)
        for name in CUSTOMER_COLUMNS[1:]
    )
    return drop_null_ids(records).groupBy("id").agg(*latest)
