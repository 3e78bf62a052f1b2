"""Aggregate streaming orders joined to the customer snapshot.

Spark cannot aggregate a stream both before and after a join without a watermark, and joining raw rows would cause skew
by sending all of a reseller's orders to one task. Instead, each micro-batch is aggregated with the batch operators and
added to the stored totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.functions.customers import age_bucket_or_unknown
from tillroll.functions.dates import to_utc_date
from tillroll.functions.numbers import TOTAL_TYPE
from tillroll.functions.orders import order_amount
from tillroll.operators.pairs import prefilter_customers, join_customer_orders_weighted
from tillroll.operators.report import aggregate_report_cells, report_from_cells
from tillroll.operators.rows import filter_dated_orders, drop_cancelled
from tillroll.plans.quality.gate import ERROR_COUNT_COLUMNS, count_delivery_errors
from tillroll.sources.reports import has_report, write_report
from tillroll.sources.tables import Table
from tillroll.streaming.keyed_table import KeyedTable
from tillroll.streaming.runs import StreamRun

_REPORT_CELLS_SCHEMA = (
    f"gender string, age_bucket string, pairs bigint, total {TOTAL_TYPE}"
)
_DAILY_TOTALS_SCHEMA = f"order_date date, age_bucket string, timely_pairs bigint, late_pairs bigint, order_total {TOTAL_TYPE}"
_DELIVERY_METRICS_SCHEMA = (
    "delivery_id bigint, row_count bigint, unmatched_rows bigint, undated_rows bigint, zeroed_rows bigint, "
    "alert boolean"
)


def stream_report_updates(
    customers: DataFrame,
    orders: DataFrame,
    cells_table: Table,
    report_folder: str,
    run: StreamRun,
) -> StreamingQuery:
    """Overwrite the gender or age report after each batch. It is empty until a non-cancelled order matches a customer."""
    totals_state = KeyedTable(
        cells_table, StructType.fromDDL(_REPORT_CELLS_SCHEMA), ["gender", "age_bucket"]
    )

    def publish_report() -> None:
        write_report(
            report_from_cells(totals_state.read(), may_be_empty=True), report_folder
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        totals_state.upsert(
            totals_state.plus(
                aggregate_report_cells(prefilter_customers(customers, batch), batch),
                batch_id,
            ),
            batch_id,
        )
        publish_report()

    if not has_report(cells_table.spark, report_folder):
        publish_report()
    return run.start(orders.select("id", "order_status", "order_total"), process_batch)


def stream_daily_totals_by_age(
    customers: DataFrame,
    orders: DataFrame,
    output_table: Table,
    run: StreamRun,
    grace_days: int = 7,
) -> StreamingQuery:
    """Maintain totals by order date and age bucket. Pairs over `grace_days` late are counted but not summed."""
    totals_state = KeyedTable(
        output_table,
        StructType.fromDDL(_DAILY_TOTALS_SCHEMA),
        ["order_date", "age_bucket"],
    )
    is_late = F.datediff(to_utc_date("received_at"), "order_date") > grace_days
    order_events = filter_dated_orders(drop_cancelled(orders)).select(
        "id", "order_date", "order_total", is_late.alias("is_late")
    )

    def weighted_sum_if(condition: Column, value: Column | int = 1) -> Column:
        return F.sum(F.when(condition, F.col("copies") * value).otherwise(0))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        age_bucket = age_bucket_or_unknown().alias("age_bucket")
        sales = join_customer_orders_weighted(
            prefilter_customers(customers, batch),
            batch,
            [age_bucket],
            ["order_date", "order_total", "is_late"],
        )
        increments = sales.groupBy("order_date", "age_bucket").agg(
            weighted_sum_if(~F.col("is_late")).alias("timely_pairs"),
            weighted_sum_if(F.col("is_late")).alias("late_pairs"),
            weighted_sum_if(~F.col("is_late"), order_amount()).alias("order_total"),
        )
        totals_state.upsert(totals_state.plus(increments, batch_id), batch_id)

    return run.start(order_events, process_batch)


def monitor_deliveries(
    customers: DataFrame, orders: DataFrame, output_table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain invalid row counts for each delivery, setting `alert` while most of its rows have the same error."""
    metrics_state = KeyedTable(
        output_table, StructType.fromDDL(_DELIVERY_METRICS_SCHEMA), ["delivery_id"]
    )
    should_alert = 2 * F.greatest(*ERROR_COUNT_COLUMNS) > F.col("row_count")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        increments = count_delivery_errors(prefilter_customers(customers, batch), batch)
        metrics_state.upsert(
            metrics_state.plus(increments, batch_id).withColumn("alert", should_alert),
            batch_id,
        )

    return run.start(
        orders.select("id", "delivery_id", "order_datetime", "order_total"),
        process_batch,
    )
