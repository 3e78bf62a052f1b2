"""Totals by gender and age, maintained incrementally from streams of orders and customer updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.functions.customers import age_bucket_or_unknown
from tillroll.functions.numbers import TOTAL_TYPE
from tillroll.functions.orders import order_amount
from tillroll.layout import UPDATE_SORT_COLUMNS
from tillroll.operators.pairs import count_customer_rows, prefilter_customers
from tillroll.operators.rows import empty_strings_to_null, drop_null_ids, drop_cancelled
from tillroll.sources.tables import Table
from tillroll.streaming.keyed_table import KeyedTable
from tillroll.streaming.runs import StreamRun

_GROUP_COLUMNS = ("gender", "age_bucket")
_UPDATE_TYPE = "struct<received_at: timestamp, delivery_id: bigint, line_no: bigint, gender: string, age_bucket: string>"
_BUYERS_SCHEMA = (
    f"id string, orders bigint, total {TOTAL_TYPE}, last_update {_UPDATE_TYPE}"
)
_TOTALS_SCHEMA = (
    f"gender string, age_bucket string, kept_pairs bigint, order_total {TOTAL_TYPE}"
)


def keep_restated_totals(
    customers: DataFrame,
    updates: DataFrame,
    orders: DataFrame,
    output_table: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Maintain the count and value of non-cancelled customer-order pairs by each buyer's current gender and age bucket.

    `<output_table>_buyers` stores each id's running order totals and latest update, including ids with no customer
    record yet. Each batch retracts its ids' previous contributions from the totals and adds their current ones. A group
    with no remaining pairs is retained with zero values.
    """
    buyer_state = KeyedTable(
        output_table.sibling("buyers"), StructType.fromDDL(_BUYERS_SCHEMA), ["id"]
    )
    totals_state = KeyedTable(
        output_table, StructType.fromDDL(_TOTALS_SCHEMA), _GROUP_COLUMNS
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        sales = batch.where(F.isnull("last_update")).groupBy("id")
        sales = sales.agg(
            F.count("*").alias("orders"), F.sum(order_amount()).alias("total")
        )
        batch_updates = batch.where(F.isnotnull("last_update")).select(
            "id", "last_update"
        )
        previous_buyers = buyer_state.before(batch_id, among=batch.select("id"))
        combined = previous_buyers.unionByName(
            sales, allowMissingColumns=True
        ).unionByName(batch_updates, allowMissingColumns=True)
        agg_exprs = [
            *(F.sum(name).alias(name) for name in ("orders", "total")),
            F.max("last_update").alias("last_update"),
        ]
        buyer_state.upsert(combined.groupBy("id").agg(*agg_exprs), batch_id)

        retractions = previous_buyers.withColumns(
            {"orders": -F.col("orders"), "total": -F.col("total")}
        )
        deltas = buyer_state.written_by(batch_id, among=batch.select("id")).unionByName(
            retractions
        )
        totals_state.upsert(
            totals_state.plus(
                _compute_group_contributions(
                    deltas, prefilter_customers(customers, batch)
                ),
                batch_id,
            ),
            batch_id,
        )

    cleaned_updates = empty_strings_to_null(drop_null_ids(updates)).withColumn(
        "age_bucket", age_bucket_or_unknown()
    )
    update_events = cleaned_updates.select(
        "id", F.struct(*UPDATE_SORT_COLUMNS, *_GROUP_COLUMNS).alias("last_update")
    )
    order_events = drop_cancelled(drop_null_ids(orders)).select("id", "order_total")
    return run.start(
        order_events.unionByName(update_events, allowMissingColumns=True), process_batch
    )


def _compute_group_contributions(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum buyer totals by group: once for a buyer's latest update if any, otherwise once per customer snapshot row."""
    buyers = buyers.where(F.col("orders") != 0)
    updated_buyers = buyers.where(F.isnotnull("last_update")).select(
        "last_update.*", "orders", "total"
    )
    customer_counts = count_customer_rows(
        customers, ["gender", age_bucket_or_unknown().alias("age_bucket")]
    )
    contributions = (
        buyers.where(F.isnull("last_update"))
        .join(customer_counts, "id")
        .unionByName(updated_buyers, allowMissingColumns=True)
    )
    weight = F.coalesce("copies", F.lit(1))
    return contributions.groupBy(*_GROUP_COLUMNS).agg(
        F.sum(F.col("orders") * weight).alias("kept_pairs"),
        F.sum(F.col("total") * weight).alias("order_total"),
    )
