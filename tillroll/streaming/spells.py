"""Sessionize each buyer's orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.functions.numbers import TOTAL_TYPE
from tillroll.functions.orders import order_amount
from tillroll.operators.rows import filter_dated_orders, drop_null_ids, drop_cancelled
from tillroll.sources.tables import Table
from tillroll.streaming.keyed_table import KeyedTable
from tillroll.streaming.runs import StreamRun

_SESSIONS_SCHEMA = f"id string, first_date date, last_date date, kept_orders bigint, order_total {TOTAL_TYPE}"


def stream_purchase_sessions(
    orders: DataFrame, output_table: Table, run: StreamRun, max_gap_days: int = 30
) -> StreamingQuery:
    """Maintain one row per buyer and session: a sequence of non-cancelled orders with gaps of at most `max_gap_days`.

    Late orders are always included and may merge two sessions. Spark's session windows support this only by
    emitting every session after every batch. Here, a batch rewrites only the sessions of the buyers it contains.
    """
    session_state = KeyedTable(
        output_table, StructType.fromDDL(_SESSIONS_SCHEMA), ["id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        daily_totals = batch.groupBy("id", "order_date").agg(
            F.count("*").alias("orders"), F.sum(order_amount()).alias("total")
        )
        daily_totals = daily_totals.select(
            "id", "order_date", "order_date", "orders", "total"
        )
        previous_sessions = session_state.before(batch_id, among=batch.select("id"))
        session_state.upsert(
            merge_sessions(previous_sessions.union(daily_totals), max_gap_days),
            batch_id,
        )

    return run.start(
        filter_dated_orders(drop_cancelled(drop_null_ids(orders))).select(
            "id", "order_date", "order_total"
        ),
        process_batch,
    )


def merge_sessions(sessions: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each id's sessions that overlap or are at most `max_gap_days` apart.

    Pre-aggregate orders by day so that each window partition is bounded by the number of days, not by order volume.
    """
    window_spec = Window.partitionBy("id").orderBy("first_date")
    previous_max_date = F.max("last_date").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = sessions.withColumn(
        "follows_gap", F.datediff("first_date", previous_max_date) > max_gap_days
    )
    with_session_ids = with_gap_flags.withColumn(
        "spell", F.count_if("follows_gap").over(window_spec)
    )
    merged = with_session_ids.groupBy("id", "spell").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("kept_orders").alias("kept_orders"),
        F.sum("order_total").alias("order_total"),
    )
    return merged.drop("spell")
