"""Buffer orders for late-arriving customers."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.operators.pairs import prefilter_customers
from tillroll.operators.rows import empty_strings_to_null, drop_null_ids, drop_cancelled
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize
from tillroll.sources.tables import Table
from tillroll.streaming.keyed_table import KeyedTable
from tillroll.streaming.runs import StreamRun

KNOWN = "known"
WAITED = "waited"
WAITING = "waiting"
EXPIRED = "expired"

# Orders have no natural key, so a surrogate key (batch id and row id within the batch) distinguishes duplicates.
_PENDING_KEY_COLUMNS = ("held_in_batch", "ticket")
_ORDER_COLUMNS = ("id", "order_total", "delivery_id", "received_at")
_PENDING_ORDERS_SCHEMA = (
    "held_in_batch bigint, ticket bigint, id string, order_total string, delivery_id bigint, received_at timestamp, "
    "outcome string, released_at timestamp"
)
_ARRIVALS_SCHEMA = "id string, arrived_at timestamp"


def buffer_unmatched_orders(
    customers: DataFrame,
    updates: DataFrame,
    orders: DataFrame,
    buffer_table: Table,
    run: StreamRun,
    timeout: timedelta = timedelta(days=7),
) -> StreamingQuery:
    """Buffer each non-cancelled order whose id is missing from the customer snapshot, and track its outcome.

    A customer's arrival time is that of their earliest update. An order is 'known' if the customer had already arrived,
    and 'waited' if they arrived within `timeout` after it. Otherwise it is 'waiting', then 'expired' once event time
    passes that deadline. Out-of-order updates correct earlier outcomes, even for expired orders.
    """
    outcome_state = KeyedTable(
        buffer_table, StructType.fromDDL(_PENDING_ORDERS_SCHEMA), _PENDING_KEY_COLUMNS
    )
    arrival_state = KeyedTable(
        buffer_table.sibling("arrivals"), StructType.fromDDL(_ARRIVALS_SCHEMA), ["id"]
    )
    deadline = F.timestamp_micros(
        F.unix_micros("received_at") + timeout // timedelta(microseconds=1)
    )

    def is_past_deadline(as_of_micros: int | None) -> Column:
        return (
            F.lit(False)
            if as_of_micros is None
            else deadline < F.timestamp_micros(F.lit(as_of_micros))
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Orders that were overdue when the latest buffered order arrived have already expired, so skip their expiry check.
        versions = outcome_state.versions_before(batch_id)
        previous_watermark = _get_max_received_at_micros(versions) if batch_id else None
        is_overdue = is_past_deadline(
            _get_max_received_at_micros(batch)
        ) | is_past_deadline(previous_watermark)

        surrogate_key_columns = {
            "held_in_batch": F.lit(batch_id),
            "ticket": F.monotonically_increasing_id(),
        }
        customer_ids = (
            drop_null_ids(prefilter_customers(customers, batch)).select("id").distinct()
        )
        unmatched_events = materialize(
            salted_join(batch, customer_ids, "id", "left_anti").withColumns(
                surrogate_key_columns
            )
        )
        unmatched_updates = unmatched_events.where(~F.col("is_order"))
        arrival_state.upsert(
            _find_new_or_earlier_arrivals(
                unmatched_updates,
                arrival_state.before(batch_id, among=unmatched_updates.select("id")),
            ),
            batch_id,
        )

        orders_to_evaluate = unmatched_events.where("is_order").select(
            *_PENDING_KEY_COLUMNS, *_ORDER_COLUMNS
        )
        if batch_id:
            changed_ids = arrival_state.written_by(
                batch_id, among=unmatched_updates.select("id")
            ).select("id")
            matched_orders = salted_join(
                versions.where(F.col("outcome") != KNOWN),
                changed_ids,
                "id",
                "left_semi",
            )
            expiring_orders = versions.where(
                (F.col("outcome") == WAITING)
                & is_overdue
                & ~is_past_deadline(previous_watermark)
            )
            affected_orders = (
                matched_orders.unionByName(expiring_orders)
                .select(*_PENDING_KEY_COLUMNS, *_ORDER_COLUMNS)
                .distinct()
            )
            orders_to_evaluate = materialize(orders_to_evaluate.union(affected_orders))
        arrivals = arrival_state.before(
            batch_id + 1, among=orders_to_evaluate.select("id")
        )
        outcome_state.upsert(
            _with_outcome(
                salted_join(orders_to_evaluate, arrivals, "id", "left"),
                deadline,
                is_overdue,
            ),
            batch_id,
        )

    order_events = empty_strings_to_null(drop_cancelled(drop_null_ids(orders))).select(
        *_ORDER_COLUMNS, F.lit(True).alias("is_order")
    )
    update_events = drop_null_ids(updates).select(
        "id", "received_at", F.lit(False).alias("is_order")
    )
    return run.start(
        order_events.unionByName(update_events, allowMissingColumns=True), process_batch
    )


def finalize_outcomes(buffer_table: Table) -> DataFrame:
    """Return the buffered orders with those still waiting marked as expired, assuming no more customers will arrive."""
    return (
        buffer_table.read()
        .replace(WAITING, EXPIRED, subset=["outcome"])
        .drop(*_PENDING_KEY_COLUMNS)
    )


def _get_max_received_at_micros(df: DataFrame) -> int | None:
    return df.agg(F.unix_micros(F.max("received_at"))).first()[0]


def _find_new_or_earlier_arrivals(updates: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the earliest update time for each id that is new or has an update before its stored arrival time."""
    candidate_arrivals = updates.groupBy("id").agg(
        F.min("received_at").alias("arrived_at")
    )
    joined = candidate_arrivals.join(arrivals.toDF("id", "known_since"), "id", "left")
    is_new_or_earlier = F.col("known_since").isNull() | (
        F.col("arrived_at") < F.col("known_since")
    )
    return joined.where(is_new_or_earlier).drop("known_since")


def _with_outcome(orders: DataFrame, deadline: Column, is_overdue: Column) -> DataFrame:
    arrived_at = F.col("arrived_at")
    outcome = (
        F.when(arrived_at <= F.col("received_at"), KNOWN)
        .when(arrived_at <= deadline, WAITED)
        .when(is_overdue, EXPIRED)
        .otherwise(WAITING)
    )
    released_at = F.when(arrived_at <= deadline, F.greatest(arrived_at, "received_at"))
    return orders.withColumns({"outcome": outcome, "released_at": released_at})
