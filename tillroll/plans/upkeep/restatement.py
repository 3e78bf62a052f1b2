"""Monthly totals by gender, both at month close and restated for late-arriving orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, to_utc_date
from tillroll.functions.numbers import null_as_zero, sum_amounts
from tillroll.functions.orders import order_amount
from tillroll.operators.pairs import join_customer_orders_weighted
from tillroll.operators.rows import filter_dated_orders, drop_cancelled
from tillroll.scratch import materialize
from tillroll.sources.tables import Table

_LEDGER_KEY_COLUMNS = ["delivery_id", "received_at", "order_month"]


def build_ledger_entries(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate each delivery by month and gender, flagging entries received after month close as `is_late`.

    A month closes at the end of the next month's first day, UTC. `orders` must include all rows received so far for
    each delivery it contains.
    """
    month_end = F.last_day("order_date").alias("month_end")
    order_cols = ["delivery_id", "received_at", month_end, "order_total"]
    sales = join_customer_orders_weighted(
        customers, filter_dated_orders(drop_cancelled(orders)), ["gender"], order_cols
    )
    entries = sales.groupBy("delivery_id", "received_at", "month_end", "gender").agg(
        F.sum("copies").alias("pairs"),
        F.sum(order_amount() * F.col("copies")).alias("total"),
    )
    is_late = to_utc_date("received_at") > F.date_add("month_end", 1)
    entries = entries.withColumns(
        {"order_month": month_label("month_end"), "is_late": is_late}
    )
    return materialize(entries.drop("month_end"))


def merge_ledger_entries(entries: DataFrame, totals_table: Table) -> list[str]:
    """Merge ledger entries into the monthly totals, overwriting only the affected months, and return those months.

    Entries are upserted into `<totals_table>_ledger`, from which the totals are recomputed. A delivery that has gained
    rows is therefore counted in full, and the merge is idempotent, even after a partial failure.
    """
    ledger = totals_table.sibling("ledger")
    ledger.replace_keys(entries, _LEDGER_KEY_COLUMNS, outdated=entries)
    # Safe to collect: order dates span one century, so there are at most 1,200 months.
    affected_months = sorted(
        row.order_month for row in entries.select("order_month").distinct().collect()
    )
    restated = (
        ledger.read()
        .where(F.col("order_month").isin(affected_months))
        .groupBy("order_month", "gender")
        .agg(
            sum_amounts(_measure_by_lateness(False, "total")).alias("closed_total"),
            null_as_zero(F.sum(_measure_by_lateness(True, "pairs"))).alias(
                "late_pairs"
            ),
            sum_amounts("total").alias("restated_total"),
        )
    )
    totals_table.replace_partitions(
        restated.repartition(max(len(affected_months), 1), "order_month"), "order_month"
    )
    return affected_months


def read_monthly_totals(totals_table: Table) -> DataFrame:
    """Read the monthly totals, with `order_month` as the first column."""
    return totals_table.read().select(
        "order_month", "gender", "closed_total", "late_pairs", "restated_total"
    )


def compute_arrival_lag_percentiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99, 100)
) -> DataFrame:
    """Compute percentiles of the days from order date to receipt for each month's non-cancelled orders.

    This shows how long to wait before closing a month. Orders dated after their receipt have no valid lag and are only
    counted, in `postdated_orders` for the month they were received. Each month's window has one row per day of lag.
    """
    received_date = to_utc_date("received_at")
    lag_days = F.when(
        F.col("order_date") <= received_date, F.datediff(received_date, "order_date")
    ).alias("lag")
    lag_counts = filter_dated_orders(drop_cancelled(orders)).groupBy(
        F.trunc(F.least("order_date", received_date), "month").alias("month"), lag_days
    )
    lag_counts = lag_counts.agg(
        F.count(lag_days).alias("orders"),
        F.count_if(lag_days.isNull()).alias("postdated"),
    )
    month_window = Window.partitionBy("month")
    lag_counts = lag_counts.withColumns(
        {
            "arrived": F.sum("orders").over(month_window.orderBy("lag")),
            "kept_orders": F.sum("orders").over(month_window),
        }
    )

    def lag_percentile(percent: int) -> Column:
        meets_threshold = 100 * F.col("arrived") >= percent * F.col("kept_orders")
        return F.min(F.when(meets_threshold, F.col("lag"))).alias(
            f"days_to_{percent}_percent"
        )

    by_month = lag_counts.groupBy(
        month_label("month").alias("order_month"), "kept_orders"
    )
    return by_month.agg(
        *map(lag_percentile, percentiles), F.sum("postdated").alias("postdated_orders")
    )


def _measure_by_lateness(is_late: bool, measure: str) -> Column:
    return F.when(F.col("is_late") == is_late, F.col(measure))
