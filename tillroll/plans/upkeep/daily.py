"""Daily incremental load: append newly received orders and store each day's running totals by gender.

Both tables are partitioned into ranges of consecutive days, keyed by start date. The latest day is still open to new
orders, so it has its own partition, which the next run overwrites. Older partitions are immutable. A partition becomes
visible only once fully written, so the latest one serves as the table's high-water mark and no other state is needed.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import start_of_utc_day, to_utc_date
from tillroll.functions.numbers import TOTAL_TYPE
from tillroll.functions.orders import order_amount
from tillroll.operators.pairs import join_customer_orders_weighted
from tillroll.operators.rows import empty_strings_to_null, drop_cancelled
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources.tables import Table

_LOADED_FROM_COLUMN = "loaded_from"
_REPORTS_SCHEMA = f"run_date date, gender string, added_total {TOTAL_TYPE}, order_total {TOTAL_TYPE}, {_LOADED_FROM_COLUMN} date"
_DAY = timedelta(days=1)


def run_daily_pipeline(
    customers: DataFrame,
    orders: DataFrame,
    staged: Table,
    reports: Table,
    through: date | None,
) -> None:
    """Load and report all pending UTC days up to and including `through`, or all received days if it is None.

    A partial day can be processed: a day is closed only once a later day has orders. Reruns are idempotent, and a run
    after an interruption backfills all missed days in one pass.
    """
    stage_new_days(orders, staged, through)
    report_new_days(customers, staged, reports)


def stage_new_days(orders: DataFrame, staged: Table, through: date | None) -> None:
    """Stage orders received on or after the open day, up to and including `through`."""
    if open_day := _get_latest_partition_date(staged):
        orders = orders.where(F.col("received_at") >= start_of_utc_day(open_day))
    if through:
        orders = orders.where(F.col("received_at") < start_of_utc_day(through + _DAY))
    first_day, last_day = orders.agg(
        to_utc_date(F.min("received_at")), to_utc_date(F.max("received_at"))
    ).first()
    if last_day:
        _write_daily_partitions(
            empty_strings_to_null(orders),
            staged,
            first_day,
            last_day,
            F.col("received_at") >= start_of_utc_day(last_day),
        )


@scratch_scope()
def report_new_days(customers: DataFrame, staged: Table, reports: Table) -> None:
    """Write reports for the open day and all later staged days, without rereading orders from closed days."""
    reports.create(StructType.fromDDL(_REPORTS_SCHEMA), _LOADED_FROM_COLUMN)
    staged_dates = sorted(map(date.fromisoformat, staged.partition_values()))
    if not staged_dates:
        return
    first_day = _get_latest_partition_date(reports) or staged_dates[0]
    orders = (
        staged.read()
        .where(F.col(_LOADED_FROM_COLUMN) >= first_day)
        .withColumn("run_date", to_utc_date("received_at"))
    )
    sales = join_customer_orders_weighted(
        customers, drop_cancelled(orders), ["gender"], ["run_date", "order_total"]
    )
    deltas = sales.groupBy("gender", "run_date").agg(
        F.sum(order_amount() * F.col("copies")).alias("added")
    )
    if closed_dates := [
        day
        for day in map(date.fromisoformat, reports.partition_values())
        if day < first_day
    ]:
        previous_by_gender = (
            reports.read()
            .where(F.col(_LOADED_FROM_COLUMN) == max(closed_dates))
            .groupBy("gender")
        )
        deltas = deltas.union(
            previous_by_gender.agg(
                F.max("run_date"), F.max_by("order_total", "run_date")
            )
        )
    run_dates = orders.select("run_date").distinct()
    daily_totals = _compute_daily_running_totals(
        deltas, run_dates.agg(F.max("run_date")).scalar()
    ).join(run_dates, "run_date", "left_semi")
    _write_daily_partitions(
        materialize(daily_totals),
        reports,
        first_day,
        staged_dates[-1],
        F.col("run_date") >= staged_dates[-1],
    )


def read_daily_reports(reports: Table) -> DataFrame:
    """Read all daily reports, with each gender's daily increment and running total."""
    total_cols = (F.col(name).cast("double") for name in ("added_total", "order_total"))
    return reports.read().select("run_date", "gender", *total_cols)


def _compute_daily_running_totals(deltas: DataFrame, last_day: Column) -> DataFrame:
    """Compute each gender's running total, forward-filled from its first delta. The window holds one row per day."""
    window = Window.partitionBy("gender").orderBy("run_date")
    end_date = F.coalesce(F.date_sub(F.lead("run_date").over(window), 1), last_day)
    intervals = deltas.withColumns(
        {"order_total": F.sum("added").over(window), "until": end_date}
    )
    exploded = intervals.withColumn(
        "day", F.explode(F.sequence(F.lit(0), F.datediff("until", "run_date")))
    )
    return exploded.select(
        F.date_add("run_date", "day").alias("run_date"),
        "gender",
        F.when(F.col("day") == 0, F.col("added")).otherwise(0).alias("added_total"),
        "order_total",
    )


def _write_daily_partitions(
    df: DataFrame, table: Table, first_day: date, open_day: date, is_open: Column
) -> None:
    """Write the closed days before the open day, so that the next run rewrites them after a failure in between."""
    if first_day < open_day:
        table.replace_partition(df.where(~is_open), _LOADED_FROM_COLUMN, first_day)
    table.replace_partition(df.where(is_open), _LOADED_FROM_COLUMN, open_day)


def _get_latest_partition_date(table: Table) -> date | None:
    return max(map(date.fromisoformat, table.partition_values()), default=None)
