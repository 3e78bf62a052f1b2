"""Maintenance job entry points. Jobs read a data directory and write tables to `namespace` (a new one by default)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.rows import empty_strings_to_null
from tillroll.plans.upkeep import daily, history, resends, restatement, typed, updates
from tillroll.scratch import scratch_scope
from tillroll.sources.datasets import read_customers, read_dataset, read_orders
from tillroll.sources.tables import resolve_output_table


def typed_customers(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write the customers to a typed table."""
    table = resolve_output_table(spark, "typed_customers", namespace)
    table.replace(typed.cast_customers(read_customers(spark, data_dir)))
    return table.read()


def typed_orders(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write the orders to a typed table partitioned by month."""
    table = resolve_output_table(spark, "typed_orders", namespace)
    orders = typed.cast_orders(read_orders(spark, data_dir))
    typed.write_monthly_partitions(orders, table)
    return table.read().select(*orders.columns)


def daily_report_runs(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Run the daily pipeline up to `through` (by default the last day received) and return all daily reports."""
    reports = resolve_output_table(spark, "daily_reports", namespace)
    staged = resolve_output_table(spark, "daily_orders", reports.namespace)
    daily.run_daily_pipeline(
        read_customers(spark, data_dir),
        read_orders(spark, data_dir),
        staged,
        reports,
        through,
    )
    return daily.read_daily_reports(reports)


def customer_upsert(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Upsert customer updates into a table, seeding it from the full extract if it is empty."""
    table = resolve_output_table(spark, "merged_customers", namespace)
    if not table.has_rows():
        table.replace(
            empty_strings_to_null(read_customers(spark, data_dir)).withColumn(
                "origin", F.lit("kept")
            )
        )
    updates.upsert_customers(read_dataset(spark, data_dir, "customer_updates"), table)
    return table.read()


def customer_history(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write every version of each customer with its validity interval (SCD Type 2)."""
    table = resolve_output_table(spark, "customer_history", namespace)
    history.record_history(
        table,
        read_customers(spark, data_dir),
        read_dataset(spark, data_dir, "customer_updates"),
    )
    return table.read()


def total_by_gender_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum order value by gender as of each order's arrival, so that later updates do not change historical totals."""
    customer_updates = read_dataset(spark, data_dir, "customer_updates")
    return history.total_by_gender_as_of(
        read_customers(spark, data_dir), customer_updates, read_orders(spark, data_dir)
    )


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer ids that a full refresh from the new extract would add, remove or change."""
    return updates.compute_refresh_diff(
        read_customers(spark, data_dir),
        read_dataset(spark, data_dir, "customer_refresh"),
    )


def refresh_report_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how a full customer refresh from the new extract would change each total in the gender report."""
    new_customers = read_dataset(spark, data_dir, "customer_refresh")
    return updates.compute_refresh_impact(
        read_customers(spark, data_dir), new_customers, read_orders(spark, data_dir)
    )


def delivery_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that fully or partially duplicate earlier ones, with the value that would be double-counted."""
    return resends.find_delivery_overlaps(read_orders(spark, data_dir))


def dedupe_resent_orders(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Deduplicate orders across deliveries and write them to a table."""
    table = resolve_output_table(spark, "deduplicated_orders", namespace)
    resends.store_without_resends(read_orders(spark, data_dir), table)
    return table.read()


@scratch_scope()
def late_order_restatement(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Write totals by gender as of each month's close, then restate the months that have late-arriving orders."""
    totals_table = resolve_output_table(spark, "monthly_totals", namespace)
    entries = restatement.build_ledger_entries(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )
    restatement.merge_ledger_entries(entries.where(~F.col("is_late")), totals_table)
    restatement.merge_ledger_entries(entries.where("is_late"), totals_table)
    return restatement.read_monthly_totals(totals_table)


def arrival_lag_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's order arrival lag in days, to help decide when a month is safe to close."""
    return restatement.compute_arrival_lag_percentiles(read_orders(spark, data_dir))
