"""Streaming jobs that process all available data in a data directory and then stop.

Each job stores its tables and checkpoint in `namespace`, or in a new namespace if none is given. Rerunning with the
same namespace processes only the part files added to the data directory since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.datasets import (
    get_dataset_size_bytes,
    read_customers,
    stream_dataset,
)
from tillroll.sources.tables import Table, resolve_output_table
from tillroll.streaming import ingest, restated, spells, totals, waiting
from tillroll.streaming.runs import StreamRun


def stream_ready_folders(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Return the landing folders in which both inputs have arrived."""
    output_table = resolve_output_table(spark, "ready_folders", namespace)
    ingest.track_ready_folders(
        stream_dataset(spark, data_dir, "landing_files"),
        output_table,
        _build_stream_run(output_table),
    )
    return output_table.read()


def stream_dedupe_orders(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Deduplicate order rows across all deliveries."""
    output_table = resolve_output_table(spark, "distinct_orders", namespace)
    backlog_bytes = get_dataset_size_bytes(spark, data_dir, "order_rows")
    ingest.stream_deduplicated_orders(
        _orders(spark, data_dir),
        output_table,
        _build_stream_run(output_table),
        backlog_bytes,
    )
    return ingest.read_appended_rows(output_table)


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Upsert customer updates and return the latest record for each customer."""
    output_table = resolve_output_table(spark, "latest_customers", namespace)
    ingest.stream_latest_customers(
        stream_dataset(spark, data_dir, "customer_updates"),
        output_table,
        _build_stream_run(output_table),
    )
    return output_table.read()


def stream_daily_age_totals(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Return order totals by day and age bucket. Orders over a week late are counted separately and not summed."""
    output_table = resolve_output_table(spark, "daily_age_totals", namespace)
    totals.stream_daily_totals_by_age(
        read_customers(spark, data_dir),
        _orders(spark, data_dir),
        output_table,
        _build_stream_run(output_table),
    )
    return _read_with_double_total(output_table)


def stream_delivery_monitor(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Return invalid row counts per delivery, with an alert when most rows have the same error."""
    output_table = resolve_output_table(spark, "delivery_figures", namespace)
    totals.monitor_deliveries(
        read_customers(spark, data_dir),
        _orders(spark, data_dir),
        output_table,
        _build_stream_run(output_table),
    )
    return output_table.read()


def stream_buying_spells(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Return each buyer's purchase sessions, which show churn and reactivation."""
    output_table = resolve_output_table(spark, "buying_spells", namespace)
    spells.stream_purchase_sessions(
        _orders(spark, data_dir), output_table, _build_stream_run(output_table)
    )
    return _read_with_double_total(output_table)


def stream_orders_awaiting_customer(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Return orders with no match in the customer snapshot, and whether the customer arrived within seven days."""
    output_table = resolve_output_table(spark, "held_orders", namespace)
    updates = stream_dataset(spark, data_dir, "customer_updates")
    waiting.buffer_unmatched_orders(
        read_customers(spark, data_dir),
        updates,
        _orders(spark, data_dir),
        output_table,
        _build_stream_run(output_table),
    )
    return waiting.finalize_outcomes(output_table)


def stream_restated_totals(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Return order totals by each buyer's current gender and age bucket, streaming both orders and customer updates."""
    output_table = resolve_output_table(spark, "restated_totals", namespace)
    customers = read_customers(spark, data_dir)
    updates = stream_dataset(spark, data_dir, "customer_updates")
    restated.keep_restated_totals(
        customers,
        updates,
        _orders(spark, data_dir),
        output_table,
        _build_stream_run(output_table),
    )
    return _read_with_double_total(output_table).where(F.col("kept_pairs") > 0)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_dataset(spark, data_dir, "order_rows")


def _build_stream_run(table: Table) -> StreamRun:
    return StreamRun(table.side_folder("checkpoint"))


def _read_with_double_total(table: Table) -> DataFrame:
    return table.read().withColumn("order_total", F.col("order_total").cast("double"))
