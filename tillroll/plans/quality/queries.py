"""Data quality queries over a data directory. Output tables are written to `namespace`, or a new one by default."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.layout import CUSTOMER_COLUMNS, ORDER_COLUMNS
from tillroll.plans.quality import dates, deliveries, gate, keys, profile, rules
from tillroll.sources.datasets import read_customers, read_dataset, read_orders
from tillroll.sources.tables import resolve_output_table


def validate_orders(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Count the orders that violate each quality rule and write the counts to a table."""
    output_table = resolve_output_table(spark, "order_validation", namespace)
    output_table.replace(
        rules.order_rule_counts(
            read_customers(spark, data_dir), read_orders(spark, data_dir)
        )
    )
    return output_table.read()


def validate_customers(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Count the customer rows that violate each quality rule and write the counts to a table."""
    output_table = resolve_output_table(spark, "customer_validation", namespace)
    output_table.replace(rules.customer_rule_counts(read_customers(spark, data_dir)))
    return output_table.read()


def quarantine_orders(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Split the orders into accepted and quarantine tables and return the quarantined rows."""
    quarantine_table = resolve_output_table(spark, "quarantined_orders", namespace)
    accepted_table = resolve_output_table(
        spark, "accepted_orders", quarantine_table.namespace
    )
    rules.split_orders(
        read_customers(spark, data_dir),
        read_orders(spark, data_dir),
        accepted_table,
        quarantine_table,
    )
    return quarantine_table.read()


def quality_gated_report(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Run the orders through the quality gate, then write the published, held and resent totals by gender."""
    report_table = resolve_output_table(spark, "gated_report", namespace)
    customers = read_customers(spark, data_dir)
    kinds = gate.GatedOrders._fields
    tables = gate.GatedOrders(
        *(
            resolve_output_table(spark, f"{kind}_orders", report_table.namespace)
            for kind in kinds
        )
    )
    gate.gate_orders(customers, read_orders(spark, data_dir), tables)
    report_table.replace(gate.gated_totals(customers, tables))
    return report_table.read()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in the customer and order datasets."""

    def profile_table(table_name: str, columns: Sequence[str]) -> DataFrame:
        column_stats = profile.profile_columns(
            read_dataset(spark, data_dir, table_name), columns
        )
        return column_stats.select(F.lit(table_name).alias("table_name"), "*")

    return profile_table("customer_rows", CUSTOMER_COLUMNS).unionByName(
        profile_table("order_rows", ORDER_COLUMNS)
    )


def orphan_order_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids in orders that match no customer, with the order value excluded from the report."""
    return keys.find_orphan_keys(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def duplicate_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer ids and the amount by which they overstate the reported total."""
    return keys.find_duplicate_keys(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all loaded orders with the reported total."""
    return keys.reconcile_order_totals(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def repaired_total_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals by gender after fixing export formatting issues, for comparison with the raw report."""
    return keys.repaired_total_by_gender(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order files that duplicate the entire contents of an earlier file."""
    return deliveries.find_duplicate_deliveries(read_orders(spark, data_dir))


def repaired_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparseable and future order dates with their suggested repairs."""
    return dates.suggest_date_repairs(read_orders(spark, data_dir))
