"""Run the backlog jobs on a data directory. Output tables are written to `namespace`, or to a new one if omitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.layout import CUSTOMER_FIELDS, ORDER_FIELDS
from tillroll.plans.landing import audits, consolidated, files, folders, loads
from tillroll.scratch import scratch_scope
from tillroll.sources.datasets import read_landing_files
from tillroll.sources.tables import resolve_output_table


def landing_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each folder's two input files and whether both are present."""
    return files.resolve_folder_inputs(read_landing_files(spark, data_dir))


def csv_scan_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record of every CSV file as strings, padded or truncated to the header width."""
    return files.parse_numbered_records(
        files.select_csv_files(read_landing_files(spark, data_dir))
    ).drop("written_fields")


def csv_scan_ragged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the padded or truncated records, each with its original field count and the values loaded."""
    records = files.parse_numbered_records(
        files.select_csv_files(read_landing_files(spark, data_dir))
    )
    return records.where(F.col("written_fields") != F.size("field_values"))


def header_key_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each CSV file's header columns and flag its join key."""
    return audits.declared_columns(read_landing_files(spark, data_dir))


def csv_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the short, long and multi-line records in each CSV file."""
    return audits.audit_records(read_landing_files(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the input files whose header differs from the expected schema, with the differences."""
    return audits.detect_header_drift(read_landing_files(spark, data_dir))


def folder_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of the report job for each folder."""
    return folders.folder_outcomes(read_landing_files(spark, data_dir))


def folder_reports(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Build and store a gender or age report for each folder."""
    reports = resolve_output_table(spark, "folder_reports", namespace)
    folders.store_folder_reports(read_landing_files(spark, data_dir), reports)
    return reports.read()


def consolidated_backlog_report(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Merge all folders into one customers table and one orders table, and store order totals by gender and age."""
    report = resolve_output_table(spark, "consolidated", namespace)
    customers, orders, rejected = map(
        report.sibling, ("customers", "orders", "refused_files")
    )
    consolidated.consolidate(
        read_landing_files(spark, data_dir), customers, orders, rejected
    )
    report.replace(consolidated.totals_by_segment(customers.read(), orders.read()))
    return report.read()


@scratch_scope()
def load_orders_append(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Append every folder's orders to one table and return it. Each file's outcome is logged to a sibling table."""
    orders = resolve_output_table(spark, "backlog_orders", namespace)
    _, orders_files = files.select_input_files(read_landing_files(spark, data_dir))
    orders.sibling("loads").append(
        loads.append_files(orders_files, orders, ORDER_FIELDS)
    )
    return orders.read()


@scratch_scope()
def load_replace_history(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Fully refresh one customers table from each customers file in turn, and return the stored load log."""
    customers = resolve_output_table(spark, "refreshed_customers", namespace)
    customers_files = files.select_customers_files(read_landing_files(spark, data_dir))
    log = customers.sibling("loads")
    log.replace_keys(
        loads.run_full_refreshes(customers_files, customers, CUSTOMER_FIELDS),
        ["file_id"],
    )
    return log.read()


def staging_table_columns(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Append all customers files to a table with the first valid file's schema, and report column completeness."""
    customers = resolve_output_table(spark, "backlog_customers", namespace)
    loads.create_or_append_table(
        files.select_customers_files(read_landing_files(spark, data_dir)), customers
    )
    return loads.column_completeness(customers)
