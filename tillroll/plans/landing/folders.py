"""Run the report job for all backlog folders at once. A failed folder does not block the others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import csv_text
from tillroll.functions.numbers import null_as_zero
from tillroll.operators.report import (
    REQUIRED_CUSTOMER_COLUMNS,
    REQUIRED_ORDER_COLUMNS,
    choose_dimension,
    report_bars,
    aggregate_report_cells,
)
from tillroll.plans.landing.files import (
    select_input_files,
    resolve_folder_inputs,
    header_positions,
    parse_records_by_position,
)
from tillroll.scratch import scratch_scope
from tillroll.sources.tables import Table

# Input file validation errors, in the order a run checks for them.
_FILE_ERRORS = ("not_loaded", "no_key", "missing_column")


def build_folder_reports(files: DataFrame) -> DataFrame:
    """Build the report bars for each folder. Folders whose run would fail produce no rows."""
    return report_bars(
        _aggregate_folder_cells(*_validate_inputs(files)), per=["folder_id"]
    )


@scratch_scope()
def store_folder_reports(files: DataFrame, reports: Table) -> None:
    """Overwrite the reports of the given folders, deleting the previous report of any folder that now fails.

    Reports for other folders are left unchanged.
    """
    reports.replace_keys(build_folder_reports(files), ["folder_id"], outdated=files)


def folder_outcomes(files: DataFrame) -> DataFrame:
    """Return each folder's first failed check, or its report dimension if all checks pass.

    `kept_pairs` is null if the run fails before the join.
    """
    customers, orders = _validate_inputs(files)
    errors = (
        customers.unionByName(orders)
        .groupBy("folder_id")
        .agg(F.min("fault").alias("fault"))
    )
    join_stats = _aggregate_folder_cells(customers, orders).groupBy("folder_id")
    join_stats = join_stats.agg(
        F.sum("pairs").alias("pairs"), F.count("gender").alias("genders")
    )
    failure_reason = (
        F.when(F.col("customers_file_id").isNull(), "missing_customers")
        .when(F.col("orders_file_id").isNull(), "missing_orders")
        .otherwise(F.get(F.lit(list(_FILE_ERRORS)), "fault"))
    )
    outcome = F.coalesce(
        failure_reason,
        choose_dimension(F.col("pairs"), F.col("genders")),
        F.lit("no_rows"),
    )
    folders = (
        resolve_folder_inputs(files)
        .join(errors, "folder_id", "left")
        .join(join_stats, "folder_id", "left")
    )
    return folders.select(
        "folder_id",
        outcome.alias("outcome"),
        F.when(failure_reason.isNull(), null_as_zero("pairs")).alias("kept_pairs"),
    )


def _aggregate_folder_cells(
    customers_files: DataFrame, orders_files: DataFrame
) -> DataFrame:
    customers = _parse_valid_files(customers_files, ["age", "gender"])
    orders = _parse_valid_files(orders_files, REQUIRED_ORDER_COLUMNS)
    return aggregate_report_cells(customers, orders, per=["folder_id"])


def _parse_valid_files(
    checked_files: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Parse the files that passed validation. Ids are prefixed with the folder id so they only join within a folder."""
    positions = {
        "id": csv_text.find_join_key_position(F.col("header")),
        **header_positions({name: name.lower() for name in column_names}),
    }
    records = parse_records_by_position(
        checked_files.where(F.col("fault").isNull()), positions, keep=["folder_id"]
    )
    return records.withColumn(
        "id", F.concat(F.col("folder_id").cast("string"), F.lit(":"), "id")
    )


def _validate_inputs(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the folders' customers files and orders files, each with its first validation error in `fault`."""
    customers, orders = select_input_files(files)
    return (
        customers.withColumn("fault", _first_error_index(REQUIRED_CUSTOMER_COLUMNS)),
        orders.withColumn("fault", _first_error_index(REQUIRED_ORDER_COLUMNS)),
    )


def _first_error_index(required_columns: Sequence[str]) -> Column:
    """Return the index in `_FILE_ERRORS` of a file's first validation error, or null if the file is valid."""
    header = F.col("header")
    is_loadable = csv_text.is_valid_header(header) & csv_text.has_records(
        F.col("file_text")
    )
    return (
        F.when(~is_loadable, _FILE_ERRORS.index("not_loaded"))
        .when(
            csv_text.find_join_key_position(header) == 0, _FILE_ERRORS.index("no_key")
        )
        .when(
            F.size(F.array_except(F.lit(list(required_columns)), header)) > 0,
            _FILE_ERRORS.index("missing_column"),
        )
    )
