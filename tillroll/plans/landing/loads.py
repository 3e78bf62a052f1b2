"""Bulk load files into one staging table, with the same result as loading them sequentially."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import csv_text
from tillroll.functions.text import quoted
from tillroll.operators.ordered import OrderedRows
from tillroll.plans.landing.files import header_positions, parse_records_by_position
from tillroll.scratch import materialize
from tillroll.sources.csv_files import build_string_schema
from tillroll.sources.staging import create_staging_table, get_header_names
from tillroll.sources.tables import Table

LOADED = "loaded"
EMPTY = "empty"
REFUSED = "refused"

_LANDING_ORDER = ("modified_at", "file_id")
_COLUMN_COMPLETENESS_SCHEMA = (
    "position int, column_name string, table_rows bigint, filled_rows bigint"
)


def append_files(
    files: DataFrame, table: Table, fields: Mapping[str, str]
) -> DataFrame:
    """Append the records of every file with a compatible header, and return each file's `outcome` and `rows_inserted`.

    `fields` maps the accepted header names to the table's columns. A file with an unknown or duplicate header name
    is rejected entirely.
    """
    table.append(
        parse_records_by_position(
            files.where(csv_text.fits(F.col("header"), list(fields))),
            header_positions(fields),
        )
    )
    return _load_outcomes(files, fields)


def create_or_append_table(files: DataFrame, table: Table) -> None:
    """Append the files by column name. If the table is missing, create it from the earliest valid, non-empty file."""
    if not table.exists():
        valid_files = files.where(
            csv_text.is_valid_header(F.col("header"))
            & csv_text.has_records(F.col("file_text"))
        )
        (header,) = valid_files.agg(
            F.min_by("header", F.struct(*_LANDING_ORDER))
        ).first()
        if header is None:
            return
        create_staging_table(table, header)
    append_files(
        files,
        table,
        dict(zip(get_header_names(table), table.read().columns, strict=True)),
    )


def run_full_refreshes(
    files: DataFrame, table: Table, fields: Mapping[str, str]
) -> DataFrame:
    """Apply each file as a full refresh of the table, in arrival order, and return the load log.

    The log records the table's source file and row count after each load, so empty and rejected files show up as
    periods of stale data. Each refresh overwrites the previous one, so only the last loadable file is actually written.
    """
    table.create(build_string_schema(fields.values()))
    initial_row_count = table.read().count()
    log = materialize(_load_outcomes(files, fields))
    is_loaded = F.col("outcome") == LOADED

    (last_loaded_id,) = (
        log.where(is_loaded).agg(F.max_by("file_id", F.struct(*_LANDING_ORDER))).first()
    )
    if last_loaded_id is not None:
        table.replace(
            parse_records_by_position(
                files.where(F.col("file_id") == last_loaded_id),
                header_positions(fields),
            )
        )

    current_load = F.when(is_loaded, F.struct("file_id", "rows_inserted"))
    last_successful_load = F.coalesce(current_load, F.col("earlier_load"))
    log = (
        OrderedRows.in_slices(log, [], _LANDING_ORDER)
        .with_previous(earlier_load=current_load)
        .rows()
    )
    return log.select(
        "file_id",
        "outcome",
        "rows_inserted",
        last_successful_load["file_id"].alias("held_file_id"),
        F.coalesce(
            last_successful_load["rows_inserted"], F.lit(initial_row_count)
        ).alias("table_rows"),
    )


def column_completeness(table: Table) -> DataFrame:
    """Return the non-null count of each staging table column, or an empty DataFrame if the table does not exist."""
    if not table.exists():
        return table.spark.createDataFrame([], _COLUMN_COMPLETENESS_SCHEMA)
    df = table.read()
    column_stats = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("table_rows"),
            F.count(quoted(column)).alias("filled_rows"),
        )
        for position, (name, column) in enumerate(
            zip(get_header_names(table), df.columns, strict=True), start=1
        )
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def _load_outcomes(files: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    files_with_counts = files.withColumn(
        "records",
        F.size(csv_text.extract_record_lines(F.col("file_text"))).cast("bigint"),
    )
    header_matches = csv_text.fits(F.col("header"), list(fields))
    return files_with_counts.select(
        *_LANDING_ORDER,
        F.when(F.col("records") == 0, EMPTY)
        .when(header_matches, LOADED)
        .otherwise(REFUSED)
        .alias("outcome"),
        F.when(header_matches, F.col("records")).otherwise(0).alias("rows_inserted"),
    )
