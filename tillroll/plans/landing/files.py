"""Select each folder's input files and parse their headers and records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import csv_text
from tillroll.functions.text import empty_as_null
from tillroll.layout import CUSTOMERS_FILE, ORDERS_FILES
from tillroll.operators.rows import with_expensive_column
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize
from tillroll.session import get_shuffle_partitions

_LARGE_TEXT_THRESHOLD = 1 << 20


def resolve_folder_inputs(files: DataFrame) -> DataFrame:
    """Find each folder's customers file and orders file by exact name, without reading file contents.

    The preferred orders file name takes precedence even if that file is empty. Duplicate names resolve to the lowest id.
    """

    def min_file_id(name: str) -> Column:
        return F.min(F.when(F.col("file_name") == name, F.col("file_id")))

    customers_file_id = min_file_id(CUSTOMERS_FILE)
    orders_file_id = F.coalesce(*map(min_file_id, ORDERS_FILES))
    input_count = customers_file_id.isNotNull().cast(
        "int"
    ) + orders_file_id.isNotNull().cast("int")
    return files.groupBy("folder_id").agg(
        customers_file_id.alias("customers_file_id"),
        orders_file_id.alias("orders_file_id"),
        F.coalesce(
            *(F.when(min_file_id(name).isNotNull(), name) for name in ORDERS_FILES)
        ).alias("orders_file_name"),
        (input_count == 2).alias("ready"),
        (F.count("*") - input_count).alias("ignored_files"),
    )


def select_input_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the customers files and orders files selected by `resolve_folder_inputs`, each with its `header`.

    Few folders have competing candidates. Their selections are materialized so that Spark knows how small that table
    is and can join it without shuffling the file contents.
    """
    candidates = files.where(F.col("file_name").isin(CUSTOMERS_FILE, *ORDERS_FILES))
    selected_ids = F.array("customers_file_id", "orders_file_id").alias("picks")
    selections = materialize(
        resolve_folder_inputs(candidates)
        .where(F.col("ignored_files") > 0)
        .select("folder_id", selected_ids)
    )
    is_selected = F.col("picks").isNull() | F.array_contains("picks", F.col("file_id"))
    selected = with_header(
        salted_join(candidates, selections, "folder_id", "left")
        .where(is_selected)
        .select(*files.columns)
    )
    return selected.where(F.col("file_name") == CUSTOMERS_FILE), selected.where(
        F.col("file_name").isin(*ORDERS_FILES)
    )


def select_customers_files(files: DataFrame) -> DataFrame:
    """Select all customers extracts by file name and add their `header`."""
    return with_header(files.where(F.col("file_name") == CUSTOMERS_FILE))


def select_csv_files(files: DataFrame) -> DataFrame:
    """Select all files whose name ends in .csv and add their `header`."""
    return with_header(files.where(F.col("file_name").endswith(".csv")))


def with_header(files: DataFrame) -> DataFrame:
    """Add `header`, the array of each file's column names. It is empty if the file has no header."""
    return with_expensive_column(
        files,
        "header",
        csv_text.split_fields(csv_text.extract_header_line(F.col("file_text"))),
    )


def parse_raw_records(
    files: DataFrame, keep: Sequence[str], outer: bool = False
) -> DataFrame:
    """Return one row per record: the file's `keep` columns, a zero-based `index`, the raw `line` and its `fields`.

    With `outer`, a file without records yields one row of nulls. A file's text is a single value, so one task must
    split it into lines. Parsing the fields costs far more, so the lines of large files are repartitioned first.
    """
    text = F.col("file_text")
    line = (F.posexplode_outer if outer else F.posexplode)(
        csv_text.extract_record_lines(text)
    ).alias("index", "line")
    is_large = F.octet_length(text) > _LARGE_TEXT_THRESHOLD
    large_file_lines = files.where(is_large).select(
        *keep, F.col("file_id").alias("_file"), line
    )
    large_file_lines = large_file_lines.repartition(
        get_shuffle_partitions(files.sparkSession), "_file", "index"
    ).drop("_file")
    lines = files.where(~is_large).select(*keep, line).union(large_file_lines)
    return with_expensive_column(lines, "fields", csv_text.split_fields(F.col("line")))


def parse_numbered_records(files: DataFrame) -> DataFrame:
    """Return one row per record: file_id, record_no, the `written_fields` count, and one value per header field."""
    padded = F.concat(
        "fields", F.array_repeat(F.lit(""), F.col("width") - F.size("fields"))
    )
    normalized = F.transform(F.slice(padded, 1, F.col("width")), empty_as_null)
    is_complete = (F.size("fields") == F.col("width")) & ~F.array_contains("fields", "")
    return parse_raw_records(
        files.withColumn("width", F.size("header")), ["file_id", "width"]
    ).select(
        "file_id",
        (F.col("index").cast("bigint") + 1).alias("record_no"),
        F.size("fields").alias("written_fields"),
        F.when(is_complete, F.col("fields"))
        .otherwise(normalized)
        .alias("field_values"),
    )


def parse_records_by_position(
    files: DataFrame,
    positions: Mapping[str, Column],
    keep: Sequence[str] = (),
    numbered: bool = False,
) -> DataFrame:
    """Return one row per record: the file's `keep` columns, and a column for each of the `positions` in its header.

    If `numbered`, also include the record's `index` within the file.
    """
    records = parse_raw_records(
        files.withColumn("positions", F.array(*positions.values())),
        [*keep, "positions"],
    )
    values = (
        csv_text.get_field(F.col("fields"), F.col("positions")[index]).alias(name)
        for index, name in enumerate(positions)
    )
    return records.select(*keep, *(["index"] if numbered else []), *values)


def header_positions(fields: Mapping[str, str]) -> dict[str, Column]:
    """Map each column to its header position, for `parse_records_by_position`. Missing columns are read as null."""
    return {
        column: csv_text.find_column_position(F.col("header"), name)
        for name, column in fields.items()
    }
