"""Audit raw landing files for data quality issues that permissive parsing would hide."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import csv_text
from tillroll.layout import CUSTOMER_HEADER, CUSTOMERS_FILE, ORDER_HEADER, ORDERS_FILES
from tillroll.plans.landing.files import (
    select_csv_files,
    with_header,
    parse_raw_records,
)


def declared_columns(files: DataFrame) -> DataFrame:
    """Return one row per header field of each CSV file, with `is_key` marking the report's join key."""
    csv_files = select_csv_files(files).withColumn(
        "key_position", csv_text.find_join_key_position(F.col("header"))
    )
    fields = csv_files.select(
        "file_id", "key_position", F.posexplode("header").alias("index", "column_name")
    )
    position = F.col("index") + 1
    return fields.select(
        "file_id",
        position.alias("position"),
        "column_name",
        (position == F.col("key_position")).alias("is_key"),
    )


def audit_records(files: DataFrame) -> DataFrame:
    """Count the records in each CSV file that would be padded or truncated on load, or that span multiple lines."""
    text, line = F.col("file_text"), F.col("line")
    csv_files = select_csv_files(files).withColumns(
        {
            "has_bom": text.startswith(csv_text.BYTE_ORDER_MARK),
            "header_fields": F.size("header"),
        }
    )
    file_cols = ["file_id", "has_bom", "header_fields"]
    return (
        parse_raw_records(csv_files, file_cols, outer=True)
        .groupBy(*file_cols)
        .agg(
            F.count(line).alias("record_count"),
            F.count_if(F.array_size("fields") < F.col("header_fields")).alias(
                "short_records"
            ),
            F.count_if(F.array_size("fields") > F.col("header_fields")).alias(
                "long_records"
            ),
            F.count_if(line.contains("\n") | line.contains("\r")).alias(
                "multiline_records"
            ),
        )
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Find input files with a non-standard header, reporting missing, unexpected, duplicate or reordered columns."""
    header = F.col("header")
    is_customers_file = F.col("file_name") == CUSTOMERS_FILE
    expected_header = F.when(is_customers_file, F.lit(list(CUSTOMER_HEADER))).otherwise(
        F.lit(list(ORDER_HEADER))
    )
    input_files = with_header(
        files.where(F.col("file_name").isin(CUSTOMERS_FILE, *ORDERS_FILES))
    )
    return input_files.where(header != expected_header).select(
        "file_id",
        F.array_except(expected_header, header).alias("missing_names"),
        F.array_except(header, expected_header).alias("unexpected_names"),
        csv_text.has_repeats(header).alias("has_repeats"),
        # array_intersect preserves the order of its first argument.
        (
            F.array_intersect(header, expected_header)
            != F.array_intersect(expected_header, header)
        ).alias("reordered"),
    )
