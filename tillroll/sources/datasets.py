"""Readers for the shop's raw datasets, each stored as `<name>.parquet` (a single file or a folder of part files)."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.files import join_path, literal_path, get_size_bytes
from tillroll.layout import CUSTOMER_COLUMNS, ORDER_COLUMNS

RAW_CUSTOMER_SCHEMA = ", ".join(f"{name} string" for name in CUSTOMER_COLUMNS)
RAW_ORDER_SCHEMA = ", ".join(f"{name} string" for name in ORDER_COLUMNS)

SCHEMAS = {
    "customer_rows": RAW_CUSTOMER_SCHEMA,
    "customer_refresh": RAW_CUSTOMER_SCHEMA,
    "customer_updates": f"{RAW_CUSTOMER_SCHEMA}, delivery_id bigint, line_no bigint, received_at timestamp",
    "order_rows": f"{RAW_ORDER_SCHEMA}, delivery_id bigint, received_at timestamp",
    "landing_files": "file_id bigint, folder_id bigint, file_name string, modified_at timestamp, file_text string",
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset listed in `SCHEMAS` without transforming it."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(join_path(data_dir, f"{name}.parquet"))
    )


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full customers extract."""
    return read_dataset(spark, data_dir, "customer_rows")


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records from all orders files, each with its delivery ID and received timestamp."""
    return read_dataset(spark, data_dir, "order_rows")


def read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landing folder backlog: one row per file, including its full text."""
    return read_dataset(spark, data_dir, "landing_files")


def get_dataset_size_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    """Return the total size of the current part files of a dataset listed in `SCHEMAS`."""
    return get_size_bytes(spark, join_path(data_dir, f"{name}.parquet"))


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a dataset listed in `SCHEMAS` as a stream that picks up new part files as they arrive."""
    # A streaming source needs a folder or a glob, not a file. The braces form a glob that matches either layout.
    glob_pattern = join_path(literal_path(str(data_dir)), f"{{{name}.parquet}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**build_file_stream_options(files_per_batch))
        .parquet(glob_pattern)
    )


def build_file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Build options that cap the files per micro-batch and stop Spark from skipping files based on their age."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}
