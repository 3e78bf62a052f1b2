"""Streaming ingestion into staging tables."""

import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from tillroll.files import literal_path
from tillroll.layout import (
    CUSTOMERS_FILE,
    ORDER_COLUMNS,
    ORDER_FIELDS,
    ORDER_HEADER,
    ORDERS_FILES,
)
from tillroll.operators.rows import empty_strings_to_null, from_header_names
from tillroll.plans.upkeep.updates import get_latest_updates
from tillroll.session import (
    get_max_partition_bytes,
    get_shuffle_partitions,
    using_settings,
)
from tillroll.sources.csv_files import read_csv_files, build_string_schema
from tillroll.sources.datasets import build_file_stream_options
from tillroll.sources.tables import Table
from tillroll.streaming.keyed_table import KeyedTable
from tillroll.streaming.runs import StreamRun

_BATCH_ID_COLUMN = "batch_id"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Grouping orders by all columns takes roughly 100 times their on-disk size in memory.
_DISTINCT_BYTES_PER_TASK = 3 << 20


def ingest_orders(
    landing_folder: str,
    target_table: Table,
    run: StreamRun,
    archive_folder: str | None = None,
    files_per_batch: int = 10_000,
    multi_line: bool | None = None,
) -> StreamingQuery:
    """Append each orders CSV file in the landing folder to the table exactly once.

    The checkpoint tracks processed files by path, so each delivery needs a unique name and must be moved into the
    folder atomically. A file with a non-standard header fails the query. If `archive_folder` is set, Spark moves
    processed files there about one batch later, which keeps the landing folder fast to list.

    The stream only lists files. Each micro-batch is read by `read_csv_files` with the given `multi_line`, so a file
    yields the same rows as in a batch load.
    """
    reader = target_table.spark.readStream.format("binaryFile").schema(
        _BINARY_FILE_SCHEMA
    )
    reader = reader.options(**build_file_stream_options(files_per_batch))
    if archive_folder:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=archive_folder)
    append_batch = _make_batch_appender(
        target_table, build_string_schema(ORDER_COLUMNS)
    )

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: a batch has at most `files_per_batch` files.
        if paths := [file.path for file in files_df.collect()]:
            orders_df = read_csv_files(
                files_df.sparkSession, paths, ORDER_HEADER, multi_line
            )
            append_batch(
                empty_strings_to_null(from_header_names(orders_df, ORDER_FIELDS)),
                batch_id,
            )

    return run.start(
        reader.load(literal_path(landing_folder)).select("path"), process_batch
    )


def stream_deduplicated_orders(
    orders_df: DataFrame, target_table: Table, run: StreamRun, max_batch_bytes: int = 0
) -> StreamingQuery:
    """Append the first occurrence of each distinct order row, dropping duplicates however late they arrive.

    `dropDuplicates` would shuffle all duplicates of a row to one task. An aggregation combines them before the shuffle:
    it tracks the timestamps of the first and latest batches containing the row, and the row is new if they are equal.

    Each task holds its distinct rows for a batch in memory, so the state partition count is sized for
    `max_batch_bytes`, the on-disk size of the largest expected batch. Spark fixes that count when the checkpoint is
    created. Files are read in small splits only until this function returns; after that, a run with a trigger interval
    uses `spark.sql.files.maxPartitionBytes`.
    """
    timestamped_df = empty_strings_to_null(orders_df.select(*ORDER_COLUMNS)).withColumn(
        "batch_time", F.current_timestamp()
    )
    flagged_df = timestamped_df.groupBy(*ORDER_COLUMNS).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    new_orders_df = flagged_df.where("is_new").drop("is_new")
    run = replace(
        run,
        settings={
            **_build_state_partition_config(orders_df.sparkSession, max_batch_bytes),
            **run.settings,
        },
    )
    # A file source takes its split settings from the session that created it, not from the query's cloned session.
    with using_settings(
        orders_df.sparkSession, _build_small_split_config(orders_df.sparkSession)
    ):
        return run.start(
            new_orders_df,
            _make_batch_appender(target_table, new_orders_df.schema),
            "update",
        )


def stream_latest_customers(
    updates_df: DataFrame, target_table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert the latest record for each customer. Duplicate or stale updates have no effect, whenever they arrive."""
    latest_df = get_latest_updates(updates_df)
    return run.start(
        latest_df, KeyedTable(target_table, latest_df.schema, ["id"]).upsert, "update"
    )


def track_ready_folders(
    files_df: DataFrame, target_table: Table, run: StreamRun
) -> StreamingQuery:
    """Maintain a table of folders that contain both inputs, with the time each became ready to process."""
    is_customers_file = F.col("file_name") == CUSTOMERS_FILE
    folders_df = (
        files_df.where(F.col("file_name").isin(CUSTOMERS_FILE, *ORDERS_FILES))
        .groupBy("folder_id")
        .agg(
            F.min(F.when(is_customers_file, F.col("modified_at"))).alias(
                "customers_at"
            ),
            F.min(F.when(~is_customers_file, F.col("modified_at"))).alias("orders_at"),
        )
    )
    ready_df = folders_df.dropna().withColumn(
        "ready_at", F.greatest("customers_at", "orders_at")
    )
    return run.start(
        ready_df,
        KeyedTable(target_table, ready_df.schema, ["folder_id"]).upsert,
        "update",
    )


def read_appended_rows(table: Table) -> DataFrame:
    """Read the rows written by `ingest_orders` or `stream_deduplicated_orders`."""
    return table.read().drop(_BATCH_ID_COLUMN)


def _build_small_split_config(spark: SparkSession) -> dict[str, str]:
    """Build Spark config that limits the input size per task while still packing tiny files together."""
    split_bytes = min(get_max_partition_bytes(spark), _DISTINCT_BYTES_PER_TASK)
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(split_bytes // 32),
    }


def _build_state_partition_config(
    spark: SparkSession, max_batch_bytes: int
) -> dict[str, str]:
    """Build Spark config that scales the state partition count with batch size to bound the data per partition."""
    num_partitions = math.ceil(max_batch_bytes / _DISTINCT_BYTES_PER_TASK)
    if num_partitions <= get_shuffle_partitions(spark):
        return {}
    # Snapshot often, because each state partition holds a write buffer in executor memory until its next snapshot.
    return {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.stateStore.minDeltasForSnapshot": "1",
    }


def _make_batch_appender(
    table: Table, schema: StructType
) -> Callable[[DataFrame, int], None]:
    """Create the table if needed and return an idempotent writer that overwrites one partition per micro-batch."""
    table.create(
        schema.toNullable().add(_BATCH_ID_COLUMN, LongType()), _BATCH_ID_COLUMN
    )
    return lambda batch_df, batch_id: table.replace_partition(
        batch_df, _BATCH_ID_COLUMN, batch_id
    )
