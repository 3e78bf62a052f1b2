"""SparkSession creation and configuration helpers. The jobs can also run in any existing session."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # If every customer partition fits this threshold, AQE uses a shuffled hash join and avoids sorting the orders.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing call sites costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Compile generated code once and reuse it, including in sessions cloned by streaming queries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# Cap the task count, because Spark can greatly overestimate the size of derived DataFrames.
_MAX_TASKS = 20_000


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, resource sizing and scratch directory come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName("tillroll")
        .config(map={**_DEFAULT_CONFIG, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame fits Spark's threshold for a broadcast join, which avoids shuffling the other side."""
    return (
        estimate_size_bytes(df)
        <= _get_sql_conf(df.sparkSession).autoBroadcastJoinThreshold()
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a file scan, this is the size of the files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Return the task count that gives each task about `bytes_per_task`, based on `estimate_size_bytes`.

    The count is at least the default parallelism, so no core is idle. Falls back to `get_shuffle_partitions` if the
    size is unknown.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    if size_bytes >= _get_sql_conf(spark).defaultSizeInBytes():
        return get_shuffle_partitions(spark)
    return max(
        min(math.ceil(size_bytes / bytes_per_task), _MAX_TASKS),
        spark.sparkContext.defaultParallelism,
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    return _get_sql_conf(spark).numShufflePartitions()


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes that one task reads from a splittable file."""
    return _get_sql_conf(spark).filesMaxPartitionBytes()


def get_min_split_bytes(spark: SparkSession) -> int:
    """Return the size in bytes up to which Spark never splits a file."""
    return min(
        get_max_partition_bytes(spark), _get_sql_conf(spark).filesOpenCostInBytes()
    )


def with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin a scan's input splits so that every later query reads the same partitions.

    Spark would otherwise recompute the splits for each query, based on the settings and core count at that time.
    """
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _get_sql_conf(spark: SparkSession) -> JavaObject:
    return spark._jsparkSession.sessionState().conf()
