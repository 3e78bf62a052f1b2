"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import ParamSpec

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.errors import JobError
from tillroll.files import join_path, literal_path, create_temp_folder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_Arguments = ParamSpec("_Arguments")
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a session within one process may leave that unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise JobError(
            f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can read and write."
        )
    return _get_process_temp_dir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the scratch directory."""
    return join_path(get_scratch_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the data materialized within this scope on exit. Use as a context manager or a job decorator.

    Results must be written to permanent storage before the scope exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and keep it in scratch storage until the `scratch_scope` or the application ends.

    This truncates the lineage. Unlike a checkpoint, Parquet allows column pruning and gives Spark accurate size statistics.
    """
    return _materialize_in_scope(_scope.get(), df)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count its rows in the same pass."""
    observation = Observation()
    materialized = materialize(df.observe(observation, F.count("*").alias("rows")))
    return materialized, observation.get["rows"]


def keeping_only_result(
    job: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a job to `materialize` its result and then delete its intermediate scratch data."""

    @functools.wraps(job)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        parent_scope = _scope.get()
        with scratch_scope():
            return _materialize_in_scope(parent_scope, job(*args, **kwargs))

    return wrapper


def _materialize_in_scope(scope: ExitStack | None, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    temp_dir, cleanup = create_temp_folder(spark, get_scratch_dir(spark))
    if scope:
        scope.callback(cleanup)
    df.write.mode("append").parquet(temp_dir)
    return spark.read.schema(df.schema).parquet(literal_path(temp_dir))


@functools.cache
def _get_process_temp_dir() -> str:
    return "file:" + tempfile.mkdtemp(prefix="tillroll-")
