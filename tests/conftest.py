"""Shared fixtures for the Spark session and test data directories."""

import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import get_scale_factor_dir, write_data_dir
from tillroll.session import build_session, using_settings
from tillroll.sources.tables import Table, resolve_output_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    # The suite's many short jobs run faster with only the JVM's C1 compiler.
    jvm_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{jvm_options} -Dderby.stream.error.file={spark_dir / 'derby.log'}",
            "spark.log.level": "OFF",
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Hadoop spawns a process for each local file it creates, so skip checksum files and _SUCCESS markers.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        }
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture
def table(spark: SparkSession) -> Table:
    """Return a reference to a table that does not exist yet, in an isolated namespace."""
    return resolve_output_table(spark, "stock")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return (
        get_scale_factor_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )
