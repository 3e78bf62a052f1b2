"""Test helpers for building small data directories and comparing Spark results with expected rows."""

import json
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.datasets import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def get_scale_factor_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor, such as sf0.01."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def append_part_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append one Parquet part file to a table in the data directory."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(SCHEMAS[table_name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):05}.parquet",
    )


def write_data_dir(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to a data directory and return its path. All other tables are written empty."""
    for table_name in SCHEMAS:
        append_part_file(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a table from the data directory, converting empty strings to None."""
    rows = pq.read_table(os.path.join(data_dir, f"{table_name}.parquet")).to_pylist()
    return [
        {column: None if value == "" else value for column, value in row.items()}
        for row in rows
    ]


def write_file(path: Path, text: str) -> str:
    """Write text to a file, preserving line endings, and return the path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def run_sql(
    data_dir: str | Path, sql: str, tables: Iterable[str] = SCHEMAS
) -> pa.Table:
    """Run SQL in DuckDB with the data directory's tables registered as views."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in tables:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the result has exactly the expected rows, in any order, with a small tolerance for doubles."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (collect_rows(result), expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match DuckDB's result for the SQL."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_rows_equal(actual, collect_rows(expected))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_max_partition_size(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Collect task metrics from a temporary event log. The yielded Counter is populated when the block exits.

    `read` and `shuffled` are the total input and shuffle write row counts. `largest_task` is the maximum number of
    rows read by a single task, from files and shuffles. `shuffled_bytes` is the total size of all shuffle files.
    """
    sc = spark.sparkContext._jsc.sc()
    counts = Counter()
    jvm = spark._jvm
    with TemporaryDirectory() as log_dir:
        conf = sc.getConf().set("spark.eventLog.compress", "false")
        listener_args = (
            "counted",
            jvm.scala.Option.empty(),
            jvm.java.io.File(log_dir).toURI(),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, conf, sc.hadoopConfiguration()
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield counts
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        lines = (
            line
            for path in Path(log_dir).rglob("events_*")
            for line in path.read_bytes().splitlines()
        )
        for metrics in filter(
            None, (json.loads(line).get("Task Metrics") for line in lines)
        ):
            counts["read"] += metrics["Input Metrics"]["Records Read"]
            counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            counts["shuffled_bytes"] += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            records_read = (
                metrics["Input Metrics"]["Records Read"]
                + metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
            counts["largest_task"] = max(counts["largest_task"], records_read)


def inject_task_failure(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return a DataFrame with the same rows that fails any task processing a row where `column` equals `value`."""
    return df.withColumn(
        column,
        F.when(F.col(column) == value, F.raise_error("broken")).otherwise(
            F.col(column)
        ),
    )


def _to_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(", "))
    }
    records = [
        row if isinstance(row, Mapping) else dict(zip(types, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(types))


def _sort_key(row: tuple) -> tuple:
    doubles = [value for value in row if isinstance(value, float)]
    exact_values = [value for value in row if not isinstance(value, float)]
    return (
        repr(
            [
                value.timestamp() if isinstance(value, datetime) else value
                for value in exact_values
            ]
        ),
        doubles,
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12)
    if isinstance(one, datetime) and isinstance(other, datetime):
        return one.astimezone(UTC) == other.astimezone(UTC)
    return one == other
