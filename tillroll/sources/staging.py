"""Load extracts into staging tables whose columns are all strings.

The first load defines the table schema from its header. Later loads never alter the schema.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.errors import LoadError, ReportError
from tillroll.files import join_path
from tillroll.operators.rows import empty_strings_to_null, select_exact
from tillroll.sources.csv_files import read_csv
from tillroll.sources.tables import Table, create_namespace

_HEADER_NAME_KEY = "header_name"


class LoadMode(StrEnum):
    """Whether a load appends to a table or overwrites it."""

    APPEND = "append"
    REPLACE = "replace"


class Staging(Protocol):
    """Storage backend for staging tables: `CatalogStaging` or an external `Database`."""

    def load(
        self,
        df: DataFrame,
        namespace: str,
        table: str,
        mode: LoadMode = LoadMode.APPEND,
    ) -> int:
        """Load rows atomically, matching columns by exact name, and return the inserted row count."""

    def read_table(self, namespace: str, table: str) -> DataFrame:
        """Read a table using the column names from its original header."""


@dataclass(frozen=True)
class CatalogStaging:
    """Staging tables in the Spark catalog. Missing namespaces are created in `folder`, or the warehouse by default."""

    spark: SparkSession
    folder: str | None = None

    def load(
        self,
        df: DataFrame,
        namespace: str,
        table: str,
        mode: LoadMode = LoadMode.APPEND,
    ) -> int:
        """Load rows with `load_rows` and return the inserted row count."""
        if self.folder:
            create_namespace(self.spark, namespace, join_path(self.folder, namespace))
        return load_rows(df, Table(self.spark, namespace, table), mode)

    def read_table(self, namespace: str, table: str) -> DataFrame:
        """Read a table using the column names from its original header."""
        staging_table = Table(self.spark, namespace, table)
        if not staging_table.exists():
            raise ReportError(f"The catalog has no table {staging_table}.")
        return staging_table.read().toDF(*get_header_names(staging_table))


def load_csv(
    path: str,
    table: Table,
    mode: LoadMode = LoadMode.APPEND,
    multi_line: bool | None = None,
) -> int:
    """Load a CSV extract with `load_rows` and return the inserted row count."""
    with reporting_failure(str(table)):
        return load_rows(read_csv(table.spark, path, multi_line), table, mode)


def load_rows(df: DataFrame, table: Table, mode: LoadMode = LoadMode.APPEND) -> int:
    """Load rows, matching columns by exact name, and return the inserted row count.

    Missing columns and empty strings become null. Empty input is a no-op, even in replace mode. An unknown column or
    a failure partway through raises `LoadError` and leaves the existing rows intact.
    """
    write = table.replace if LoadMode(mode) is LoadMode.REPLACE else table.append
    with reporting_failure(str(table)):
        if df.isEmpty():
            return 0
        create_staging_table(table, df.columns)
        aligned_df = empty_strings_to_null(
            align_to_table_columns(df, get_header_names(table)).toDF(
                *table.read().columns
            )
        )
        observation = Observation()
        write(aligned_df.observe(observation, F.count("*").alias("rows")))
        return observation.get["rows"]


def create_staging_table(table: Table, header: Sequence[str]) -> None:
    """Create a table with one string column per header name if it does not exist.

    Spark treats `ID` and `Id` as the same column, so the later one gets a suffix and keeps its header name in metadata.
    """
    used_names, fields = set(), []
    for name in header:
        column = name
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        fields.append(
            StructField(
                column,
                StringType(),
                metadata={} if column == name else {_HEADER_NAME_KEY: name},
            )
        )
    table.create(StructType(fields))


def get_header_names(table: Table) -> list[str]:
    """Return a staging table's original header names from its catalog schema."""
    return [
        field.metadata.get(_HEADER_NAME_KEY, field.name)
        for field in table.read().schema
    ]


def align_to_table_columns(df: DataFrame, table_columns: Sequence[str]) -> DataFrame:
    """Select exactly `table_columns` as strings. Raises `LoadError` if `df` has unknown or duplicate columns."""
    input_columns = df.columns
    invalid_columns = [
        name
        for index, name in enumerate(input_columns)
        if name not in table_columns or name in input_columns[:index]
    ]
    if invalid_columns:
        raise LoadError(
            f"The columns {invalid_columns} are repeated or not among the table's {list(table_columns)}."
        )
    return select_exact(df, table_columns)


@contextmanager
def reporting_failure(target: str) -> Iterator[None]:
    """Wrap Spark and database exceptions raised during a load in `LoadError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise LoadError(
            f"Loading {target} failed, and its old rows are still in place: {error}"
        ) from error
