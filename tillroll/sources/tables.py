"""Spark catalog tables and their append, overwrite and upsert operations."""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import count
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.files import join_path, touch
from tillroll.functions.text import empty_as_null, quoted
from tillroll.operators.skew import salted_join
from tillroll.scratch import make_scratch_path, materialize, scratch_scope
from tillroll.session import using_settings

# The partition value the catalog uses for nulls and empty strings.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist, by default in the session's warehouse."""
    location_clause = f" LOCATION {_quote_sql_string(location)}" if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(namespace)}{location_clause}")


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create a unique namespace for one run in the shared scratch folder and return its name."""
    namespace = f"tillroll_{uuid.uuid4().hex}"
    create_namespace(spark, namespace, make_scratch_path(spark, "tables"))
    return namespace


@dataclass(frozen=True)
class Table:
    """A catalog table. Writes create the table and its namespace if needed, and match columns by name."""

    spark: SparkSession
    namespace: str
    name: str

    def __str__(self) -> str:
        return f"{quoted(self.namespace)}.{quoted(self.name)}"

    def sibling(self, suffix: str) -> "Table":
        """Return the table `<name>_<suffix>` in the same namespace."""
        return Table(self.spark, self.namespace, f"{self.name}_{suffix}")

    def side_folder(self, purpose: str) -> str:
        """Return a path next to the table's data for auxiliary files, such as a streaming checkpoint."""
        create_namespace(self.spark, self.namespace)
        location = self.spark.catalog.getDatabase(quoted(self.namespace)).locationUri
        return join_path(location, f"{self.name}.{purpose}")

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(str(self))

    def has_rows(self) -> bool:
        """Return whether the table exists and is not empty."""
        return self.exists() and not self.read().isEmpty()

    def partition_values(self) -> list[str]:
        """Return the partition values as encoded by the catalog, or an empty list if the table does not exist."""
        partitions = (
            self.spark.sql(f"SHOW PARTITIONS {self}").collect() if self.exists() else []
        )
        return [row.partition.partition("=")[2] for row in partitions]

    def create(self, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty Parquet table with all columns nullable. Does nothing if the table exists."""
        if self.exists():
            return
        create_namespace(self.spark, self.namespace)
        if partition_by is None:
            self.spark.catalog.createTable(str(self), source="parquet", schema=schema)
        else:
            columns_ddl = schema.toNullable().toDDL()
            self.spark.sql(
                f"CREATE TABLE {self} ({columns_ddl}) USING parquet PARTITIONED BY ({quoted(partition_by)})"
            )

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(str(self))
        return self.spark.table(str(self))

    def append(self, df: DataFrame) -> None:
        """Append rows. They become visible only after all tasks succeed."""
        self.create(df.schema)
        self._aligned(df).write.insertInto(str(self))

    @scratch_scope()
    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from it. Existing rows are preserved on failure.

        Spark's overwrite truncates a Parquet table before the first task runs. Instead, this writes to whichever of
        `<location>.blue` and `<location>.green` is inactive, then switches the table location in one catalog update.
        Non-Parquet, partitioned or bucketed tables are overwritten from a materialized copy.
        """
        self.create(df.schema)
        df = self._aligned(df)
        location = self._plain_parquet_location()
        if location is None:
            self._overwrite(materialize(df), "static")
            return
        inactive_path = re.sub(r"\.(blue|green)\Z", "", location) + (
            ".green" if location.endswith(".blue") else ".blue"
        )
        df.write.mode("overwrite").parquet(inactive_path)
        self._point_at(inactive_path)

    @scratch_scope()
    def replace_keys(
        self, df: DataFrame, keys: Sequence[str], outdated: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all existing rows with matching keys, with the same guarantees as `replace`.

        If a key may have no replacement rows, pass the full set of keys to replace as `outdated`.
        """
        if self.exists():
            if outdated is None:
                df = outdated = materialize(df)
            df = salted_join(
                self.read(), outdated.select(*keys).distinct(), keys, "left_anti"
            ).unionByName(df)
        self.replace(df)

    def replace_partitions(
        self, df: DataFrame, partition_by: str, keep_others: bool = True
    ) -> None:
        """Overwrite the partitions present in `df`. Other partitions are dropped if `keep_others` is False.

        The data is written once, and no partition is changed or dropped until all tasks succeed.
        """
        self.create(df.schema, partition_by)
        df, observation = self._aligned(df), Observation()
        drop_candidates = (
            set() if keep_others else set(map(unquote, self.partition_values()))
        )
        if not drop_candidates:
            self._overwrite(df, "dynamic")
            return
        value = F.coalesce(
            empty_as_null(F.col(quoted(partition_by)).cast("string")),
            F.lit(_NULL_PARTITION),
        )
        self._overwrite(
            df.observe(observation, F.collect_set(value).alias("values")), "dynamic"
        )
        if stale_values := drop_candidates.difference(observation.get["values"]):
            partition_specs = (
                f"PARTITION ({quoted(partition_by)} = {_quote_sql_string(value)})"
                for value in sorted(stale_values)
            )
            self.spark.sql(f"ALTER TABLE {self} DROP {', '.join(partition_specs)}")

    def replace_partition(
        self, df: DataFrame, partition_by: str, value: date | int
    ) -> None:
        """Overwrite one partition with `df`, which may be empty or derived from the other partitions.

        New rows become visible only once fully written, and existing rows are preserved on failure. To guarantee this,
        the partition alternates between a folder under the table location and one under `<location>.spare`.
        """
        df = df.withColumn(partition_by, F.lit(value))
        self.create(df.schema, partition_by)
        partition_spec = (
            f"PARTITION ({quoted(partition_by)} = {_quote_sql_string(str(value))})"
        )
        is_new = not self.spark.sql(
            f"SHOW PARTITIONS {self} {partition_spec}"
        ).collect()
        location = self._description()["location"].rstrip("/")
        partition_dir = f"{partition_by}={value}"
        use_primary = is_new or self._description(partition_spec)["location"].rstrip(
            "/"
        ).endswith(f".spare/{partition_dir}")
        inactive_path = join_path(
            location if use_primary else f"{location}.spare", partition_dir
        )
        self._aligned(df).drop(partition_by).write.mode("overwrite").parquet(
            inactive_path
        )
        alter_clause = (
            f"ADD {partition_spec}"
            if is_new
            else f"{partition_spec} SET LOCATION {_quote_sql_string(inactive_path)}"
        )
        self.spark.sql(f"ALTER TABLE {self} {alter_clause}")

    def _point_at(self, location: str) -> None:
        self.spark.sql(f"ALTER TABLE {self} SET LOCATION {_quote_sql_string(location)}")

    def _aligned(self, df: DataFrame) -> DataFrame:
        return df.to(self.spark.table(str(self)).schema)

    def _overwrite(self, df: DataFrame, overwrite_mode: str) -> None:
        with using_settings(
            df.sparkSession,
            {"spark.sql.sources.partitionOverwriteMode": overwrite_mode},
        ):
            df.write.insertInto(str(self), overwrite=True)

    def _description(self, partition_spec: str = "") -> dict:
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self} {partition_spec} AS JSON"
            ).first()[0]
        )

    def _plain_parquet_location(self) -> str | None:
        """Return the location if this is an unpartitioned, unbucketed Parquet table, otherwise None."""
        metadata = self._description()
        is_plain_parquet = metadata.get("provider", "").lower() == "parquet" and not {
            "partition_columns",
            "num_buckets",
        } & set(metadata)
        return metadata["location"].rstrip("/") if is_plain_parquet else None


def resolve_output_table(
    spark: SparkSession, name: str, namespace: str | None = None
) -> Table:
    """Return a query's output table in the given namespace, defaulting to a new scratch namespace."""
    return Table(spark, namespace or create_scratch_namespace(spark), name)


def overwrite_tables(df: DataFrame, conditions: Mapping[Table, Column]) -> None:
    """Overwrite several tables in a single write, routing each row to the first table whose condition it matches.

    Each table's location is then set to its partition of the output, so a failed write preserves the existing rows.
    An existing table may have fewer columns than `df`. If any table is not plain Parquet, all are replaced one by one.
    """
    tables = list(conditions)
    target_index = F.coalesce(
        *(F.when(condition, i) for i, condition in enumerate(conditions.values()))
    )
    for table in tables:
        table.create(df.schema)
    active_locations = [table._plain_parquet_location() for table in tables]
    if None in active_locations:
        for index, table in enumerate(tables):
            table.replace(df.where(target_index == index))
        return
    slot = next(
        slot
        for slot in count()
        if not any(f".together-{slot}/" in location for location in active_locations)
    )
    inactive_path = tables[0].side_folder(f"together-{slot}")
    writer = df.withColumn("table_part", target_index).write.partitionBy("table_part")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        inactive_path
    )
    for index, table in enumerate(tables):
        # Spark does not create a folder for an empty partition.
        touch(table.spark, join_path(inactive_path, f"table_part={index}", "_SUCCESS"))
        table._point_at(join_path(inactive_path, f"table_part={index}"))


def _quote_sql_string(value: str) -> str:
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
