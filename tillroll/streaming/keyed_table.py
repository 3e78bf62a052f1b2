"""Streaming upserts into plain Parquet, where each micro-batch writes only the keys it changed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tillroll.functions.text import quoted
from tillroll.scratch import materialize
from tillroll.sources.tables import Table

_SLOT_COLUMN = "slot"


class KeyedTable:
    """A merge-on-read table in which each micro-batch upserts rows by key.

    Each batch is written to one partition of `<table>_changes`, and `<table>` is a view of the latest rows per key.
    The view is updated only after the batch is written, and a replayed batch overwrites its own partition. Every
    `snapshot_every`-th batch writes a full snapshot, so readers merge at most `snapshot_every` partitions.
    Partitions form a ring buffer of twice that size, so storage does not grow with the number of batches.
    """

    def __init__(
        self,
        table: Table,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ) -> None:
        self._table = table
        self._changes = table.sibling("changes")
        self._columns = schema.names
        self._keys = list(keys)
        self._snapshot_every = snapshot_every
        self._changes.create(
            schema.toNullable().add(_SLOT_COLUMN, IntegerType()), _SLOT_COLUMN
        )
        table.spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS {self._rows_after(-1)}")

    def read(self) -> DataFrame:
        """Read the table as of the last written batch."""
        return self._table.read()

    def before(self, batch_id: int, among: DataFrame | None = None) -> DataFrame:
        """Read the table as it was before this batch, even if the batch is being replayed.

        If `among` is given, return only rows that match one of its rows. Its columns must be immutable for each key.
        It is materialized so that Spark knows its size: if it is under the broadcast threshold, the table is filtered
        during the scan, and the shuffle scales with the batch size rather than the table history.
        """
        versions_df = self.versions_before(batch_id)
        if among is not None and batch_id:
            # Compare structs to make the join null-safe.
            filter_df = materialize(among.distinct()).select(
                F.struct("*").alias("wanted")
            )
            versions_df = versions_df.join(
                filter_df, F.struct(*among.columns) == F.col("wanted"), "left_semi"
            )
        if len(self._slots_after(batch_id - 1)) > 1:
            versions_df = self._newest(versions_df, F.col(_SLOT_COLUMN))
        return versions_df.select(*self._columns)

    def versions_before(self, batch_id: int) -> DataFrame:
        """Return the rows of `before` without removing superseded versions, which avoids a shuffle."""
        return self._changes.read().where(
            F.col(_SLOT_COLUMN).isin(list(self._slots_after(batch_id - 1)))
        )

    def written_by(self, batch_id: int, among: DataFrame) -> DataFrame:
        """Return the rows upserted by an already written batch. `among` must identify that batch's keys."""
        if self._is_snapshot(batch_id):
            return self.before(batch_id + 1, among)
        return (
            self._changes.read()
            .where(F.col(_SLOT_COLUMN) == self._slot(batch_id))
            .select(*self._columns)
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert `df`, replacing all existing rows with matching keys. Key matching is null-safe."""
        df = df.select(*self._columns)
        if self._is_snapshot(batch_id):
            combined_df = df.withColumn("_is_new", F.lit(True)).union(
                self.before(batch_id).select("*", F.lit(False))
            )
            df = self._newest(combined_df, F.col("_is_new")).select(*self._columns)
        self._changes.replace_partition(df, _SLOT_COLUMN, self._slot(batch_id))
        self._table.spark.catalog.refreshTable(str(self._changes))
        self._table.spark.sql(
            f"ALTER VIEW {self._table} AS {self._rows_after(batch_id)}"
        )

    def plus(self, increments_df: DataFrame, batch_id: int) -> DataFrame:
        """Return running totals by adding the stored measures to `increments_df`, which must have one row per key."""
        if not batch_id:
            return increments_df
        increments_df = materialize(increments_df)
        previous_df = self.before(
            batch_id, among=increments_df.select(*self._keys)
        ).select(*increments_df.columns)
        measures = (name for name in increments_df.columns if name not in self._keys)
        return (
            increments_df.union(previous_df)
            .groupBy(*self._keys)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )

    def _newest(self, versions_df: DataFrame, version: Column) -> DataFrame:
        is_latest = version == F.max(version).over(Window.partitionBy(*self._keys))
        return versions_df.withColumn("_is_newest", is_latest).where("_is_newest")

    def _is_snapshot(self, batch_id: int) -> bool:
        return batch_id > 0 and batch_id % self._snapshot_every == 0

    def _slots_after(self, batch_id: int) -> range:
        """Return the partitions that make up the table after this batch, starting from the last snapshot."""
        latest_slot = self._slot(batch_id)
        return (
            range(latest_slot - latest_slot % self._snapshot_every, latest_slot + 1)
            if batch_id >= 0
            else range(0)
        )

    def _slot(self, batch_id: int) -> int:
        return batch_id % (2 * self._snapshot_every)

    def _rows_after(self, batch_id: int) -> str:
        """Build the SQL query that returns the table's rows after this batch is written."""
        slots = self._slots_after(batch_id)
        columns, keys = (
            ", ".join(map(quoted, names)) for names in (self._columns, self._keys)
        )
        if not slots:
            return f"SELECT {columns} FROM {self._changes} WHERE false"
        if len(slots) == 1:
            return f"SELECT {columns} FROM {self._changes} WHERE {_SLOT_COLUMN} = {slots[0]}"
        return f"""
            SELECT {columns} FROM (
                SELECT *, max({_SLOT_COLUMN}) OVER (PARTITION BY {keys}) AS newest_slot
                FROM {self._changes} WHERE {_SLOT_COLUMN} BETWEEN {slots[0]} AND {slots[-1]}
            ) WHERE {_SLOT_COLUMN} = newest_slot
        """
