"""Window functions for groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.operators.skew import split_hot_keys
from tillroll.scratch import materialize

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within their groups, ascending with nulls first. Keys must not be null.

    A standard window sorts each group in one task, which works for the groups in `whole`. Groups in `sliced` are
    range-partitioned into consecutive slices, numbered in `SLICE_COLUMN`. Their windows cover one slice each, and the
    contribution of preceding slices is carried over from a summary with one row per slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame | None = None
    sliced: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Slice only the groups with hot keys. Use this for many groups, most of them small."""
        regular_rows, hot_rows = split_hot_keys(df, keys)
        sliced = (
            None if hot_rows is None else cls.in_slices(hot_rows, keys, order).sliced
        )
        return cls(
            keys,
            order,
            whole=regular_rows.withColumn(SLICE_COLUMN, F.lit(0)),
            sliced=sliced,
        )

    @classmethod
    def in_slices(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Range-partition all rows into even slices. Use this for a few large groups, or one group with no keys."""
        # Break ties by source partition id so that long runs of equal rows are also split.
        partitioned = df.withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        ).repartitionByRange(*keys, *order, SLICE_COLUMN)
        # Range bounds come from a sample, so materialize the slices to keep them stable across reads.
        return cls(
            keys,
            order,
            sliced=materialize(
                partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id())
            ),
        )

    def rows(self) -> DataFrame:
        """Return all rows as one DataFrame, including the columns added so far."""
        if self.whole is None or self.sliced is None:
            return (self.sliced if self.whole is None else self.whole).drop(
                SLICE_COLUMN
            )
        return self.whole.unionByName(self.sliced).drop(SLICE_COLUMN)

    def where(self, condition: Column) -> Self:
        """Filter rows by the condition, preserving their slice assignments."""
        return self._changed(
            lambda df: df.where(condition), lambda df: df.where(condition)
        )

    def with_running_sums(self, **values: Column) -> Self:
        """Add each value's running sum within the group, including the current row. Summing ones gives row numbers."""
        running_window = self._own_slice(F.asc).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._with_windows(
            within={
                name: F.sum(value).over(running_window)
                for name, value in values.items()
            },
            summaries={name: F.sum(value) for name, value in values.items()},
            carry=lambda summary: F.sum(summary).over(self._earlier_slices(F.asc)),
            merge=lambda local_sum, carried_sum: F.coalesce(
                local_sum + carried_sum, local_sum, carried_sum
            ),
        )

    def with_previous(self, **values: Column) -> Self:
        """Add each expression's previous non-null value within the group."""
        return self._with_nearest(values, F.asc, F.max_by)

    def with_next(self, **values: Column) -> Self:
        """Add each expression's next non-null value within the group."""
        return self._with_nearest(values, F.desc, F.min_by)

    def _with_nearest(
        self, values: Mapping[str, Column], direction: Callable, boundary_agg: Callable
    ) -> Self:
        sort_key = F.struct(*self.order)
        preceding_window = self._own_slice(direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return self._with_windows(
            within={
                name: _last_non_null(value).over(preceding_window)
                for name, value in values.items()
            },
            summaries={
                name: boundary_agg(value, F.when(value.isNotNull(), sort_key))
                for name, value in values.items()
            },
            carry=lambda summary: _last_non_null(summary).over(
                self._earlier_slices(direction)
            ),
            merge=F.coalesce,
        )

    def _with_windows(
        self,
        within: dict[str, Column],
        summaries: Mapping[str, Column],
        carry: Callable[[Column], Column],
        merge: Callable[[Column, Column], Column],
    ) -> Self:
        """Add window columns computed `within` each slice, merged with the `carry` from other slices' summaries."""
        slice_keys = [*self.keys, SLICE_COLUMN]
        carry_columns = {name: f"_carried_{name}" for name in within}

        def apply_across_slices(df: DataFrame) -> DataFrame:
            slices = df.groupBy(*slice_keys).agg(
                *(
                    summary.alias(carry_columns[name])
                    for name, summary in summaries.items()
                )
            )
            slices = slices.withColumns(
                {column: carry(F.col(column)) for column in carry_columns.values()}
            )
            # Only a slice's boundary group can continue from another slice, so at most one row per slice is broadcast.
            carry_values = F.broadcast(
                slices.dropna(how="all", subset=list(carry_columns.values()))
            )
            merged = {
                name: merge(local_value, F.col(carry_columns[name]))
                for name, local_value in within.items()
            }
            return (
                df.join(carry_values, slice_keys, "left")
                .withColumns(merged)
                .drop(*carry_columns.values())
            )

        return self._changed(lambda df: df.withColumns(within), apply_across_slices)

    def _changed(
        self,
        whole_func: Callable[[DataFrame], DataFrame],
        sliced_func: Callable[[DataFrame], DataFrame],
    ) -> Self:
        return replace(
            self,
            whole=None if self.whole is None else whole_func(self.whole),
            sliced=None if self.sliced is None else sliced_func(self.sliced),
        )

    def _own_slice(self, direction: Callable) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(
            *map(direction, self.order)
        )

    def _earlier_slices(self, direction: Callable) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy(direction(SLICE_COLUMN))
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)
