"""Customer table maintenance: incremental upserts and full refresh comparisons."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.functions.numbers import null_as_zero, sum_amounts
from tillroll.layout import CUSTOMER_COLUMNS, UPDATE_SORT_COLUMNS
from tillroll.operators.pairs import aggregate_buyer_totals, count_customer_rows
from tillroll.operators.rows import empty_strings_to_null, drop_null_ids, drop_cancelled
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize
from tillroll.sources.tables import Table

_logger = logging.getLogger(__name__)

_ATTRIBUTE_COLUMNS = CUSTOMER_COLUMNS[1:]


class MergeCounts(NamedTuple):
    """The number of ids inserted and updated by a merge."""

    inserted: int
    updated: int


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each id as a whole record, with its `received_at`. Supports streaming input."""
    latest = F.max_by(
        F.struct(*_ATTRIBUTE_COLUMNS, "received_at"), F.struct(*UPDATE_SORT_COLUMNS)
    )
    return (
        empty_strings_to_null(drop_null_ids(updates))
        .groupBy("id")
        .agg(latest.alias("latest"))
        .select("id", "latest.*")
    )


def upsert_customers(updates: DataFrame, target_table: Table) -> MergeCounts:
    """Upsert the latest update for each id, replacing all its existing rows. A failed merge leaves the table unchanged.

    If the table has an `origin` column, it records this merge's action for each row: kept, updated or inserted.
    """
    existing = target_table.read().select(*CUSTOMER_COLUMNS)
    unchanged = salted_join(
        existing, drop_null_ids(updates).select("id").distinct(), "id", "left_anti"
    )
    merge_action = F.when(F.col("copies").isNull(), "inserted").otherwise("updated")
    incoming = get_latest_updates(updates).join(
        count_customer_rows(existing), "id", "left"
    )
    merged = unchanged.withColumn("origin", F.lit("kept")).union(
        incoming.select(*CUSTOMER_COLUMNS, merge_action)
    )

    observation = Observation()
    count_exprs = (
        F.count_if(F.col("origin") == action).alias(action)
        for action in MergeCounts._fields
    )
    target_table.replace(merged.observe(observation, *count_exprs))
    result = MergeCounts(**observation.get)
    _logger.info(
        "Inserted %d ids into %s and updated %d.",
        result.inserted,
        target_table,
        result.updated,
    )
    return result


def compute_refresh_diff(
    old_customers: DataFrame, new_customers: DataFrame
) -> DataFrame:
    """Return the ids that a full refresh would add, remove or change, with the columns whose values differ.

    Each id's rows are compared as sets, so a different number of duplicates does not count as a change.
    """
    snapshots = _union_snapshots(old_customers, new_customers)
    record_counts = snapshots.groupBy(*CUSTOMER_COLUMNS).agg(
        F.count_if(~F.col("is_new")).alias("old_rows"),
        F.count_if("is_new").alias("new_rows"),
    )
    change_kind = (
        F.when(F.sum("old_rows") == 0, "added")
        .when(F.sum("new_rows") == 0, "removed")
        .when(F.min(F.least("old_rows", "new_rows")) == 0, "changed")
    )
    id_diffs = record_counts.groupBy("id").agg(
        change_kind.alias("change_kind"),
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
    )
    id_diffs = materialize(id_diffs.where(F.col("change_kind").isNotNull()))

    changed_rows = salted_join(
        snapshots,
        id_diffs.where(F.col("change_kind") == "changed").select("id"),
        "id",
        "left_semi",
    )
    unpivoted = changed_rows.select(
        "id",
        "is_new",
        F.posexplode(F.array(*_ATTRIBUTE_COLUMNS)).alias("column", "value"),
    )
    unpivoted = unpivoted.groupBy("id", "column", "value").agg(
        (F.min("is_new") == F.max("is_new")).alias("one_sided")
    )
    column_diffs = (
        unpivoted.where("one_sided")
        .groupBy("id")
        .agg(F.collect_set("column").alias("columns"))
    )
    changed_col_names = F.filter(
        F.lit(list(_ATTRIBUTE_COLUMNS)),
        lambda _, index: F.array_contains("columns", index),
    )
    return id_diffs.join(column_diffs, "id", "left").select(
        *id_diffs.columns, changed_col_names.alias("changed_columns")
    )


def compute_refresh_impact(
    old_customers: DataFrame, new_customers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compare non-cancelled customer-order pair counts and order value by gender before and after a full refresh.

    Orders are aggregated only once.
    """

    def snapshot_measure(is_new: bool, measure: str) -> Column:
        return F.when(F.col("is_new") == is_new, F.col(measure))

    buyer_totals = aggregate_buyer_totals(
        _union_snapshots(old_customers, new_customers),
        drop_cancelled(orders),
        ["gender", "is_new"],
    )
    return buyer_totals.groupBy("gender").agg(
        null_as_zero(F.sum(snapshot_measure(False, "pairs"))).alias("old_pairs"),
        null_as_zero(F.sum(snapshot_measure(True, "pairs"))).alias("new_pairs"),
        sum_amounts(snapshot_measure(False, "total")).alias("old_total"),
        sum_amounts(snapshot_measure(True, "total")).alias("new_total"),
        sum_amounts(F.coalesce(snapshot_measure(True, "total"), -F.col("total"))).alias(
            "total_change"
        ),
    )


def _union_snapshots(old_customers: DataFrame, new_customers: DataFrame) -> DataFrame:
    snapshots = old_customers.select(
        *CUSTOMER_COLUMNS, F.lit(False).alias("is_new")
    ).union(new_customers.select(*CUSTOMER_COLUMNS, F.lit(True)))
    return empty_strings_to_null(drop_null_ids(snapshots))
