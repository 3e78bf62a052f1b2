"""Customer history (SCD Type 2) and point-in-time reporting."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.numbers import sum_amounts
from tillroll.functions.orders import order_amount
from tillroll.layout import CUSTOMER_COLUMNS
from tillroll.operators.ordered import OrderedRows
from tillroll.operators.pairs import count_customer_rows
from tillroll.operators.rows import empty_strings_to_null, drop_null_ids, drop_cancelled
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources.datasets import SCHEMAS
from tillroll.sources.tables import Table


def build_customer_history(entries: DataFrame) -> DataFrame:
    """Return one row per version of each id, with `version_no`, `valid_from` and an exclusive `valid_to`.

    Entries are either updates or initial extract rows, whose timestamp, delivery ID and line number are null. Entries
    with the same id and timestamp are deduplicated to the last update, with ties broken by the smallest record.
    An entry that changes no attributes does not create a version.
    """
    record = F.struct(*CUSTOMER_COLUMNS[1:])
    latest_first_key = F.struct(
        F.bitwise_not("delivery_id"), F.bitwise_not("line_no"), record.alias("record")
    )
    deduplicated = empty_strings_to_null(drop_null_ids(entries)).groupBy(
        "id", F.col("received_at").alias("valid_from")
    )
    deduplicated = deduplicated.agg(F.min(latest_first_key)["record"].alias("record"))
    versions = (
        OrderedRows.of(deduplicated, ["id"], ["valid_from"])
        .with_previous(earlier=F.col("record"))
        .where(~F.col("record").eqNullSafe(F.col("earlier")))
        .with_running_sums(version_no=F.lit(1))
        .with_next(valid_to=F.col("valid_from"))
    )
    return versions.rows().select(
        "id", "record.*", F.col("version_no").cast("int"), "valid_from", "valid_to"
    )


@scratch_scope()
def record_history(history: Table, *entries: DataFrame) -> None:
    """Merge the initial extract, updates or both into a history table, recomputing versions only for affected ids.

    Every entry is also stored in the `<history>_entries` change log, because a no-op entry can become a version if an
    older update arrives late. Entries may therefore arrive out of order and more than once.
    """
    change_log = history.sibling("entries")
    change_log.create(StructType.fromDDL(SCHEMAS["customer_updates"]))
    affected_entries = new_entries = reduce(
        DataFrame.union,
        (drop_null_ids(df).to(change_log.read().schema) for df in entries),
    )
    if history.exists():
        new_entries = materialize(
            new_entries.distinct().subtract(change_log.read().distinct())
        )
        affected_entries = salted_join(
            change_log.read(), new_entries.select("id").distinct(), "id", "left_semi"
        ).unionByName(new_entries)
    history.replace_keys(build_customer_history(affected_entries), ["id"])
    # Append to the change log last, so that entries count as new until their versions are written.
    change_log.append(new_entries)


def total_by_gender_as_of(
    customers: DataFrame, updates: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate non-cancelled customer-order pairs and their value by gender as of each order's `received_at`.

    The as-of join sorts each id's orders and updates into one timeline and takes the gender from the preceding update,
    which avoids join fan-out. Orders received before their id's first update are joined to the extract instead.
    """
    sort_cols = ["received_at", "is_order", "delivery_id", "line_no"]
    update_events = empty_strings_to_null(drop_null_ids(updates)).withColumns(
        {"is_order": F.lit(False), "record": F.struct("gender")}
    )
    order_events = drop_cancelled(drop_null_ids(orders)).select(
        "id", "received_at", "order_total", F.lit(True).alias("is_order")
    )
    events = update_events.select("id", *sort_cols, "record").unionByName(
        order_events, allowMissingColumns=True
    )
    timeline = (
        OrderedRows.of(events, ["id"], sort_cols)
        .with_previous(on_record=F.col("record"))
        .rows()
    )
    totals = timeline.where("is_order").groupBy("id", "on_record")
    totals = totals.agg(
        F.count("*").alias("orders"), F.sum(order_amount()).alias("total")
    )

    is_updated = F.col("on_record").isNotNull()
    extract_counts = count_customer_rows(customers, ["gender"]).withColumnRenamed(
        "id", "extract_id"
    )
    joined = totals.join(
        extract_counts, (F.col("id") == F.col("extract_id")) & ~is_updated, "left"
    ).withColumns(
        {
            "gender": F.coalesce("on_record.gender", "gender"),
            "copies": F.when(is_updated, 1).otherwise(F.col("copies")),
        }
    )
    by_gender = joined.where(F.col("copies").isNotNull()).groupBy("gender")
    return by_gender.agg(
        F.sum(F.col("orders") * F.col("copies")).alias("kept_pairs"),
        sum_amounts(F.col("total") * F.col("copies")).alias("order_total"),
    )
