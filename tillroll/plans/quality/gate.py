"""Data quality gate: only orders that pass validation reach the published table and its report."""

import logging
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.functions.numbers import sum_amounts
from tillroll.functions.orders import has_invalid_amount, order_date
from tillroll.operators.pairs import aggregate_buyer_totals, count_customer_rows
from tillroll.operators.rows import empty_strings_to_null, drop_cancelled
from tillroll.operators.skew import salted_join
from tillroll.plans.upkeep.resends import is_resent, with_first_delivery
from tillroll.scratch import materialize, scratch_scope
from tillroll.sources.tables import Table, overwrite_tables

_log = logging.getLogger(__name__)

ERROR_COUNT_COLUMNS = ("unmatched_rows", "undated_rows", "zeroed_rows")


class GatedOrders(NamedTuple):
    """Output tables of the quality gate. Each order is written to exactly one of them."""

    published: Table
    held: Table
    resent: Table


def count_delivery_errors(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each delivery's `row_count` and the error counts named in `ERROR_COUNT_COLUMNS`."""
    flagged_orders = orders.select(
        "id",
        "delivery_id",
        order_date().isNull().alias("undated"),
        has_invalid_amount().alias("zeroed"),
    )
    joined = salted_join(flagged_orders, count_customer_rows(customers), "id", "left")
    error_conditions = zip(
        ERROR_COUNT_COLUMNS, (F.isnull("copies"), "undated", "zeroed"), strict=True
    )
    return joined.groupBy("delivery_id").agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in error_conditions),
    )


@scratch_scope()
def gate_orders(
    customers: DataFrame, orders: DataFrame, tables: GatedOrders
) -> dict[str, int]:
    """Overwrite the three output tables in a single write and return their row counts.

    If more than half of a delivery's rows fail the same check, the entire delivery goes to `held`, with those checks
    listed in `faults`. Remaining rows go to `resent` if an earlier delivery contained them, otherwise to `published`.
    """
    failed_checks = F.concat_ws(
        ",",
        *(
            F.when(2 * F.col(name) > F.col("row_count"), name)
            for name in ERROR_COUNT_COLUMNS
        ),
    ).alias("faults")
    failed_deliveries = materialize(
        count_delivery_errors(customers, orders)
        .select("delivery_id", failed_checks)
        .where("faults != ''")
    )
    held = empty_strings_to_null(
        salted_join(orders, failed_deliveries, "delivery_id")
    ).withColumn("kind", F.lit("held"))
    passed = with_first_delivery(
        salted_join(orders, failed_deliveries, "delivery_id", "left_anti")
    )
    passed = passed.select(
        *orders.columns,
        F.when(is_resent(), "resent").otherwise("published").alias("kind"),
    )

    for table in tables:
        table.create((held.drop("kind") if table == tables.held else orders).schema)
    conditions_by_kind = {kind: F.col("kind") == kind for kind in tables._fields}
    observation = Observation()
    classified = passed.unionByName(held, allowMissingColumns=True)
    classified = classified.observe(
        observation,
        *(
            F.count_if(condition).alias(kind)
            for kind, condition in conditions_by_kind.items()
        ),
    )
    overwrite_tables(
        classified, dict(zip(tables, conditions_by_kind.values(), strict=True))
    )
    _log.info(
        "Published %(published)d orders, held %(held)d and dropped %(resent)d as resent.",
        observation.get,
    )
    return observation.get


def gated_totals(customers: DataFrame, tables: GatedOrders) -> DataFrame:
    """Sum non-cancelled order value by gender, with separate published, held and resent totals."""
    tagged_orders = (
        drop_cancelled(table.read()).select(
            "id", "order_total", F.lit(kind).alias("kind")
        )
        for kind, table in tables._asdict().items()
    )
    totals = aggregate_buyer_totals(
        customers, reduce(DataFrame.union, tagged_orders), ["gender"], ["kind"]
    )
    return totals.groupBy("gender").agg(
        *(
            sum_amounts(F.when(F.col("kind") == kind, F.col("total"))).alias(
                f"{kind}_total"
            )
            for kind in tables._fields
        )
    )
