"""Test that physical plans include the optimizations needed for large tables."""

import re

import pytest

from tests.support import get_query_plan
from tillroll.plans.customers.queries import (
    customer_lifetime_value,
    top_customers_by_age_bucket,
)
from tillroll.plans.quality.queries import report_reconciliation
from tillroll.plans.report.queries import total_by_age_bucket, total_by_gender
from tillroll.plans.sales.queries import top_items_by_gender

pytestmark = pytest.mark.usefixtures("as_if_large")


def get_shuffled_operators(df):
    """Return the names of the operators whose output is shuffled."""
    return set(re.findall(r"\bExchange \(\d+\)\W+(\w+)", get_query_plan(df)))


def test_totals_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = get_query_plan(total_by_gender(spark, odd_dir))
    assert (
        "ReadSchema: struct<id:string,order_status:string,order_total:string>" in plan
    )
    assert "ReadSchema: struct<id:string,gender:string>" in plan
    assert "Not(EqualNullSafe(order_status,CANCELLED))" in plan


@pytest.mark.parametrize(
    "query",
    [
        total_by_gender,
        total_by_age_bucket,
        report_reconciliation,
        customer_lifetime_value,
    ],
)
def test_totals_aggregate_before_shuffle_without_forcing_broadcast(
    spark, odd_dir, query
):
    result = query(spark, odd_dir)
    assert get_shuffled_operators(result) == {"HashAggregate"}
    assert "Broadcast" not in get_query_plan(result)


@pytest.mark.parametrize("query", [top_customers_by_age_bucket, top_items_by_gender])
def test_top_n_queries_apply_window_group_limit_before_shuffle(spark, odd_dir, query):
    assert "WindowGroupLimit" in get_shuffled_operators(query(spark, odd_dir))
