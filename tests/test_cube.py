"""Tests that the dashboard cube counts distinct buyers exactly and keeps per-task work bounded as tables grow."""

from tests.support import assert_matches_sql, counting_rows, write_data_dir
from tillroll.duckdb_sql import load_query_sql
from tillroll.plans.sales.queries import dashboard_cube
from tillroll.session import (
    estimate_size_bytes,
    get_shuffle_partitions,
    estimate_task_count,
    with_fixed_splits,
)
from tillroll.sources.datasets import read_orders


def make_monthly_orders(buyer_id, months):
    return [
        {
            "id": str(buyer_id),
            "order_datetime": f"01/{month:02}/24",
            "order_total": "1.5",
        }
        for month in months
    ]


def test_cube_does_not_replicate_buyers_per_grouping_set(spark, tmp_path):
    customers = [
        {"id": str(buyer), "gender": "FM"[buyer % 2], "age": str(buyer % 80)}
        for buyer in range(500)
    ]
    orders = [
        order
        for buyer in range(500)
        for order in make_monthly_orders(buyer, range(1, 13))
    ]
    data_dir = write_data_dir(tmp_path, customer_rows=customers, order_rows=orders)
    with counting_rows(spark) as row_counts:
        cube_df = dashboard_cube(spark, data_dir)
    assert row_counts["shuffled"] < 3 * len(orders)
    assert_matches_sql(cube_df, data_dir, load_query_sql(dashboard_cube))


def test_buyer_in_multiple_segments_counts_once_per_subtotal(spark, tmp_path):
    segments = [
        {"gender": gender, "age": age}
        for gender in (None, "F", "M")
        for age in ("20", "50", None)
    ]
    buyers = range(2 ** len(segments))
    customers = [
        {"id": str(buyer), **segment}
        for buyer in buyers
        for bit, segment in enumerate(segments)
        if buyer >> bit & 1
    ]
    orders = [
        order
        for buyer in buyers
        for order in make_monthly_orders(buyer, range(buyer % 3, 3 + buyer % 4))
    ]
    data_dir = write_data_dir(
        tmp_path,
        customer_rows=customers + customers[::7],
        order_rows=orders + orders[::5],
    )
    assert_matches_sql(
        dashboard_cube(spark, data_dir), data_dir, load_query_sql(dashboard_cube)
    )


def test_task_count_scales_with_data_size_when_known(spark, odd_dir):
    orders_df = read_orders(spark, odd_dir)
    assert estimate_task_count(orders_df.union(orders_df), 2) == estimate_size_bytes(
        orders_df
    )
    assert (
        estimate_task_count(orders_df, 1 << 30) == spark.sparkContext.defaultParallelism
    )
    assert estimate_task_count(
        with_fixed_splits(orders_df), 2
    ) == get_shuffle_partitions(spark)
