"""Test table maintenance and data quality jobs for idempotency, incremental runs and failure recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.odd_rows import HOT_KEY_ID, EDGE_CASE_TABLES
from tests.support import (
    append_part_file,
    assert_matches_sql,
    assert_rows_equal,
    inject_task_failure,
    get_query_plan,
    collect_rows,
    run_sql,
    parse_utc,
    write_data_dir,
)
from tillroll.duckdb_sql import load_query_sql
from tillroll.operators.rows import empty_strings_to_null
from tillroll.plans.customers.queries import buyer_flows_by_month
from tillroll.plans.quality import deliveries, gate
from tillroll.plans.quality import queries as quality
from tillroll.plans.upkeep import (
    daily,
    history,
    queries,
    resends,
    restatement,
    typed,
    updates,
)
from tillroll.sources.datasets import read_customers, read_dataset, read_orders
from tillroll.sources.tables import Table, create_scratch_namespace

ORDER_COUNT = len(EDGE_CASE_TABLES["order_rows"])


@pytest.fixture
def customers(spark, odd_dir):
    return read_customers(spark, odd_dir)


@pytest.fixture
def orders(spark, odd_dir):
    return read_orders(spark, odd_dir)


@pytest.fixture
def changes(spark, odd_dir):
    return read_dataset(spark, odd_dir, "customer_updates")


def order(received_at, total="1", dated="01/03/24", buyer="1", delivery=1):
    delivery_metadata = {"delivery_id": delivery, "received_at": parse_utc(received_at)}
    return {
        "id": buyer,
        "order_datetime": dated,
        "order_total": total,
        **delivery_metadata,
    }


def test_daily_run_on_partial_day_loses_no_orders(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, customer_rows=[{"id": "1"}])
    namespace = create_scratch_namespace(spark)
    for batch in (
        [order("2024-03-01T09:00", "10")],
        [order("2024-03-01T15:00", "100"), order("2024-03-02")],
        [],
    ):
        append_part_file(tmp_path, "order_rows", batch)
        reports = queries.daily_report_runs(spark, data_dir, namespace)
    assert_rows_equal(
        reports,
        [(date(2024, 3, 1), None, 110.0, 110.0), (date(2024, 3, 2), None, 1.0, 111.0)],
    )
    assert Table(spark, namespace, "daily_orders").read().count() == 3


def test_restatement_includes_all_parts_of_split_delivery(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, customer_rows=[{"id": "1"}])
    namespace = create_scratch_namespace(spark)
    for total in ("10", "100"):
        append_part_file(tmp_path, "order_rows", [order("2024-05-01", total)])
        totals = queries.late_order_restatement(spark, data_dir, namespace)
    assert_rows_equal(totals, [("2024-03", None, 0.0, 2, 110.0)])


def test_future_dated_orders_are_excluded_from_lag_and_counted_separately(
    spark, tmp_path
):
    orders = [
        order("2024-03-03"),
        order("2024-03-09"),
        order("2024-03-05", dated="04/03/42"),
    ]
    lags = queries.arrival_lag_by_month(
        spark, write_data_dir(tmp_path, order_rows=orders)
    )
    assert_rows_equal(lags, [("2024-03", 2, 2, 8, 8, 8, 1)])


def test_buyer_churn_is_reported_only_after_next_month_ends(spark, tmp_path):
    purchases = [
        ("a", "05/01/24"),
        ("b", "06/01/24"),
        ("a", "05/02/24"),
        ("b", "01/03/24"),
        ("c", "01/03/42"),
    ]
    orders = [
        order("2024-03-01", dated=order_date, buyer=buyer_id)
        for buyer_id, order_date in purchases
    ]
    flows = buyer_flows_by_month(spark, write_data_dir(tmp_path, order_rows=orders))
    assert_rows_equal(
        flows,
        [
            ("2024-01", 2, 2, 0, 0, 1),
            ("2024-02", 1, 0, 1, 0, None),
            ("2024-03", 1, 0, 0, 1, None),
        ],
    )


def test_quality_gate_routes_all_orders_and_preserves_tables_on_failure(
    spark, tmp_path, table
):
    invalid_delivery = [order("2024-03-01", "n/a", buyer="2", delivery=0)] * 2 + [
        order("2024-03-01", delivery=0)
    ]
    orders = [
        *invalid_delivery,
        order("2024-03-02"),
        order("2024-03-02"),
        order("2024-03-03", delivery=2),
    ]
    data_dir = write_data_dir(tmp_path, customer_rows=[{"id": "1"}], order_rows=orders)
    customers = read_customers(spark, data_dir)
    orders = read_orders(spark, data_dir)
    tables = gate.GatedOrders(*map(table.sibling, gate.GatedOrders._fields))
    for _ in range(2):
        assert gate.gate_orders(customers, orders, tables) == {
            "published": 2,
            "held": 3,
            "resent": 1,
        }
    with pytest.raises(Exception, match="broken"):
        gate.gate_orders(
            customers,
            inject_task_failure(orders, "received_at", parse_utc("2024-03-03")),
            tables,
        )
    assert_rows_equal(gate.gated_totals(customers, tables), [(None, 2.0, 1.0, 1.0)])
    assert_rows_equal(
        tables.held.read().select("faults").distinct(),
        [("unmatched_rows,zeroed_rows",)],
    )


def test_daily_pipeline_is_idempotent_and_catches_up_after_interruption(
    odd_dir, customers, orders, table
):
    reports_table = table.sibling("reports")
    for end_date in (
        date(2020, 1, 1),
        date(2024, 4, 1),
        date(2024, 4, 1),
        date(2024, 2, 1),
    ):
        daily.run_daily_pipeline(customers, orders, table, reports_table, end_date)
    assert daily.read_daily_reports(reports_table).agg(F.max("run_date")).first()[
        0
    ] <= date(2024, 4, 1)

    daily.stage_new_days(orders, table, date(2024, 8, 1))
    daily.run_daily_pipeline(customers, orders, table, reports_table, through=None)
    assert table.read().count() == ORDER_COUNT
    assert_matches_sql(
        daily.read_daily_reports(reports_table),
        odd_dir,
        load_query_sql(queries.daily_report_runs),
    )


def test_upsert_returns_counts_and_is_idempotent_and_atomic(
    odd_dir, customers, changes, table
):
    expected = collect_rows(run_sql(odd_dir, load_query_sql(queries.customer_upsert)))
    num_inserted, num_updated = (
        sum(row[-1] == change_type for row in expected)
        for change_type in ("inserted", "updated")
    )
    table.replace(empty_strings_to_null(customers))
    with pytest.raises(Exception, match="broken"):
        updates.upsert_customers(inject_task_failure(changes, "id", HOT_KEY_ID), table)
    assert_rows_equal(table.read(), collect_rows(empty_strings_to_null(customers)))

    assert updates.upsert_customers(changes, table) == (num_inserted, num_updated)
    assert updates.upsert_customers(changes, table) == (0, num_inserted + num_updated)
    assert_rows_equal(table.read(), [row[:-1] for row in expected])


def test_history_handles_out_of_order_and_duplicate_updates(
    odd_dir, customers, changes, table
):
    history.record_history(table, customers, changes.where("delivery_id >= 10"))
    history.record_history(table, changes.where("delivery_id < 15"))
    assert_matches_sql(table.read(), odd_dir, load_query_sql(queries.customer_history))


def test_in_place_deduplication_returns_removed_count_and_is_idempotent(orders, table):
    table.replace(orders)
    assert (
        resends.store_without_resends(table.read(), table)
        == ORDER_COUNT - table.read().count()
        > 0
    )
    assert resends.store_without_resends(table.read(), table) == 0


def test_late_orders_rewrite_only_affected_partitions_without_double_counting(
    odd_dir, customers, orders, table
):
    entries = restatement.build_ledger_entries(customers, orders)
    late_entries = entries.where("is_late")
    month = late_entries.agg(F.max("order_month")).first()[0]
    restatement.merge_ledger_entries(entries.where(~F.col("is_late")), table)
    original_files = set(table.read().inputFiles())

    assert restatement.merge_ledger_entries(
        late_entries.where(F.col("order_month") == month), table
    ) == [month]
    assert all(
        f"order_month={month}" in path
        for path in original_files ^ set(table.read().inputFiles())
    )
    restatement.merge_ledger_entries(late_entries, table)
    assert_matches_sql(
        restatement.read_monthly_totals(table),
        odd_dir,
        load_query_sql(queries.late_order_restatement),
    )


def test_typed_orders_support_partition_pruning_and_single_month_overwrite(
    orders, table
):
    typed_df = typed.cast_orders(orders)
    is_may = F.col("order_month") == "2024-05"
    typed.write_monthly_partitions(typed_df, table)
    typed.write_monthly_partitions(typed_df, table)
    typed.write_monthly_partitions(
        typed_df.where(is_may).withColumn("item", F.lit("corrected")),
        table,
        keep_other_months=True,
    )
    assert table.read().count() == ORDER_COUNT
    assert (
        table.read().where("item = 'corrected'").count()
        == typed_df.where(is_may).count()
        > 0
    )
    assert "PartitionFilters: [isnotnull(order_month" in get_query_plan(
        table.read().where(is_may)
    )


def test_accepted_and_quarantined_rows_reconcile_with_input_after_rerun(
    spark, odd_dir, orders
):
    namespace = create_scratch_namespace(spark)
    quality.quarantine_orders(spark, odd_dir, namespace)
    quarantined_df = quality.quarantine_orders(spark, odd_dir, namespace)
    combined_df = (
        Table(spark, namespace, "accepted_orders")
        .read()
        .union(quarantined_df.drop("reasons"))
    )
    assert_rows_equal(
        combined_df, collect_rows(empty_strings_to_null(orders).drop("received_at"))
    )


def test_find_duplicate_deliveries_is_exact_despite_hash_collisions(odd_dir, orders):
    weak_hash = F.length("order_status") % 2
    assert_matches_sql(
        deliveries.find_duplicate_deliveries(orders, weak_hash),
        odd_dir,
        load_query_sql(quality.resent_deliveries),
    )
