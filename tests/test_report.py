"""Test the report's business rules and the end-to-end job from landing files to report output."""

import uuid
from pathlib import Path

import pytest

from tests import by_hand
from tests.odd_rows import BYTE_ORDER_MARK, EDGE_CASE_TABLES
from tests.support import assert_rows_equal, counting_rows, create_df, write_data_dir
from tillroll.operators.report import (
    detect_join_key,
    make_report,
    aggregate_report_cells,
    report_from_cells,
    select_report_inputs,
)
from tillroll.plans.report.queries import order_details
from tillroll.plans.report.steps import checked_cells
from tillroll.sources.datasets import read_customers, read_orders

CUSTOMERS_CSV = f"""{BYTE_ORDER_MARK}Id,Full_Name,age,gender
1,a,17,Female
2,b,18,Male
3,c,60,
4,d,200,Female
5,e,n/a,Male
6,f,29.9,Female
7,g,45,Male
,h,30,Male"""
ORDERS_CSV = """Id,Order_Status,Order_Total
1,COMPLETE,10
1,CANCELLED,99
2,,20
2,cancelled,5
3,COMPLETE,7.5
4,COMPLETE,40
5,COMPLETE,3
6,COMPLETE,"1,000"
6,COMPLETE,2
01,COMPLETE,1000
,COMPLETE,1000
9,COMPLETE,1000
"""
WITHOUT_GENDERS_CSV = CUSTOMERS_CSV.replace("Female", "").replace("Male", "")
EXPECTED_BY_GENDER = [
    ("gender", 1, "Female", 52.0),
    ("gender", 2, "Male", 28.0),
    ("gender", 3, "nan", 7.5),
]
EXPECTED_BY_AGE = [
    ("age_bucket", 1, "<18", 10.0),
    ("age_bucket", 2, "18-29", 27.0),
    ("age_bucket", 3, "30-44", 0.0),
    ("age_bucket", 4, "45-59", 0.0),
    ("age_bucket", 5, "60+", 7.5),
]
CUSTOMERS_SCHEMA = "Id string, Full_Name string, age string, gender string"
ORDERS_SCHEMA = "Id string, Order_Status string, Order_Total string"


def build_report_from_rows(spark, customers, orders, customers_schema=CUSTOMERS_SCHEMA):
    return make_report(
        *select_report_inputs(
            create_df(spark, customers_schema, customers),
            create_df(spark, ORDERS_SCHEMA, orders),
        )
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("query", "passes"), [(checked_cells, 1), (order_details, 2)])
def test_empty_join_check_adds_no_extra_scan(spark, tmp_path, query, passes):
    data_dir = write_data_dir(
        tmp_path, customer_rows=[{"id": "1"}], order_rows=[{"id": "1"}] * 1000
    )
    with counting_rows(spark) as row_counts:
        query(spark, data_dir).collect()
    assert row_counts["read"] // 1000 == passes


def test_detect_join_key_returns_first_case_sensitive_id_match():
    assert detect_join_key(["ID", "id", "CustomerId", "Id"]) == "CustomerId"


def test_duplicate_ids_fan_out_and_one_known_gender_selects_gender_dimension(spark):
    customers = [("1", "a", "20", None), ("1", "b", "20", ""), ("2", "c", "20", "x")]
    report = build_report_from_rows(
        spark, customers, [("1", None, "1")] * 3 + [("2", None, "n/a")]
    )
    assert_rows_equal(report, [("gender", 1, "x", 0.0), ("gender", 2, "nan", 6.0)])


def test_dimension_selection_ignores_cancelled_orders(spark):
    customers = [("1", "a", "20", "Female"), ("2", "b", "50", None)]
    report = build_report_from_rows(
        spark, customers, [("1", "CANCELLED", "5"), ("2", None, "7")]
    )
    assert [
        (row.dimension, row.order_total) for row in report.orderBy("position").collect()
    ] == [("age_bucket", total) for total in (0, 0, 0, 7, 0)]


def test_gender_column_name_is_case_sensitive(spark):
    report = build_report_from_rows(
        spark,
        [("1", "a", "20", "Female")],
        [("1", None, "5")],
        CUSTOMERS_SCHEMA.replace("gender", "Gender"),
    )
    assert_rows_equal(
        report.where("order_total > 0"), [("age_bucket", 2, "18-29", 5.0)]
    )


@pytest.mark.usefixtures("as_if_large")
def test_report_positions_are_correct_when_cells_exceed_single_task_limit(
    spark, odd_dir
):
    cells = aggregate_report_cells(
        read_customers(spark, odd_dir), read_orders(spark, odd_dir)
    )
    expected = by_hand.build_report(
        by_hand.kept_pairs(
            EDGE_CASE_TABLES["customer_rows"], EDGE_CASE_TABLES["order_rows"]
        )
    )
    assert_rows_equal(report_from_cells(cells, max_cells_per_task=1), expected)
