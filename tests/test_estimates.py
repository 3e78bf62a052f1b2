"""Tests that approximate queries stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import assert_rows_equal, counting_rows, read_rows, write_data_dir
from tillroll.plans.estimates import queries
from tillroll.plans.estimates.buyers import merge_into_sketches, estimate_buyers_between
from tillroll.sources.tables import Table, create_scratch_namespace


@pytest.fixture
def pairs(data_dir):
    return by_hand.kept_pairs(
        read_rows(data_dir, "customer_rows"), read_rows(data_dir, "order_rows")
    )


def approx_distinct_buyers(rows):
    return pytest.approx(len({row["id"] for row in rows}), rel=0.05, abs=2)


def test_approx_buyers_by_segment(spark, data_dir, pairs):
    segments = by_hand.group_rows(
        pairs,
        lambda pair: (pair["gender"], by_hand.get_age_bucket(pair["age"]) or "unknown"),
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_buyers_by_segment(spark, data_dir).collect()
    }
    assert actual == {
        segment: (len(rows), approx_distinct_buyers(rows))
        for segment, rows in segments.items()
    }


def test_stored_sketches_support_arbitrary_date_ranges(spark, data_dir):
    orders = (
        order
        for order in by_hand.exclude_cancelled(read_rows(data_dir, "order_rows"))
        if order["id"]
    )
    orders_by_date = by_hand.group_rows(orders, by_hand.order_date)

    def trailing_buyers(end_date, window_days):
        return approx_distinct_buyers(
            row
            for offset in range(window_days)
            for row in orders_by_date.get(end_date - timedelta(offset), ())
        )

    namespace = create_scratch_namespace(spark)
    actual = {
        row[0]: row[1:]
        for row in queries.approx_active_buyers(spark, data_dir, namespace).collect()
    }
    assert actual == {
        day: (
            trailing_buyers(day, 1),
            trailing_buyers(day, 7),
            trailing_buyers(day, 30),
        )
        for day in orders_by_date
        if day
    }
    sketches_df = Table(spark, namespace, "daily_buyer_sketches").read()
    assert estimate_buyers_between(
        sketches_df, date(2024, 1, 1), date(2024, 12, 31)
    ) == trailing_buyers(date(2024, 12, 31), 366)


def test_late_and_duplicate_orders_merge_into_stored_sketches(spark, table):
    def make_orders(start_id, end_id):
        columns = {
            "order_datetime": F.lit("05/03/24"),
            "order_status": F.lit("COMPLETE"),
        }
        return (
            spark.range(start_id, end_id)
            .select(F.col("id").cast("string"))
            .withColumns(columns)
        )

    for start_id, end_id in ((0, 40_000), (30_000, 60_000), (30_000, 60_000)):
        merge_into_sketches(make_orders(start_id, end_id), table)
    assert table.read().count() == 1
    assert estimate_buyers_between(
        table.read(), date(2024, 3, 5), date(2024, 3, 5)
    ) == pytest.approx(60_000, rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir, pairs):
    priced_by_gender = by_hand.group_rows(
        (
            pair
            for pair in pairs
            if by_hand.parse_number(pair["order_total"]) is not None
        ),
        "gender",
    )
    amounts = {
        gender: sorted(float(by_hand.amount(row)) for row in rows)
        for gender, rows in priced_by_gender.items()
    }
    actual = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert Counter(row.gender for row in actual) == dict.fromkeys(amounts, 5)
    for gender, percentile, count, value in actual:
        lower_rank = bisect_left(amounts[gender], value)
        upper_rank = bisect_right(amounts[gender], value)
        assert count == len(amounts[gender])
        assert lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.001) * count + 1
        assert upper_rank >= (percentile / 100 - 0.001) * count - 1


def test_heavy_hitters_match_exact_counts(spark, data_dir):
    key_counts = Counter(
        order["id"] for order in read_rows(data_dir, "order_rows") if order["id"]
    )
    expected = [
        (key, count, key_counts.total())
        for key, count in key_counts.items()
        if 1000 * count >= key_counts.total()
    ]
    assert_rows_equal(queries.approx_heavy_order_keys(spark, data_dir), expected)


def test_stratified_sample_fully_covers_small_strata_and_stays_within_sampling_error(
    spark, data_dir, pairs
):
    pairs_by_gender = by_hand.group_rows(pairs, "gender")
    actual = queries.sampled_total_by_gender(spark, data_dir).collect()
    assert {row.gender: row.kept_pairs for row in actual} == {
        gender: len(rows) for gender, rows in pairs_by_gender.items()
    }
    for gender, stratum_size, rate, sample_size, estimate in actual:
        amounts = [float(by_hand.amount(row)) for row in pairs_by_gender[gender]]
        variance = sum(amount**2 for amount in amounts) * (1 - rate) / rate
        assert rate == min(max(1000 / stratum_size, 0.1), 1)
        assert abs(sample_size - stratum_size * rate) <= 6 * math.sqrt(
            stratum_size * rate * (1 - rate)
        )
        assert estimate == pytest.approx(
            sum(amounts), rel=1e-9, abs=6 * math.sqrt(variance)
        )


@pytest.mark.usefixtures("as_if_large")
def test_unsampled_orders_are_not_shuffled(spark, tmp_path):
    customers = [{"id": str(buyer)} for buyer in range(100)]
    data_dir = write_data_dir(
        tmp_path, customer_rows=customers, order_rows=customers * 500
    )
    with counting_rows(spark) as row_counts:
        (estimate,) = queries.sampled_total_by_gender(spark, data_dir).collect()
    assert estimate.sampled_pairs == pytest.approx(5000, abs=400)
    assert row_counts["shuffled"] < 8000
