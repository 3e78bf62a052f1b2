"""Model tests covering holdout accuracy, data leakage and output on edge-case data."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest

from tests import by_hand
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import (
    assert_rows_equal,
    read_rows,
    collect_rows,
    get_scale_factor_dir,
    parse_utc,
    write_data_dir,
)
from tillroll.plans.models import queries

CUTOFF = parse_utc(queries.CUTOFF.isoformat())


@pytest.fixture
def orders(data_dir):
    return read_rows(data_dir, "order_rows")


@pytest.fixture
def has_signal(data_dir):
    """Return whether the dataset has a learnable signal. The edge-case rows are randomly generated."""
    return data_dir == get_scale_factor_dir("sf0.01")


def is_past(order):
    return order["received_at"] < CUTOFF


def compute_roc_auc(labels, scores):
    """Return the ROC AUC: the fraction of positive-negative pairs in which the positive scores higher."""
    positive_ranks = scores.rank()[labels]
    positive_count = labels.sum()
    return (positive_ranks.sum() - positive_count * (positive_count + 1) / 2) / (
        positive_count * (len(labels) - positive_count)
    )


def write_with_post_cutoff_changes(output_dir, **overrides):
    """Write the edge-case tables, applying the overrides to every order received on or after the cutoff."""
    orders = [
        order if is_past(order) else {**order, **overrides}
        for order in EDGE_CASE_TABLES["order_rows"]
    ]
    return write_data_dir(output_dir, **{**EDGE_CASE_TABLES, "order_rows": orders})


def assert_same_predictions(left_df, right_df, *columns):
    assert_rows_equal(left_df.select(*columns), collect_rows(right_df.select(*columns)))


def test_cancellation_risk(spark, data_dir, orders, has_signal):
    scored = queries.cancellation_risk(spark, data_dir).toArrow()
    expected = [
        (
            order["id"],
            order["order_total"],
            order["item"],
            order["delivery_id"],
            order["order_status"] == "CANCELLED",
        )
        for order in orders
        if not is_past(order)
    ]
    assert_rows_equal(scored.drop_columns("risk"), expected)
    scored = scored.to_pandas()
    assert scored.risk.between(0, 1).all()
    if has_signal:
        assert compute_roc_auc(scored.cancelled, scored.risk) >= 0.62
        assert scored.risk.mean() == pytest.approx(scored.cancelled.mean(), abs=0.02)


def test_cancellation_risk_has_no_target_leakage(spark, odd_dir, tmp_path):
    modified_dir = write_with_post_cutoff_changes(
        tmp_path, order_status="CANCELLED", rating="1"
    )
    results = (
        queries.cancellation_risk(spark, data_dir)
        for data_dir in (odd_dir, modified_dir)
    )
    assert_same_predictions(*results, "id", "order_total", "item", "risk")


def test_rating_estimates(spark, data_dir, orders, has_signal):
    def parse_rating(order):
        rating = by_hand.parse_number(order["rating"])
        return float(rating) if rating is not None and 1 <= rating <= 10 else None

    non_cancelled = by_hand.exclude_cancelled(orders)
    scored = queries.rating_estimates(spark, data_dir).toArrow()
    expected = [
        (row["id"], row["item"], row["delivery_id"], parse_rating(row))
        for row in non_cancelled
        if not is_past(row)
    ]
    assert_rows_equal(scored.drop_columns("estimated_rating"), expected)
    scored = scored.to_pandas()
    assert scored.estimated_rating.between(1, 10).all()
    if has_signal:
        train_mean = pd.Series(
            [parse_rating(order) for order in non_cancelled if is_past(order)]
        ).mean()
        rmses = [
            ((scored.given_rating - prediction) ** 2).mean() ** 0.5
            for prediction in (scored.estimated_rating, train_mean)
        ]
        assert rmses[0] <= 0.9 * rmses[1]


def test_rating_estimates_have_no_target_leakage(spark, odd_dir, tmp_path):
    modified_dir = write_with_post_cutoff_changes(
        tmp_path, rating="1", average_rating="1"
    )
    results = (
        queries.rating_estimates(spark, data_dir)
        for data_dir in (odd_dir, modified_dir)
    )
    assert_same_predictions(*results, "id", "item", "estimated_rating")


def test_repeat_purchase_probability(spark, data_dir, orders, has_signal):
    expected = []
    for buyer, buyer_orders in by_hand.group_rows(
        by_hand.exclude_cancelled(orders), "id"
    ).items():
        if buyer and any(map(is_past, buyer_orders)):
            has_repurchased = any(
                CUTOFF <= order["received_at"] < parse_utc("2025-01-01")
                for order in buyer_orders
            )
            expected.append((buyer, sum(map(is_past, buyer_orders)), has_repurchased))
    scored = queries.repeat_purchase_chance(spark, data_dir).toArrow()
    assert_rows_equal(scored.drop_columns("chance"), expected)
    scored = scored.to_pandas()
    assert scored.chance.between(0, 1).all()
    if has_signal:
        assert compute_roc_auc(scored.bought_again, scored.chance) >= 0.8
        assert scored.chance.mean() == pytest.approx(
            scored.bought_again.mean(), abs=0.08
        )


def test_repeat_purchase_probability_ignores_post_cutoff_orders(
    spark, odd_dir, tmp_path
):
    modified_dir = write_with_post_cutoff_changes(tmp_path, id=None)
    results = (
        queries.repeat_purchase_chance(spark, data_dir)
        for data_dir in (odd_dir, modified_dir)
    )
    assert_same_predictions(*results, "id", "chance")


def test_age_bucket_imputation(spark, data_dir, orders, has_signal):
    buyers = {order["id"] for order in by_hand.exclude_cancelled(orders)} - {None}
    expected = []
    for buyer, rows in by_hand.group_rows(
        read_rows(data_dir, "customer_rows"), "id"
    ).items():
        buckets = {by_hand.get_age_bucket(row["age"]) for row in rows} - {None}
        if buyer in buyers:
            expected.append((buyer, buckets.pop() if len(buckets) == 1 else None))
    imputed = queries.age_bucket_imputation(spark, data_dir).toArrow()
    assert_rows_equal(imputed.drop_columns("estimated_bucket"), expected)
    assert set(imputed["estimated_bucket"].to_pylist()) <= set(by_hand.AGE_BUCKETS)
    if has_signal:
        labelled = imputed.to_pandas().dropna()
        majority_baseline = labelled.known_bucket.value_counts(normalize=True).max()
        assert (
            labelled.known_bucket == labelled.estimated_bucket
        ).mean() >= majority_baseline + 0.2


def test_age_bucket_imputation_has_no_target_leakage(spark, tmp_path):
    def impute_bucket(age):
        customers = [
            {"id": "1", "age": age},
            {"id": "2", "age": "35"},
            {"id": "3", "age": "36"},
        ]
        orders = [
            {"id": buyer, "item": f"Line{buyer} Cap ({colour})"}
            for buyer in "123"
            for colour in range(9)
        ]
        data_dir = write_data_dir(
            tmp_path / age, customer_rows=customers, order_rows=orders
        )
        return (
            queries.age_bucket_imputation(spark, data_dir)
            .where("id = '1'")
            .first()
            .estimated_bucket
        )

    assert impute_bucket("10") == impute_bucket("70")


def test_item_recommendations(spark, data_dir, orders, has_signal):
    valid_orders = [
        order
        for order in by_hand.exclude_cancelled(orders)
        if order["id"] and order["item"]
    ]
    history_by_buyer = by_hand.group_rows(filter(is_past, valid_orders), "id")
    purchased_items = {
        buyer: {order["item"] for order in buyer_orders}
        for buyer, buyer_orders in history_by_buyer.items()
    }
    item_popularity = Counter(
        item for items in purchased_items.values() for item in items
    )
    recs_by_buyer = by_hand.group_rows(
        queries.item_recommendations(spark, data_dir).collect(), "id"
    )

    assert recs_by_buyer.keys() <= purchased_items.keys()
    for buyer, items in purchased_items.items():
        candidates, recs = item_popularity.keys() - items, recs_by_buyer.get(buyer, [])
        assert sorted(rec.item_rank for rec in recs) == list(
            range(1, min(5, len(candidates)) + 1)
        )
        assert len({rec.item for rec in recs} & candidates) == len(recs)
    if has_signal:
        holdout_purchases = {
            (order["id"], order["item"]) for order in valid_orders if not is_past(order)
        }
        best_sellers = sorted(
            item_popularity, key=lambda item: (-item_popularity[item], item)
        )

        def count_hits(recommend):
            return sum(
                any((buyer, item) in holdout_purchases for item in recommend(buyer))
                for buyer in purchased_items
            )

        popularity_baseline = count_hits(
            lambda buyer: [
                item for item in best_sellers if item not in purchased_items[buyer]
            ][:5]
        )
        assert (
            count_hits(lambda buyer: [rec.item for rec in recs_by_buyer[buyer]])
            >= 1.2 * popularity_baseline
        )


def test_customer_segments(spark, data_dir, orders):
    def get_latest_date(rows):
        return max(row["received_at"] for row in rows).date()

    as_of_date = orders and get_latest_date(orders)
    expected = [
        (
            buyer,
            len(rows),
            float(sum(map(by_hand.amount, rows))),
            (as_of_date - get_latest_date(rows)).days,
        )
        for buyer, rows in by_hand.group_rows(
            by_hand.exclude_cancelled(orders), "id"
        ).items()
        if buyer
    ]
    actual = queries.customer_segments(spark, data_dir).toArrow()
    assert_rows_equal(actual.drop_columns("segment"), expected)
    if not expected:
        return

    actual = actual.to_pandas()
    features = np.column_stack(
        [
            np.log1p(actual.kept_orders),
            np.log1p(actual.order_total.clip(0)),
            actual.idle_days,
        ]
    )
    features /= features.std(axis=0)

    def squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(seed):
        labels = np.random.default_rng(seed).integers(5, size=len(features))
        for _ in range(60):
            labels = squared_distances(labels).argmin(axis=1)
        return squared_distances(labels).min(axis=1).sum()

    labels = actual.segment.to_numpy() - 1
    assert set(labels) == set(range(5))
    assert (squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.97
    assert squared_distances(labels)[
        np.arange(len(features)), labels
    ].sum() <= 1.3 * min(map(compute_kmeans_cost, range(20)))


@pytest.mark.parametrize("buyers", [1, 3])
def test_identical_buyers_share_one_segment(spark, tmp_path, buyers):
    orders = [
        {"id": str(buyer), "order_total": "5", "received_at": CUTOFF}
        for buyer in range(buyers)
    ]
    segments_df = queries.customer_segments(
        spark, write_data_dir(tmp_path, order_rows=orders)
    )
    assert [row.segment for row in segments_df.collect()] == [1] * buyers


def compute_daily_totals(data_dir):
    pairs = by_hand.kept_pairs(
        read_rows(data_dir, "customer_rows"), read_rows(data_dir, "order_rows")
    )
    groups = by_hand.group_rows(
        pairs,
        lambda pair: (by_hand.get_age_bucket(pair["age"]), by_hand.order_date(pair)),
    )
    return {key: float(sum(map(by_hand.amount, rows))) for key, rows in groups.items()}


def test_forecast_covers_every_bucket_and_day(spark, data_dir):
    totals = compute_daily_totals(data_dir)
    keys = [
        (bucket, queries.CUTOFF + timedelta(offset))
        for bucket in by_hand.AGE_BUCKETS
        for offset in range(28)
    ]
    forecast = queries.forecast_by_age_bucket(spark, data_dir).toArrow()
    assert_rows_equal(
        forecast.drop_columns("forecast_total"),
        [(*key, totals.get(key, 0.0)) for key in keys],
    )
    assert all(0 <= total < np.inf for total in forecast["forecast_total"].to_pylist())


def test_forecast_beats_seasonal_naive_baseline(spark):
    def build_forecast_pivot(cutoff):
        forecast = queries.forecast_by_age_bucket(
            spark, get_scale_factor_dir("sf0.1"), cutoff
        ).toPandas()
        return forecast.pivot(index="age_bucket", columns="order_date")

    forecast = build_forecast_pivot(queries.CUTOFF)
    last_week = build_forecast_pivot(
        queries.CUTOFF - timedelta(7)
    ).actual_total.to_numpy()[:, :7]
    actual = forecast.actual_total.to_numpy()
    assert (
        abs(forecast.forecast_total.to_numpy() - actual).sum()
        < abs(np.tile(last_week, 4) - actual).sum()
    )


def test_forecast_ignores_orders_in_forecast_horizon(spark, odd_dir, tmp_path):
    outlier_order = {
        "id": "7",
        "order_datetime": f"{CUTOFF:%d/%m/%y}",
        "order_total": "1e6",
    }
    modified_dir = write_data_dir(
        tmp_path,
        **{
            **EDGE_CASE_TABLES,
            "order_rows": [*EDGE_CASE_TABLES["order_rows"], *[outlier_order] * 500],
        },
    )
    results = (
        queries.forecast_by_age_bucket(spark, data_dir)
        for data_dir in (odd_dir, modified_dir)
    )
    assert_same_predictions(*results, "age_bucket", "order_date", "forecast_total")


def test_scores_every_delivery_with_low_alert_rate(spark, data_dir, orders):
    scored = queries.delivery_anomaly_alerts(spark, data_dir).collect()
    assert {row.delivery_id: row.row_count for row in scored} == Counter(
        order["delivery_id"] for order in orders
    )
    assert all(
        row.alert == bool(row.reasons) and row.anomaly_score >= 0 for row in scored
    )
    assert sum(row.alert for row in scored) <= 0.1 * len(scored)


def test_alerts_match_injected_anomalies(spark, tmp_path):
    rng = random.Random(7)

    def make_delivery(delivery_id, size=None, scale=1, **overrides):
        for _ in range(size or rng.randint(30, 60)):
            total = str(rng.randint(10, 90) * scale)
            rating = str(rng.randint(1, 10))
            defaults = {
                "id": "1",
                "item": "Cap",
                "order_total": total,
                "rating": rating,
            }
            yield {
                **defaults,
                **overrides,
                "delivery_id": delivery_id,
                "received_at": CUTOFF,
            }

    injected_anomalies = {
        "order_value_high": {"scale": 100},
        "missing_item_high": {"item": None},
        "row_count_high": {"size": 2000},
        "damaged_id_high": {"id": "1.0"},
    }
    delivery_specs = [*injected_anomalies.values(), *[{}] * 150]
    orders = [
        order
        for delivery_id, spec in enumerate(delivery_specs)
        for order in make_delivery(delivery_id, **spec)
    ]
    alerts_df = queries.delivery_anomaly_alerts(
        spark, write_data_dir(tmp_path, order_rows=orders)
    ).where("alert")
    assert_rows_equal(
        alerts_df.select("delivery_id", "reasons"), enumerate(injected_anomalies)
    )
