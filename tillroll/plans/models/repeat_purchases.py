"""Repeat purchase probability model."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import start_of_utc_day, to_utc_date
from tillroll.operators.rows import drop_null_ids, drop_cancelled
from tillroll.plans.models.fitting import chance, fit_logistic_regression, discretize

_YEAR = timedelta(days=365)


def predict_repeat_purchases(
    orders: DataFrame, cutoff: date, horizon: timedelta = timedelta(days=92)
) -> DataFrame:
    """Predict each existing buyer's probability of placing a non-cancelled order within `horizon` of `cutoff`.

    The actual outcome is returned with the prediction. The model is trained on two earlier cutoffs whose labels were
    known by `cutoff`: one horizon earlier for the current purchase rate, and one year earlier for seasonality.
    """
    orders = drop_cancelled(drop_null_ids(orders))
    recent, seasonal = (
        _buyer_features_as_of(orders, cutoff - lookback, horizon)
        for lookback in (horizon, max(horizon, _YEAR))
    )
    log_odds = fit_logistic_regression(
        recent.unionByName(seasonal), F.col("bought_again"), _features()
    )
    buyers = _buyer_features_as_of(orders, cutoff, horizon)
    return buyers.select(
        "id", "past_orders", "bought_again", chance(log_odds).alias("chance")
    )


def _buyer_features_as_of(
    orders: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Compute each buyer's features from orders before `cutoff`, along with the `bought_again` label."""
    days_before_cutoff = F.datediff(F.lit(cutoff), to_utc_date("received_at"))
    is_past = days_before_cutoff > 0
    buyers = (
        orders.where(F.col("received_at") < start_of_utc_day(cutoff + horizon))
        .groupBy("id")
        .agg(
            F.count_if(is_past).alias("past_orders"),
            F.count_if(is_past & (days_before_cutoff <= horizon.days)).alias(
                "recent_orders"
            ),
            F.min(F.when(is_past, days_before_cutoff)).alias("idle_days"),
            F.max(days_before_cutoff).alias("known_days"),
            F.bool_or(~is_past).alias("bought_again"),
        )
    )
    return buyers.where(F.col("past_orders") > 0)


def _features() -> list[Column]:
    # Smooth the rate by adding 30 days of tenure, so a single order yesterday does not imply one order per day.
    orders_per_day = F.col("past_orders") / (F.col("known_days") + 30)
    expected_orders_while_idle = orders_per_day * F.col("idle_days")
    return [
        discretize(F.log(orders_per_day), 0.25, -7, 1),
        discretize(expected_orders_while_idle, 0.5, 0, 12),
        discretize(F.log1p("recent_orders"), 0.5, 0, 4),
        discretize(F.log("idle_days"), 0.5, 0, 7),
        F.col("past_orders") == 1,
    ]
