"""Predict order cancellation risk."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.customers import age_bucket, parse_age
from tillroll.functions.dates import start_of_utc_day
from tillroll.functions.numbers import to_number
from tillroll.functions.orders import is_cancelled
from tillroll.operators.rows import empty_strings_to_null, drop_null_ids
from tillroll.operators.skew import salted_join
from tillroll.plans.models.fitting import (
    adjust_scores,
    chance,
    fit_logistic_regression,
    discretize,
)
from tillroll.scratch import materialize

# Inverse prior variance of the item effects and buyer effects, on the log-odds scale.
_SHRINKAGE_BY_KEY = {"item": 25.0, "id": 3.0}


def predict_cancellation_risk(
    customers: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Score the orders received on or after `cutoff`, training only on those received before it.

    A logistic regression is fitted on order value, units and buyer age. The log-odds of new orders are then adjusted
    by item and buyer effects estimated from the training residuals.
    """
    valid_customers = drop_null_ids(customers).where(age_bucket().isNotNull())
    ages = valid_customers.groupBy("id").agg(F.avg(parse_age()).alias("age"))
    dataset = empty_strings_to_null(orders).select(
        "id",
        "order_total",
        "item",
        "delivery_id",
        is_cancelled().alias("cancelled"),
        to_number("order_total").cast("double").alias("value"),
        to_number("order_count").cast("double").alias("units"),
        (F.col("received_at") < start_of_utc_day(cutoff)).alias("is_past"),
    )
    dataset = materialize(salted_join(dataset, ages, "id", "left"))
    score = fit_logistic_regression(
        dataset.where("is_past"), F.col("cancelled"), _features()
    ).alias("score")

    output_columns = ("id", "order_total", "item", "delivery_id", "cancelled")
    train_df = dataset.where("is_past").select("id", "item", "cancelled", score)
    scoring_df = dataset.where(~F.col("is_past")).select(*output_columns, score)
    risk = chance(F.col("score"))
    scored = adjust_scores(
        train_df,
        scoring_df,
        F.col("cancelled").cast("double") - risk,
        risk * (1 - risk),
        _SHRINKAGE_BY_KEY,
    )
    return scored.select(*output_columns, risk.alias("risk"))


def _features() -> list[Column]:
    value = F.col("value")
    units = F.col("units")
    age = F.col("age")
    return [
        discretize(F.log1p(F.abs(value)), 0.1, 0, 14),
        discretize(F.log1p(F.abs(units)), 0.25, 0, 5),
        discretize(age / 10, 0.2, 0, 10),
        *(column.isNull() for column in (value, units, age)),
    ]
