"""Predict missing order ratings."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import start_of_utc_day
from tillroll.functions.orders import MAX_RATING, MIN_RATING, parse_rating
from tillroll.operators.rows import (
    empty_strings_to_null,
    drop_cancelled,
    with_expensive_column,
)
from tillroll.plans.models.fitting import adjust_scores
from tillroll.scratch import materialize

# The number of ratings at which an item's or buyer's deviation from the mean is shrunk by half.
_SHRINKAGE_BY_KEY = {"item": 3.0, "id": 2.0}


def predict_ratings(orders: DataFrame, cutoff: date) -> DataFrame:
    """Predict ratings for non-cancelled orders received on or after `cutoff`, training on those received before it.

    Each prediction is the global mean rating plus an item bias and a buyer bias.
    """
    parsed_orders = with_expensive_column(
        empty_strings_to_null(drop_cancelled(orders)),
        "given_rating",
        parse_rating().cast("double"),
    )
    is_before_cutoff = F.col("received_at") < start_of_utc_day(cutoff)
    # Fitting reads the training data several times, so parse and count its ratings once.
    train_df = parsed_orders.where(is_before_cutoff & F.col("given_rating").isNotNull())
    train_df = materialize(train_df.groupBy("id", "item", "given_rating").count())
    (mean_rating,) = train_df.agg(
        F.sum(F.col("given_rating") * F.col("count")) / F.sum("count")
    ).first()
    score = F.lit(mean_rating or (MIN_RATING + MAX_RATING) / 2).alias("score")

    output_columns = ("id", "item", "delivery_id", "given_rating")
    scored = adjust_scores(
        train_df.select("*", score),
        parsed_orders.where(~is_before_cutoff).select(*output_columns, score),
        miss=(F.col("given_rating") - F.col("score")) * F.col("count"),
        evidence=F.col("count"),
        cautions=_SHRINKAGE_BY_KEY,
    )
    clamped_score = F.least(F.greatest("score", F.lit(MIN_RATING)), F.lit(MAX_RATING))
    return scored.select(*output_columns, clamped_score.alias("estimated_rating"))
