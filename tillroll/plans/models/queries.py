"""Run the models on a data directory. Those with a `cutoff` train on data before that UTC day and predict from it on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import start_of_utc_day
from tillroll.plans.models import (
    ages,
    anomalies,
    cancellations,
    forecast,
    ratings,
    recommendations,
    repeat_purchases,
    segments,
)
from tillroll.sources.datasets import read_customers, read_orders

CUTOFF = date(2024, 10, 1)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five behavioural segments, as an additional report dimension."""
    return segments.cluster_customers(read_orders(spark, data_dir))


def cancellation_risk(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each new order's cancellation risk, alongside the actual outcome."""
    return cancellations.predict_cancellation_risk(
        read_customers(spark, data_dir), read_orders(spark, data_dir), cutoff
    )


def age_bucket_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each buyer's age bucket, so that the age report can include buyers without a valid age."""
    return ages.impute_age_buckets(
        read_customers(spark, data_dir), read_orders(spark, data_dir)
    )


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five items to each buyer that they have not bought yet."""
    return recommendations.recommend_items(
        read_orders(spark, data_dir).where(
            F.col("received_at") < start_of_utc_day(cutoff)
        )
    )


def rating_estimates(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each new order's rating, alongside the actual rating, if any."""
    return ratings.predict_ratings(read_orders(spark, data_dir), cutoff)


def repeat_purchase_chance(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each buyer's probability of ordering again in the next quarter, to identify churn risk."""
    return repeat_purchases.predict_repeat_purchases(
        read_orders(spark, data_dir), cutoff
    )


def forecast_by_age_bucket(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast four weeks of daily order value per age bucket, alongside the actuals."""
    return forecast.forecast_by_age_bucket(
        read_customers(spark, data_dir), read_orders(spark, data_dir), cutoff
    )


def delivery_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each orders file, with an alert and reasons for the outliers."""
    return anomalies.detect_delivery_anomalies(read_orders(spark, data_dir))
