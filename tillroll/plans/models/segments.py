"""Customer segmentation based on purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import to_utc_date
from tillroll.functions.numbers import sum_amounts
from tillroll.functions.orders import order_amount
from tillroll.operators.rows import drop_null_ids, drop_cancelled
from tillroll.scratch import materialize_with_count


def cluster_customers(
    orders: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each buyer a 1-based `segment` using k-means on recency, frequency and monetary value (RFM).

    Features are scaled to unit variance. Frequency and monetary value are log-transformed first so that resellers do
    not dominate. K-means can converge to a poor local optimum, so the lowest-cost model of `num_runs` is used.
    """
    latest_date = orders.agg(to_utc_date(F.max("received_at"))).scalar()
    buyers = (
        drop_cancelled(drop_null_ids(orders))
        .groupBy("id")
        .agg(
            F.count("*").alias("kept_orders"),
            sum_amounts(order_amount()).alias("order_total"),
            F.max("received_at").alias("last_seen"),
        )
    )
    buyers = buyers.withColumn(
        "idle_days", F.datediff(latest_date, to_utc_date("last_seen"))
    ).drop("last_seen")
    buyers, buyer_count = materialize_with_count(buyers.sortWithinPartitions("id"))
    if buyer_count < 2:
        return buyers.withColumn("segment", F.lit(1))

    features = (
        F.log1p("kept_orders"),
        F.log1p(F.greatest("order_total", F.lit(0))),
        F.col("idle_days"),
    )
    stddevs = buyers.agg(*map(F.stddev_pop, features)).first()
    scaled_features = (
        feature / (stddev or 1.0)
        for feature, stddev in zip(features, stddevs, strict=True)
    )
    training_data = buyers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    models = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(training_data)
        for seed in range(num_runs)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training_data).select(
        *buyers.columns, (F.col("prediction") + 1).alias("segment")
    )
