"""Order value estimates based on sketches and samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import null_as_zero, to_number, sum_amounts
from tillroll.functions.orders import order_amount
from tillroll.functions.text import empty_as_null, null_as_empty
from tillroll.operators.pairs import count_customer_rows, join_customer_orders_weighted
from tillroll.operators.prefilter import might_contain_key
from tillroll.operators.quantiles import weighted_percentiles
from tillroll.operators.rows import drop_null_ids, drop_cancelled
from tillroll.operators.sampling import sample_copies
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize


def percentiles_by_gender(
    customers: DataFrame,
    orders: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate order value percentiles by gender. Unparseable values are excluded rather than treated as 0."""
    order_value = to_number("order_total").cast("double").alias("order_value")
    sales = join_customer_orders_weighted(
        customers, drop_cancelled(orders), ["gender"], [order_value]
    )
    return weighted_percentiles(sales, "gender", "order_value", "copies", percentiles)


def sampled_total_by_gender(
    customers: DataFrame,
    orders: DataFrame,
    min_rate: float = 0.1,
    min_pairs: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Estimate total order value by gender from a stratified Bernoulli sample of non-cancelled customer-order pairs.

    Each gender's `sample_rate` targets an expected sample of at least `min_pairs`, so small strata are included in
    full. Most orders produce a single pair sampled at `min_rate`. These are sampled during the scan, so rejected rows
    are never shuffled.
    """
    gender = null_as_empty("gender").alias("gender")
    sales = drop_cancelled(drop_null_ids(orders)).select("id", "order_total")
    buyers = materialize(
        sales.groupBy("id").count().join(count_customer_rows(customers, [gender]), "id")
    )
    stratum_sizes = buyers.groupBy("gender").agg(
        F.sum(F.col("count") * F.col("copies")).alias("kept_pairs")
    )
    sample_rate = F.least(
        F.greatest(min_pairs / F.col("kept_pairs"), F.lit(min_rate)), F.lit(1.0)
    )
    strata = materialize(stratum_sizes.withColumn("sample_rate", sample_rate))

    buyers = salted_join(
        buyers.drop("count"), strata.select("gender", "sample_rate"), "gender"
    )
    sample_after_join = (F.sum("copies") > 1) | (F.max("sample_rate") > min_rate)
    is_deferred = might_contain_key(
        "id",
        buyers.groupBy("id")
        .agg(sample_after_join.alias("is_special"))
        .where("is_special"),
    )
    is_sampled = F.rand(seed + 2**32) < min_rate
    sales = sales.withColumn("is_deferred", is_deferred).where(
        F.col("is_deferred") | is_sampled
    )
    probability = F.when(F.col("is_deferred"), F.col("sample_rate")).otherwise(1.0)
    candidates = salted_join(sales, buyers, "id").withColumn("chance", probability)
    sample = sample_copies(candidates, "copies", "chance", seed).groupBy("gender")
    sample = sample.agg(
        F.sum("copies").alias("drawn"),
        sum_amounts(order_amount() * F.col("copies")).alias("total"),
    )
    return strata.join(sample, "gender", "left").select(
        empty_as_null("gender").alias("gender"),
        "kept_pairs",
        "sample_rate",
        null_as_zero("drawn").alias("sampled_pairs"),
        (null_as_zero("total") / F.col("sample_rate")).alias("estimated_total"),
    )
