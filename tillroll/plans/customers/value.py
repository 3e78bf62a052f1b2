"""Customer value and retention metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.customers import age_bucket
from tillroll.functions.dates import month_label, month_index, to_utc_date
from tillroll.functions.numbers import TOTAL_TYPE, safe_divide, sum_amounts
from tillroll.functions.orders import is_cancelled, order_amount, order_date
from tillroll.operators.ordered import OrderedRows
from tillroll.operators.pairs import aggregate_buyer_totals
from tillroll.operators.quantiles import quantile_rank, values_at_ranks
from tillroll.operators.rows import filter_dated_orders, drop_null_ids, drop_cancelled
from tillroll.scratch import materialize

_SCORE_LEVELS = 5


def lifetime_value(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate orders per customer id, including customers with no orders. Duplicate customer rows do not fan out."""
    is_not_cancelled = ~is_cancelled()
    purchase_date = F.when(is_not_cancelled, order_date())
    order_stats = (
        drop_null_ids(orders)
        .groupBy("id")
        .agg(
            F.count_if(is_not_cancelled).alias("kept_orders"),
            F.count_if(is_cancelled()).alias("cancelled_orders"),
            sum_amounts(F.when(is_not_cancelled, order_amount())).alias("order_total"),
            F.min(purchase_date).alias("first_order_date"),
            F.max(purchase_date).alias("last_order_date"),
        )
    )
    customer_stats = (
        drop_null_ids(customers).select("id").distinct().join(order_stats, "id", "left")
    )
    return customer_stats.fillna(
        0, subset=["kept_orders", "cancelled_orders", "order_total"]
    )


def top_by_age_bucket(
    customers: DataFrame, orders: DataFrame, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` customer ids by total order value in each age bucket, with their share of the bucket total.

    Each task keeps only its local top N before the ranks are merged. Bucket totals are aggregated separately.
    """
    totals = aggregate_buyer_totals(
        customers, drop_cancelled(orders), [age_bucket().alias("age_bucket")]
    )
    totals = totals.where(F.col("age_bucket").isNotNull())
    bucket_totals = totals.groupBy("age_bucket").agg(
        F.sum("total").alias("bucket_total")
    )
    rank = F.row_number().over(
        Window.partitionBy("age_bucket").orderBy(F.desc("total"), "id")
    )
    top_customers = totals.withColumn("customer_rank", rank).where(
        F.col("customer_rank") <= top_n
    )
    return top_customers.join(F.broadcast(bucket_totals), "age_bucket").select(
        "age_bucket",
        "customer_rank",
        "id",
        F.col("total").cast("double").alias("order_total"),
        safe_divide(F.col("total"), F.col("bucket_total")).alias("bucket_share"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active buyers and retention for each cohort, defined by month of first purchase."""
    buyers = _active_months(
        filter_dated_orders(drop_cancelled(drop_null_ids(orders)))
    ).withColumn("cohort", F.array_min("months"))
    buyer_months = buyers.select("cohort", F.explode("months").alias("month"))
    counts = buyer_months.groupBy("cohort", "month").agg(F.count("*").alias("buyers"))
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort"))
    return counts.select(
        month_label("cohort").alias("cohort_month"),
        (month_index("month") - month_index("cohort")).alias("months_since"),
        "buyers",
        cohort_size.alias("cohort_size"),
        safe_divide(F.col("buyers"), cohort_size).alias("retention"),
    )


def buyer_flows(orders: DataFrame) -> DataFrame:
    """Count each month's buyers as new, retained from the previous month, or returning after a gap.

    `lapsing_buyers` counts those with no order in the following month. It is null until that month is complete,
    meaning an order has been received after its end. Orders dated later than their received date are excluded.
    """
    latest_received_date = orders.agg(to_utc_date(F.max("received_at"))).scalar()
    valid_orders = filter_dated_orders(drop_cancelled(drop_null_ids(orders))).where(
        F.col("order_date") <= to_utc_date("received_at")
    )
    buyer_months = _active_months(valid_orders).withColumn("month", F.explode("months"))

    def is_active(month_offset: int) -> Column:
        return F.array_contains("months", F.add_months("month", month_offset))

    is_new = F.col("month") == F.array_min("months")
    flows = buyer_months.groupBy("month").agg(
        F.count("*").alias("buyers"),
        F.count_if(is_new).alias("new_buyers"),
        F.count_if(is_active(-1)).alias("retained_buyers"),
        F.count_if(~is_new & ~is_active(-1)).alias("returned_buyers"),
        F.count_if(~is_active(1)).alias("lapsing_buyers"),
    )
    lapsing_buyers = F.when(
        F.add_months("month", 2) <= latest_received_date, F.col("lapsing_buyers")
    ).alias("lapsing_buyers")
    return flows.select(
        month_label("month").alias("order_month"), *flows.columns[1:-1], lapsing_buyers
    )


def value_classes(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank buyers by non-cancelled order value and assign ABC classes.

    Class A covers the first `a_percent` of cumulative value, B covers up to `b_percent`, and C the rest.
    `running_share` is the cumulative share of a buyer and all higher-ranked buyers, treating negative totals as 0.
    """
    buyers = (
        drop_cancelled(drop_null_ids(orders))
        .groupBy("id")
        .agg(F.sum(order_amount()).alias("total"))
    )
    sorted_buyers = OrderedRows.in_slices(
        buyers.withColumn("shortfall", -F.col("total")), [], ["shortfall", "id"]
    )
    clamped_total = F.greatest("total", F.lit(0))
    ranked = sorted_buyers.with_running_sums(
        value_rank=F.lit(1), reached=clamped_total
    ).rows()
    ranked = ranked.withColumn(
        "all_worth", sorted_buyers.rows().agg(F.sum(clamped_total)).scalar()
    )

    def starts_below_cutoff(percent: int) -> Column:
        return 100 * (F.col("reached") - clamped_total) < percent * F.col("all_worth")

    return ranked.select(
        "id",
        F.col("total").cast("double").alias("order_total"),
        "value_rank",
        safe_divide(F.col("reached"), F.col("all_worth")).alias("running_share"),
        F.when(starts_below_cutoff(a_percent), "A")
        .when(starts_below_cutoff(b_percent), "B")
        .otherwise("C")
        .alias("value_class"),
    )


def compute_rfm_scores(orders: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, using orders before `as_of`.

    A score is 1, plus 1 for each full quintile of buyers who did strictly worse. This avoids a global ranking: it is
    enough to compute the four quintile cutoffs and count how many a buyer exceeds.
    """
    prior_orders = filter_dated_orders(drop_cancelled(drop_null_ids(orders))).where(
        F.col("order_date") < as_of
    )
    buyers = materialize(
        prior_orders.groupBy("id").agg(
            F.datediff(F.lit(as_of), F.max("order_date")).alias("recency_days"),
            F.count("*").alias("kept_orders"),
            F.sum(order_amount()).alias("order_total"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("kept_orders"),
        "value_score": F.col("order_total"),
    }
    metrics_df = buyers.select(
        *(metric.cast(TOTAL_TYPE).alias(score) for score, metric in metrics.items())
    )
    cutoff_ranks = {
        f"end_{level}": quantile_rank(level, _SCORE_LEVELS)
        for level in range(1, _SCORE_LEVELS)
    }
    cutoffs = values_at_ranks(
        metrics_df.unpivot([], list(metrics), "score", "merit"),
        "score",
        "merit",
        cutoff_ranks,
    )
    cutoffs_by_score = {score: values for score, *values in cutoffs.collect()}
    scores = {
        score: sum(
            (
                (metric > cutoff).cast("int")
                for cutoff in cutoffs_by_score.get(score, ())
            ),
            start=F.lit(1),
        )
        for score, metric in metrics.items()
    }
    return buyers.withColumns(
        {**scores, "order_total": F.col("order_total").cast("double")}
    )


def _active_months(dated_orders: DataFrame) -> DataFrame:
    """Collect each buyer's distinct order `months`. Order dates span one century, so a set has at most 1,200 entries."""
    return dated_orders.groupBy("id").agg(
        F.collect_set(F.trunc("order_date", "month")).alias("months")
    )
