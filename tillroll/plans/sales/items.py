"""Item-level analysis of sales, ratings and co-purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import safe_divide, to_number, sum_amounts
from tillroll.functions.orders import (
    PRODUCT_LEVELS,
    order_amount,
    extract_product_level,
    parse_rating,
)
from tillroll.operators.cooccurrence import top_partner_counts
from tillroll.operators.pairs import join_customer_orders_weighted
from tillroll.operators.quantiles import quantile_rank, values_at_ranks
from tillroll.operators.rows import (
    empty_strings_to_null,
    drop_null_ids,
    drop_null_items,
    drop_cancelled,
    with_expensive_column,
)
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize


def top_items_by_gender(
    customers: DataFrame, orders: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each gender's `top_n` items by order value. Each task keeps only its local top N before the final rank."""
    sales = join_customer_orders_weighted(
        customers,
        drop_null_items(drop_cancelled(orders)),
        ["gender"],
        ["item", "order_total"],
    )
    totals = sales.groupBy("gender", "item").agg(
        F.sum("copies").alias("kept_pairs"),
        F.sum(order_amount() * F.col("copies")).alias("total"),
    )
    rank = F.row_number().over(
        Window.partitionBy("gender").orderBy(F.desc("total"), "item")
    )
    ranked = totals.withColumn("item_rank", rank).where(F.col("item_rank") <= top_n)
    order_total = F.col("total").cast("double").alias("order_total")
    return ranked.select("gender", "item_rank", "item", "kept_pairs", order_total)


def product_hierarchy(orders: DataFrame) -> DataFrame:
    """Roll up non-cancelled order count and value by product line, garment and colour. `depth` 0 is the grand total."""
    item_totals = (
        drop_cancelled(orders)
        .groupBy("item")
        .agg(F.count("*").alias("orders"), F.sum(order_amount()).alias("total"))
    )
    items_with_levels = item_totals.withColumns(
        {level: extract_product_level(level) for level in PRODUCT_LEVELS}
    )
    totals = items_with_levels.rollup(*PRODUCT_LEVELS).agg(
        (len(PRODUCT_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("orders").alias("kept_orders"),
        sum_amounts("total").alias("order_total"),
    )
    return totals.select("depth", *PRODUCT_LEVELS, "kept_orders", "order_total")


def rating_summary(orders: DataFrame) -> DataFrame:
    """Return each item's mean and exact median rating, plus the mean of the source-provided `average_rating`."""
    raw_counts = (
        drop_null_items(drop_cancelled(orders))
        .groupBy("item", "rating", "average_rating")
        .count()
    )
    counts = materialize(
        raw_counts.withColumns(
            {name: parse_rating(name) for name in ("rating", "average_rating")}
        )
    )

    def count_non_null(column: str) -> Column:
        return F.sum(F.when(F.col(column).isNotNull(), F.col("count")).otherwise(0))

    def weighted_mean(column: str) -> Column:
        return safe_divide(
            F.sum(F.col(column) * F.col("count")), count_non_null(column)
        )

    means = counts.groupBy("item").agg(
        F.sum("count").alias("kept_orders"),
        count_non_null("rating").alias("ratings"),
        weighted_mean("rating").alias("mean_rating"),
        weighted_mean("average_rating").alias("stated_rating"),
    )
    median_ranks = {
        "lower": quantile_rank(1, 2),
        "upper": lambda size: quantile_rank(1, 2)(size + 1),
    }
    medians = values_at_ranks(
        counts, "item", "rating", median_ranks, weight=F.col("count")
    )
    median = ((F.col("lower") + F.col("upper")).cast("double") / 2).alias(
        "median_rating"
    )
    summary = means.join(medians, "item", "left")
    return summary.select(
        "item", "kept_orders", "ratings", "mean_rating", median, "stated_rating"
    )


def find_value_outliers(orders: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find non-cancelled orders whose value is more than `iqr_multiplier` IQRs outside their item's quartiles."""
    priced_orders = with_expensive_column(
        empty_strings_to_null(drop_null_items(drop_cancelled(orders))),
        "amount",
        to_number("order_total"),
    )
    priced_orders = priced_orders.select(
        "id", "order_datetime", "item", "delivery_id", "amount"
    )
    quartile_ranks = {
        "lower_quartile": quantile_rank(1, 4),
        "upper_quartile": quantile_rank(3, 4),
    }
    quartiles = materialize(
        values_at_ranks(priced_orders, "item", "amount", quartile_ranks)
    )

    amount, lower, upper = map(F.col, ("amount", *quartile_ranks))
    margin = (upper - lower) * iqr_multiplier
    outliers = salted_join(priced_orders, quartiles, "item").where(
        (amount < lower - margin) | (amount > upper + margin)
    )
    return outliers.select(
        *priced_orders.columns[:-1],
        *(column.cast("double") for column in (amount, lower, upper))
    )


def find_co_purchased_items(
    orders: DataFrame, top_n: int = 5, min_shared_buyers: int = 2
) -> DataFrame:
    """For each item, find the `top_n` other items with the most buyers in common, regardless of purchase date.

    `lift` is the ratio of the observed number of shared buyers to the number expected if purchases were independent.
    """
    purchases = materialize(
        drop_null_items(drop_null_ids(drop_cancelled(orders)))
        .select("id", "item")
        .distinct()
    )
    total_buyers = purchases.agg(F.count_distinct("id")).scalar()
    items = (
        purchases.groupBy("item")
        .agg(F.count("*").alias("buyers"))
        .where(F.col("buyers") >= min_shared_buyers)
    )
    # Item names can be long, so count pairs using integer codes that preserve the sort order of the names.
    items = materialize(
        items.orderBy("item").withColumn("code", F.monotonically_increasing_id())
    )

    basket_items = (
        salted_join(purchases, items.select("item", "code"), "item")
        .select("id", "code")
        .toDF("basket", "item")
    )
    pair_counts = top_partner_counts(basket_items, top_n, min_shared_buyers).select(
        "item", "other", "shared"
    )
    item_pairs = pair_counts.toDF("code", "other_code", "shared_buyers").join(
        items, "code"
    )
    item_pairs = item_pairs.join(
        items.toDF("other_item", "other_buyers", "other_code"), "other_code"
    )

    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("shared_buyers"), "other_item")
    )
    buyer_count_product = F.col("buyers").cast("double") * F.col("other_buyers")
    lift = F.col("shared_buyers").cast("double") * total_buyers / buyer_count_product
    ranked = item_pairs.withColumn("pair_rank", rank).where(F.col("pair_rank") <= top_n)
    return ranked.select(
        "item", "pair_rank", "other_item", "shared_buyers", lift.alias("lift")
    )
