"""Recommend items that a buyer has not bought yet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.orders import extract_product_level
from tillroll.operators.ordered import OrderedRows
from tillroll.operators.rows import drop_null_ids, drop_null_items, drop_cancelled
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize

# Every item belongs to this category as well as its product line. Line names have no spaces, so none can collide.
_GLOBAL_CATEGORY = "whole shop"
_CATEGORY_SMOOTHING = 100
_RANKS_PER_ROW = 10_000


def recommend_items(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the `top_n` items for each buyer, best first, among those that only other buyers have purchased.

    Buyers tend to stay within a few product lines. An item's score is its share of its line's purchases, times the
    square of the number of items the buyer owns in that line. Its share of all purchases adds a small term, which is
    the fallback for buyers who own every item in their lines. Fewer rows are returned only when fewer items remain.

    Buyers are never scored against the whole catalogue: if a buyer owns n items in a category, their best unpurchased
    items are among its n + `top_n` best sellers.
    """
    purchases = materialize(
        drop_null_items(drop_null_ids(drop_cancelled(orders)))
        .select("id", "item")
        .distinct()
    )
    candidates = salted_join(
        _candidate_ranks(purchases, top_n),
        _rank_best_sellers(purchases),
        ["shelf", "place"],
    )
    candidates = candidates.select(
        "id", "item", F.col("interest") * F.col("share"), F.lit(False)
    )
    owned = purchases.withColumns({"score": F.lit(0.0), "owned": F.lit(True)})
    grouped = owned.union(candidates).groupBy("id", "item")
    scores = grouped.agg(
        F.sum("score").alias("score"), F.bool_or("owned").alias("owned")
    )

    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.desc("score"), "item")
    )
    ranked = (
        scores.where(~F.col("owned"))
        .withColumn("item_rank", rank)
        .where(F.col("item_rank") <= top_n)
    )
    return ranked.select("id", "item_rank", "item")


def _explode_categories() -> Column:
    return F.explode(
        F.array(extract_product_level("product_line"), F.lit(_GLOBAL_CATEGORY))
    )


def _rank_best_sellers(purchases: DataFrame) -> DataFrame:
    """Return each item's popularity rank (`place`) and purchase `share` within each of its categories (`shelf`)."""
    items = (
        purchases.groupBy("item")
        .agg(F.count("*").alias("buyers"))
        .withColumn("shelf", _explode_categories())
    )
    ordered = OrderedRows.in_slices(
        items.withColumn("rarity", -F.col("buyers")), ["shelf"], ["rarity", "item"]
    )
    totals = (
        ordered.rows().groupBy("shelf").agg(F.sum("buyers").alias("shelf_purchases"))
    )
    ranked = salted_join(
        ordered.with_running_sums(place=F.lit(1)).rows(), totals, "shelf"
    )
    # Smoothing discounts shares in categories with few purchases, such as misspelt product lines.
    share = F.col("buyers") / (F.col("shelf_purchases") + _CATEGORY_SMOOTHING)
    return materialize(ranked.select("shelf", "place", "item", share.alias("share")))


def _candidate_ranks(purchases: DataFrame, top_n: int) -> DataFrame:
    """Return each buyer's affinity (`interest`) per category, and each rank (`place`) that could be recommended."""
    owned_count = F.col("count")
    affinities = (
        purchases.select("id", _explode_categories().alias("shelf"))
        .groupBy("id", "shelf")
        .count()
    )
    affinities = affinities.withColumn(
        "interest",
        F.when(F.col("shelf") == _GLOBAL_CATEGORY, 1.0).otherwise(
            F.pow(owned_count, 2)
        ),
    )
    # Split long rank ranges, such as a reseller's, into chunks across tasks to avoid skew.
    chunks = affinities.withColumn(
        "start",
        F.explode(F.sequence(F.lit(1), owned_count + top_n, F.lit(_RANKS_PER_ROW))),
    )
    ranks = F.sequence(
        "start", F.least(F.col("start") + (_RANKS_PER_ROW - 1), owned_count + top_n)
    )
    return chunks.repartition("id", "start").select(
        "id", "shelf", "interest", F.explode(ranks).alias("place")
    )
