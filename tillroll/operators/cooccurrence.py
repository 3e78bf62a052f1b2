"""Exact top-k item co-occurrence counts over baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.ordered import OrderedRows
from tillroll.operators.skew import salted_join
from tillroll.scratch import materialize, materialize_with_count

_MAX_NARROW_BASKET_SIZE = 256


def top_partner_counts(
    basket_items: DataFrame,
    top: int,
    min_shared: int,
    narrow: int = _MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Count the baskets `shared` by each (`item`, `other`) pair, given distinct (`basket`, `item`) rows.

    The result includes each item's `top` partners that share at least `min_shared` baskets with it, with ties broken
    in favour of the lower item. It may also include lower-ranked partners.

    Only baskets of up to `narrow` items are expanded into pairs directly. A reseller's basket can contain the whole
    catalogue, so wider baskets use MaxScore pruning (Turtle and Flood, 1995). The narrow baskets give a lower bound on
    the counts of each item's top partners. A partner found only in fewer wide baskets than that cannot reach the bound,
    so an item's widest baskets are never scanned, only probed for candidates found elsewhere. Items that occur in
    exactly the same wide baskets tie on those baskets, so a scan considers only the lowest few of them.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    wide_sizes, num_wide_baskets = materialize_with_count(
        basket_sizes.where(F.col("size") > narrow)
    )
    counts = _count_item_pairs(
        salted_join(basket_items, wide_sizes, "basket", "left_anti")
    )
    if num_wide_baskets:
        counts = _add_wide_basket_counts(
            materialize(counts),
            salted_join(basket_items, wide_sizes, "basket"),
            top,
            min_shared,
        )
    return counts.where(F.col("shared") >= min_shared)


def _count_item_pairs(narrow_items: DataFrame) -> DataFrame:
    baskets = narrow_items.groupBy("basket").agg(F.collect_list("item").alias("items"))
    pairs = baskets.withColumn("item", F.explode("items")).withColumn(
        "other", F.explode("items")
    )
    counts = (
        pairs.where(F.col("item") < F.col("other"))
        .groupBy("item", "other")
        .agg(F.count("*").alias("shared"))
    )
    return counts.select(
        F.stack(F.lit(2), "item", "other", "other", "item").alias("item", "other"),
        "shared",
    )


def _add_wide_basket_counts(
    narrow_counts: DataFrame, wide_items: DataFrame, top: int, min_shared: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("shared")))
    lower_bounds = (
        narrow_counts.withColumn("place", rank)
        .where(F.col("place") == top)
        .select("item", "shared")
    )

    widest_first = OrderedRows.of(
        wide_items.withColumn("slimness", -F.col("size")),
        ["item"],
        ["slimness", "basket"],
    )
    ranked = (
        widest_first.with_running_sums(number=F.lit(1))
        .rows()
        .select("basket", "item", "number")
    )
    is_probed = F.col("number") < F.greatest("shared", F.lit(min_shared))
    wide_items = materialize(
        salted_join(ranked, lower_bounds, "item", "left").select(
            "basket", "item", is_probed.alias("probed")
        )
    )
    basket_items = wide_items.select("basket", F.col("item").alias("other"))
    to_probe = wide_items.where("probed").select("item", "basket")
    to_scan = wide_items.where(~F.col("probed")).select("item", "basket")

    def probe_baskets(pairs: DataFrame, baskets: DataFrame) -> DataFrame:
        probes = salted_join(
            pairs.select("item", "other"), baskets, "item", many_to_many=True
        )
        return probes.join(basket_items, ["basket", "other"], "left_semi")

    # Keep one extra per group, since one of the representatives may be the item itself.
    representatives = materialize(_limit_equivalent_items(basket_items, top + 1))
    scanned = salted_join(
        to_scan,
        salted_join(basket_items, representatives, "other", "left_semi"),
        "basket",
        many_to_many=True,
    )
    skipped_pairs = salted_join(narrow_counts, representatives, "other", "left_anti")
    scanned = scanned.where(F.col("item") != F.col("other")).unionByName(
        probe_baskets(skipped_pairs, to_scan)
    )
    max_gains = to_probe.groupBy("item").agg(F.count("*").alias("headroom"))
    min_counts = lower_bounds.join(max_gains, "item", "left").withColumn(
        "needed", F.col("shared") - F.zeroifnull("headroom")
    )
    candidates = salted_join(
        _increment_pair_counts(narrow_counts, scanned),
        min_counts.select("item", "needed"),
        "item",
        "left",
    )
    candidates = materialize(
        candidates.where(F.col("shared") >= F.zeroifnull("needed")).drop("needed")
    )
    return _increment_pair_counts(candidates, probe_baskets(candidates, to_probe))


def _limit_equivalent_items(basket_items: DataFrame, limit: int) -> DataFrame:
    """Keep the lowest `limit` `other` items per distinct set of baskets, identified by a 128-bit hash."""
    hashes = {
        half: F.bit_xor(F.xxhash64(F.lit(half), "basket")).alias(half)
        for half in ("high", "low")
    }
    rank = F.row_number().over(Window.partitionBy(*hashes).orderBy("other"))
    ranked = (
        basket_items.groupBy("other").agg(*hashes.values()).withColumn("place", rank)
    )
    return ranked.where(F.col("place") <= limit).select("other")


def _increment_pair_counts(counts: DataFrame, occurrences: DataFrame) -> DataFrame:
    combined = counts.unionByName(
        occurrences.select("item", "other", F.lit(1).alias("shared"))
    )
    return combined.groupBy("item", "other").agg(F.sum("shared").alias("shared"))
