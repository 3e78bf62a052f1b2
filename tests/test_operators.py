"""Test generic operators against native Spark or brute-force results on skewed data."""

import random
import statistics
from collections import Counter
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import by_hand
from tests.support import (
    assert_rows_equal,
    counting_rows,
    get_max_partition_size,
    create_df,
    collect_rows,
)
from tillroll.operators.components import connected_components
from tillroll.operators.cooccurrence import top_partner_counts
from tillroll.operators.near_matches import find_near_matches
from tillroll.operators.ordered import SLICE_COLUMN, OrderedRows
from tillroll.operators.prefilter import might_contain_key, split_by_keys
from tillroll.operators.quantiles import (
    quantile_rank,
    values_at_ranks,
    weighted_percentiles,
)
from tillroll.operators.sampling import sample_copies
from tillroll.operators.skew import find_heavy_keys, split_hot_keys, salted_join


@pytest.fixture
def skewed(spark):
    """Return 3,000 numbered rows: 1,800 with the key 'hot' and the rest spread over 300 keys."""
    key = F.when(F.col("id") % 5 < 3, "hot").otherwise(
        (F.col("id") % 750).cast("string")
    )
    return spark.range(3000, numPartitions=3).select(
        key.alias("key"), F.col("id").alias("number")
    )


@pytest.mark.usefixtures("as_if_large")
class TestSkew:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_regular_join(self, spark, skewed, how):
        left = skewed.union(skewed.select(F.lit(None), "number"))
        right = create_df(
            spark,
            "key string, tag int",
            [("hot", 1), ("hot", 1), ("3", 2), ("x", 3), (None, 4)],
        )
        assert_rows_equal(
            salted_join(left, right, "key", how),
            collect_rows(left.join(right, "key", how)),
        )

    def test_salted_join_distributes_hot_key_across_partitions(self, skewed):
        assert (
            get_max_partition_size(
                salted_join(skewed, skewed.groupBy("key").count(), "key")
            )
            < 1400
        )

    def test_many_to_many_join_also_salts_right_side(self, skewed):
        keys_df = skewed.select("key").distinct()
        joined_df = salted_join(keys_df, skewed, "key", many_to_many=True)
        assert_rows_equal(joined_df, collect_rows(skewed))
        assert get_max_partition_size(joined_df) < 1400

    def test_salted_join_partitioning_is_independent_of_row_order(self, skewed):
        def get_partition_ids(df):
            return salted_join(df, skewed.select("key").distinct(), "key").select(
                "number", F.spark_partition_id()
            )

        assert_rows_equal(
            get_partition_ids(skewed.sortWithinPartitions(F.desc("number"))),
            collect_rows(get_partition_ids(skewed)),
        )

    def test_salted_join_rejects_full_outer_join(self, skewed):
        with pytest.raises(ValueError, match="full"):
            salted_join(skewed, skewed, "key", "full")

    def test_salted_join_rejects_mismatched_key_types(self, skewed):
        with pytest.raises(TypeError, match="same types"):
            salted_join(skewed, skewed.select(F.col("number").cast("int")), "number")

    def test_heavy_keys_are_counted_exactly(self, skewed):
        assert_rows_equal(find_heavy_keys(skewed, "key", 0.01), [("hot", 1800, 3000)])

    def test_split_hot_keys_splits_only_when_hot_keys_exist(self, skewed):
        regular_df, hot_df = split_hot_keys(skewed, ["key"])
        assert (regular_df.count(), hot_df.count()) == (1200, 1800)
        assert split_hot_keys(skewed, ["number"])[1] is None


@pytest.mark.usefixtures("as_if_large")
class TestOrderedRows:
    @pytest.mark.parametrize(
        ("arrange", "keys"),
        [
            (OrderedRows.of, ["key"]),
            (OrderedRows.in_slices, ["key"]),
            (OrderedRows.in_slices, []),
        ],
    )
    def test_sliced_windows_match_native_windows(self, skewed, arrange, keys):
        # Non-null values are sparse enough that they must propagate across entire slices.
        value = F.when(F.col("number").isin(3, 10, 11, 753, 2990), F.col("number"))
        ordered = arrange(skewed, keys, ["number"])
        result = ordered.with_running_sums(place=F.lit(1), so_far=value).with_previous(
            before=value
        )
        result = result.with_next(after=value).rows()

        window = Window.partitionBy(*keys).orderBy("number")
        expected = skewed.withColumns(
            {
                "place": F.row_number().over(window),
                "so_far": F.sum(value).over(window),
                "before": F.last(value, True).over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "after": F.first(value, True).over(
                    window.rowsBetween(1, Window.unboundedFollowing)
                ),
            }
        )
        assert_rows_equal(result.select(*expected.columns), collect_rows(expected))

    def test_hot_key_is_sliced_when_all_sort_values_tie(self, skewed):
        ordered = OrderedRows.of(
            skewed.withColumn("number", F.col("number") * 0), ["key"], ["number"]
        )
        assert (
            max(
                size
                for _, size in ordered.sliced.groupBy(SLICE_COLUMN).count().collect()
            )
            <= 600
        )


class TestQuantiles:
    def test_values_at_ranks_are_exact(self, spark):
        rng = random.Random(2)
        value_pool = [0.0, -7.5, 1e15, *(100 + step / 1000 for step in range(30))]
        rows = [
            (rng.choice("aaabc"), rng.choice(value_pool), rng.randint(1, 3))
            for _ in range(300)
        ]
        rows += [("alone", 4.0, 1), ("a", None, 50), ("unknown", None, 1)]
        ranks = {"low": quantile_rank(1, 4), "top": quantile_rank(1, 1)}
        df = create_df(spark, "key string, value double, weight int", rows)

        def get_expected_row(key):
            values = sorted(
                v
                for k, v, weight in rows
                if k == key and v is not None
                for _ in range(weight)
            )
            return key, values[(len(values) + 3) // 4 - 1], values[-1]

        result = values_at_ranks(df, "key", "value", ranks, F.col("weight"))
        assert_rows_equal(result, map(get_expected_row, ["a", "b", "c", "alone"]))

    def test_weighted_percentiles_are_within_rank_tolerance(self, spark):
        has_high_weight = F.col("id") < 20_000
        df = spark.range(60_000, numPartitions=4).select(
            F.lit("a"), "id", F.when(has_high_weight, 4).otherwise(1)
        )
        result = weighted_percentiles(
            df.toDF("key", "value", "weight"), "key", "value", "weight", [25, 50, 99]
        )
        estimates = result.collect()
        assert len(estimates) == 3
        for _, percentile, count, value in estimates:
            assert count == 120_000
            assert (value + 3 * min(value, 20_000)) / count == pytest.approx(
                percentile / 100, abs=0.001
            )


@pytest.mark.parametrize("copies", [1, 20, 10**9])
def test_row_copies_are_sampled_independently(spark, copies):
    df = spark.range(4000, numPartitions=2).withColumns(
        {"copies": F.lit(copies), "rate": F.lit(0.25)}
    )
    sampled_by_id = dict(
        sample_copies(df, "copies", "rate", seed=1)
        .groupBy("id")
        .sum("copies")
        .collect()
    )
    counts = [sampled_by_id.get(row_id, 0) for row_id in range(4000)]
    assert statistics.mean(counts) == pytest.approx(copies * 0.25, rel=0.1)
    assert statistics.variance(counts) == pytest.approx(copies * 0.25 * 0.75, rel=0.1)


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(3).sample(range(120), 120)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (500, 501),
        (501, 500),
    ]
    result = connected_components(
        create_df(spark, "node int, other int", [*edges, (900, 900)])
    )
    components = by_hand.group_rows(result.collect(), "leader")
    expected = by_hand.components({node for edge in edges for node in edge}, edges)
    assert {
        frozenset(row.node for row in component) for component in components.values()
    } == expected


@pytest.mark.parametrize("limits", [{}, {"small_block": 1, "short_text": 8}])
def test_find_near_matches_agrees_with_brute_force(spark, limits):
    rng = random.Random(4)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "x", "😀"])
                + text[position + rng.randrange(2) :]
            )
        return text

    base_strings = [
        "a",
        "abcd",
        "abcdefgh",
        "abcdefghij",
        "ab" * 7,
        "the quick brown fox " * 3 + "jumps",
    ]
    rows = {
        (rng.choice("AAAAAAAB"), add_typos(rng.choice(base_strings)))
        for _ in range(140)
    }
    distances = (
        (block, text, other_text, by_hand.edit_distance(text, other_text))
        for (block, text), (other_block, other_text) in combinations(sorted(rows), 2)
        if block == other_block
    )
    matches_df = find_near_matches(
        create_df(spark, "block string, text string", sorted(rows) * 2), **limits
    )
    normalized_df = matches_df.select(
        "block",
        F.least("text", "other_text"),
        F.greatest("text", "other_text"),
        "edits",
    )
    assert_rows_equal(normalized_df, [match for match in distances if match[-1] <= 2])


@pytest.mark.parametrize("narrow", [100, 5, 0])
def test_top_partner_counts_are_exact_for_any_basket_size_threshold(spark, narrow):
    rng = random.Random(5)
    baskets = [
        rng.sample(range(25), rng.choice([1, 2, 3, 4, 4, 9])) for _ in range(150)
    ] + [range(30), range(28)]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    pair_counts = Counter(pair for items in baskets for pair in permutations(items, 2))

    result = top_partner_counts(
        create_df(spark, "basket int, item int", basket_items),
        top=3,
        min_shared=2,
        narrow=narrow,
    )
    actual = {
        (item, other): count
        for item, other, count in result.select("item", "other", "shared").collect()
    }
    assert actual.items() <= pair_counts.items()
    for (item, other), count in pair_counts.items():
        num_higher_ranked = sum(
            pair_counts[item, candidate] > count for candidate in range(30)
        )
        assert (item, other) in actual or count < 2 or num_higher_ranked >= 3


def test_top_partner_counts_scale_linearly_for_identical_large_baskets(spark):
    df = spark.range(40_000).select(
        (F.col("id") % 2).alias("basket"), F.floor(F.col("id") / 2).alias("item")
    )
    with counting_rows(spark) as row_counts:
        partners = collect_rows(
            top_partner_counts(df, top=5, min_shared=2).select(
                "item", "other", "shared"
            )
        )
    assert set(partners) == {
        (item, other, 2)
        for item in range(20_000)
        for other in range(6)
        if other != item
    }
    assert row_counts["shuffled"] < 50 * 20_000


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = spark.range(100_000).where(might_contain_key("id", spark.range(1000)))
    assert filtered_df.where("id < 1000").count() == 1000
    assert filtered_df.count() < 2000


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("keys", [0, 1000, 300_000])
def test_split_by_keys_keeps_all_matches_and_stays_selective_as_key_count_grows(
    spark, keys
):
    candidates_df, unmatched_df = split_by_keys(
        spark.range(keys + 100_000), "id", spark.range(keys)
    )
    assert candidates_df.where(F.col("id") < keys).count() == keys
    assert 98_000 < unmatched_df.count() == keys + 100_000 - candidates_df.count()


@pytest.mark.usefixtures("as_if_large")
def test_split_by_keys_keeps_all_matches_when_filter_capacity_is_exceeded(
    spark, monkeypatch
):
    monkeypatch.setattr("tillroll.operators.prefilter._MOST_WORDS", 32)
    candidates_df, unmatched_df = split_by_keys(
        spark.range(5000), "id", spark.range(1000)
    )
    assert candidates_df.where("id < 1000").count() == 1000
    assert_rows_equal(
        candidates_df.union(unmatched_df), [(row_id,) for row_id in range(5000)]
    )
