"""Mixing sources to target weights by capped water-filling. Built-in functions only.

The sources share a budget of words by their weights. None may be read more than `max_epochs` times; what that keeps it
from taking goes to the others, again by weight. A source that is due 1.6 epochs then gives every document once, and a
seeded choice of them, holding 0.6 of its words, a second time.

No step holds a source's documents, or the list of sources, in one task.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import (
    join_lookup_table,
    materialize_with_cleanup,
    unpack_row,
    word_count,
)
from tillroll.operators.ordered import OrderedRows
from tillroll.operators.skew import salted_join
from tillroll.scratch import keeping_only_result

# Adds a `weight` to a table with each `source` and its `source_size`.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Mixture:
    """What to mix. The `budget` is a multiple of all words; a weight that is null or below 0 counts as 0."""

    weighting: Weighting
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "The budget must not be negative, and the most epochs must be above 0."
            )


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Weights by the names of sources, with None for the null source."""

    def weigh(sources: DataFrame) -> DataFrame:
        named = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*named, F.lit(float(others))))

    return weigh


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """These weights over and over, for the sources in code point order with null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        in_order = OrderedRows.in_slices(
            sources.withColumn("nameless", F.isnull("source")),
            [],
            ["nameless", "source"],
        )
        turn = ((F.col("rank") - 1) % len(weights)).cast("int")
        cycle = F.lit([float(weight) for weight in weights])
        return (
            in_order.with_running_sums(rank=F.lit(1))
            .rows()
            .withColumn("weight", cycle[turn])
        )

    return weigh


def plan_mix(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """Each row with its `size` in words, its source's `source_size` and `target`, and its `copies` in the mix.

    A source's copies miss its target by at most half of one document. If the weighted sources cannot fill the budget,
    each gives its most. The null source is a source, and a null text has size 0. A source without words or weight has
    target 0 and no copies. Rows with the same id, null or not, and the same text are drawn as one document. The result
    depends on the rows and the seed alone, and is empty for an empty table. Columns of the four names are replaced.
    """
    planned = _with_copy_counts(documents, mixture).withColumn(
        "size", word_count("row.text")
    )
    return unpack_row(planned, "size", "source_size", "target", "copies")


def mix_sources(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """The mix itself: each row, unchanged, as often as `plan_mix` says."""
    repeated = _with_copy_counts(documents, mixture).select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    )
    return unpack_row(repeated)


def _with_copy_counts(documents: DataFrame, mixture: Mixture) -> DataFrame:
    drawn = F.coalesce(
        _sampling_hash(mixture, "row.doc_id", "row.text") <= F.col("last_draw"),
        F.lit(False),
    )
    quotas = join_lookup_table(
        documents, F.struct("source"), _compute_source_quotas(documents, mixture)
    )
    return quotas.withColumn("copies", F.col("epochs") + drawn.cast("int"))


def _sampling_hash(mixture: Mixture, doc_id: str, text: str) -> Column:
    return F.xxhash64(F.lit(mixture.seed), doc_id, text)


@keeping_only_result
def _compute_source_quotas(documents: DataFrame, mixture: Mixture) -> DataFrame:
    """For each source's `key`: its size and target, its whole `epochs`, and the `last_draw` that gets one more copy."""
    draw = _sampling_hash(mixture, "doc_id", "text").alias("draw")
    # In a struct, the null source joins like any other.
    draws = materialize_with_cleanup(
        documents.groupBy(F.struct("source").alias("key"), draw).agg(
            F.sum(word_count("text")).alias("size")
        )
    )
    sources = materialize_with_cleanup(
        draws.groupBy("key.source").agg(F.sum("size").alias("source_size"))
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0)).alias("weight")
    sources = materialize_with_cleanup(
        mixture.weighting(sources).select(
            F.struct("source").alias("key"), "source_size", weight
        )
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast(
        "int"
    )
    quotas = sources.withColumn(
        "target", _water_fill_targets(sources, mixture)
    ).withColumn("epochs", epochs)
    rests = quotas.select(
        "key", (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")
    )
    return quotas.join(
        _find_sampling_cutoffs(draws, rests.where(F.col("rest") > 0)), "key", "left"
    )


def _water_fill_targets(sources: DataFrame, mixture: Mixture) -> Column:
    """Each source's target. A round clamps the sources that overflow, and shares what is left among the others."""
    most = F.col("source_size") * float(mixture.max_epochs)
    level = 0.0
    while True:
        clamped = F.col("weight") * level >= most
        left = F.sum("source_size") * float(mixture.budget) - F.sum(
            F.when(clamped, most).otherwise(0.0)
        )
        raised = sources.select(
            F.try_divide(left, F.sum(F.when(~clamped, F.col("weight"))))
        ).first()[0]
        if raised is None or raised <= level * (1 + 1e-12):
            return F.least(F.col("weight") * level, most)
        level = raised


def _find_sampling_cutoffs(draws: DataFrame, rests: DataFrame) -> DataFrame:
    """Go through each source in the order of the draws, and stop where the words so far are nearest to its `rest`."""
    running = (
        OrderedRows.in_slices(draws, ["key"], ["draw"])
        .with_running_sums(so_far=F.col("size"))
        .rows()
    )
    middles = materialize_with_cleanup(
        running.select(
            "key", "draw", (F.col("so_far") - F.col("size") / 2).alias("middle")
        )
    )
    taken = salted_join(middles, rests, "key").where(F.col("middle") < F.col("rest"))
    return taken.groupBy("key").agg(F.max("draw").alias("last_draw"))
