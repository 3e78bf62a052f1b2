"""Connected components of a graph, by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.skew import salted_join
from tillroll.scratch import keeping_only_result, materialize, materialize_with_count


@keeping_only_result
def connected_components(links: DataFrame) -> DataFrame:
    """Assign each node in the edge list (`node`, `other`) a `leader` that identifies its connected component.

    Each iteration contracts every node into a nearby one and keeps only the edges between the contracted nodes. The
    graph is expected to shrink by a constant factor each time, so a chain of n nodes takes about log n iterations.
    No component is ever collected into a single task. Nodes that have only self-loops are omitted.
    """
    links, num_edges = _deduplicate_edges(links)
    contractions = []
    while num_edges:
        leaders = _select_local_leaders(links, seed=len(contractions))
        contractions.append(leaders)
        links, num_edges = _deduplicate_edges(
            _replace_with_leaders(
                _replace_with_leaders(links, "node", leaders), "other", leaders
            )
        )
    if not contractions:
        return links.toDF("node", "leader")

    leaders = contractions.pop()
    for contraction in reversed(contractions[1:]):
        leaders = materialize(_replace_with_leaders(contraction, "leader", leaders))
    return (
        _replace_with_leaders(contractions[0], "leader", leaders)
        if contractions
        else leaders
    )


def _deduplicate_edges(links: DataFrame) -> tuple[DataFrame, int]:
    endpoints = (
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return materialize_with_count(
        links.where(F.col("node") != F.col("other")).select(*endpoints).distinct()
    )


def _select_local_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest hash, then apply one pointer jump."""
    endpoints = F.array("node", "other")
    candidates = links.withColumn("choice", F.explode(endpoints)).select(
        F.explode(endpoints).alias("node"), "choice"
    )
    min_hash_node = F.min_by(
        "choice", F.struct(F.xxhash64(F.lit(seed), "choice"), "choice")
    )
    leaders = materialize(candidates.groupBy("node").agg(min_hash_node.alias("leader")))
    return materialize(_replace_with_leaders(leaders, "leader", leaders))


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their leaders. Nodes without a leader are unchanged."""
    lookup = leaders.select(F.col("node").alias(column), F.col("leader").alias("_next"))
    return (
        salted_join(df, lookup, column, "left")
        .withColumn(column, F.coalesce("_next", column))
        .drop("_next")
    )
