"""Group near-duplicate texts: generate candidates with min-max hashing, then verify them on full shingle sets.

1. Texts with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. Nodes whose signatures match in a band share a bucket. Text is read again only for nodes that share a bucket.
3. Each candidate is assigned a leader, the minimum node in any of its buckets, and is compared with that leader and one
   block of its followers. This resolves small groups, and connects a large, dense group in linear work.
4. A bucket is unresolved if its nodes were neither compared in one tile nor connected. Nodes outside its largest
   component are then compared with the whole bucket, block by block, so no candidate link is missed.

A tile holds at most two blocks and emits one row per node rather than one per pair.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import per_text, limit_arrow_batch_size, sanitize_text
from tillroll.llm.min_max_hash import MinMaxHash
from tillroll.llm.rows import (
    document_key,
    expand_struct,
    join_lookup_table,
    materialize_with_cleanup,
    materialize_compacted,
    unpack_row,
)
from tillroll.llm.tiles import node_block_id, label_components, map_tiles
from tillroll.operators.components import connected_components
from tillroll.operators.prefilter import prefilter_by_keys
from tillroll.operators.skew import split_hot_keys, salted_join
from tillroll.scratch import keeping_only_result

# A block is full once it reaches either the byte limit or the text count limit.
_BLOCK_BYTES = 2 << 20
_TEXTS_PER_BLOCK = 512


def near_duplicate_groups(
    documents: DataFrame,
    hashing: MinMaxHash = MinMaxHash(),
    block_texts: int = _TEXTS_PER_BLOCK,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, minimum connected id (`component_id`) and a `kept` flag for that id.

    Two texts are linked if the Jaccard similarity of their full shingle sets is at least the threshold. Null texts and
    texts with no words are never linked. Ids are only labels: null ids sort last, and rows that share an id are linked
    only if their texts are. If different texts share a group's minimum id, only one is kept. Rows with the same id and
    text get the same result. Other columns are ignored, and empty input returns no rows.
    """
    groups = _find_duplicate_groups(documents, hashing, block_texts)
    is_canonical = F.col("key") == F.col("first")
    return groups.select(
        "key.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, hashing: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep the canonical row of each group from `near_duplicate_groups`, with all its columns.

    If that row has exact duplicates, only one copy is kept. Rows with no words belong to no group and are all kept.
    """
    groups = _find_duplicate_groups(documents, hashing, _TEXTS_PER_BLOCK).where(
        F.col("n_shingles") > 0
    )
    key_counts = groups.groupBy(
        "key", (F.col("key") == F.col("first")).alias("kept")
    ).count()
    duplicate_keys = materialize_with_cleanup(
        key_counts.where(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    flagged = join_lookup_table(documents, document_key(), duplicate_keys, sparse=True)
    deduplicated = flagged.where(F.isnull("kept"))
    if not duplicate_keys.where("kept").isEmpty():
        deduplicated = deduplicated.unionByName(
            flagged.where("kept").dropDuplicates(["key"])
        )
    return unpack_row(deduplicated)


@keeping_only_result
def _find_duplicate_groups(
    documents: DataFrame, hashing: MinMaxHash, block_texts: int
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with the minimum key of its group as `first`."""
    with limit_arrow_batch_size(documents.sparkSession):
        signatures = materialize_with_cleanup(
            documents.select(
                document_key().alias("key"), expand_struct(_signature(hashing))
            )
        )
    by_digest = signatures.where(F.col("n_shingles") > 0).groupBy("digest")
    by_digest = by_digest.agg(
        F.min("key").alias("key"), F.first("buckets").alias("buckets")
    )
    nodes = materialize_with_cleanup(
        by_digest.withColumn("node", F.monotonically_increasing_id())
    )

    members = materialize_compacted(_find_colliding_buckets(nodes))
    candidates = materialize_with_cleanup(
        _build_candidates(documents, nodes, members, block_texts)
    )
    with limit_arrow_batch_size(documents.sparkSession):
        leader_components = materialize_compacted(
            _find_tile_components(
                _assign_tiles_by_leader(candidates), candidates, hashing
            )
        )
        bucket_components = materialize_compacted(
            _find_tile_components(
                _assign_tiles_by_bucket(members, leader_components), candidates, hashing
            )
        )
    components = connected_components(
        leader_components.unionByName(bucket_components).select(
            "node", F.col("part").alias("other")
        )
    )

    grouped = nodes.select("node", "digest", "key").join(components, "node", "left")
    grouped = materialize_with_cleanup(
        grouped.select("digest", "key", F.coalesce("leader", "node").alias("leader"))
    )
    canonical_keys = salted_join(
        grouped.drop("key"),
        grouped.groupBy("leader").agg(F.min("key").alias("first")),
        "leader",
    )
    return salted_join(
        signatures.drop("buckets"), canonical_keys.drop("leader"), "digest", "left"
    ).select("key", "n_shingles", F.coalesce("first", "key").alias("first"))


def _signature(hashing: MinMaxHash) -> Column:
    def compute_signatures(texts: pa.Array) -> tuple[list, ...]:
        shingle_sets = hashing.shingle_sets(texts)
        return (
            list(map(len, shingle_sets)),
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            list(hashing.buckets(shingle_sets)),
        )

    return per_text(
        compute_signatures, "n_shingles bigint, digest binary, buckets array<bigint>"
    )


def _find_colliding_buckets(nodes: DataFrame) -> DataFrame:
    """Return each `node` of every `bucket` with multiple nodes, with the bucket's minimum node as `lowest`."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    agg_exprs = {"lowest": F.min("node"), "size": F.count("*")}
    regular_entries, hot_entries = split_hot_keys(entries, ["bucket"])
    members = regular_entries.withColumns(
        {
            name: expr.over(Window.partitionBy("bucket"))
            for name, expr in agg_exprs.items()
        }
    )
    if hot_entries is not None:
        bucket_stats = hot_entries.groupBy("bucket").agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        members = members.unionByName(salted_join(hot_entries, bucket_stats, "bucket"))
    return members.where(F.col("size") > 1).drop("size")


def _build_candidates(
    documents: DataFrame, nodes: DataFrame, members: DataFrame, block_texts: int
) -> DataFrame:
    """Return each `node` that shares a bucket, with its `leader`, `text` and fraction of block capacity (`share`)."""
    leaders = members.groupBy("node").agg(F.min("lowest").alias("leader"))
    candidate_keys = materialize_with_cleanup(
        leaders.join(nodes.select("node", "key"), "node")
    )
    texts = prefilter_by_keys(
        documents.select(document_key().alias("key"), "text"), "key", candidate_keys
    )
    block_fraction = F.greatest(
        F.least(F.octet_length("text") / _BLOCK_BYTES, F.lit(1.0)),
        F.lit(1 / block_texts),
    )
    # Duplicates are combined map-side before the single shuffle, so the join has no hot keys.
    candidates = (
        texts.dropDuplicates(["key"])
        .join(candidate_keys, "key")
        .withColumn("text", sanitize_text("text"))
    )
    return candidates.select("node", "leader", "text", block_fraction.alias("share"))


def _assign_tiles_by_leader(candidates: DataFrame) -> DataFrame:
    """Assign one tile per block of a leader's followers, adding the leader to each tile as a `guest`."""
    block_counts = candidates.groupBy("leader").agg(
        F.ceil(F.sum("share")).alias("blocks")
    )
    followers = salted_join(candidates.select("node", "leader"), block_counts, "leader")
    followers = followers.select(
        "node", F.xxhash64("leader", node_block_id("blocks")).alias("tile")
    )
    leaders = block_counts.select(
        "leader", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    )
    leaders = leaders.select(
        F.col("leader").alias("node"), F.xxhash64("leader", "block").alias("tile")
    )
    return followers.withColumn("guest", F.lit(False)).unionByName(
        leaders.withColumn("guest", F.lit(True))
    )


def _assign_tiles_by_bucket(
    members: DataFrame, leader_components: DataFrame
) -> DataFrame:
    """Assign a tile per block pair in each unresolved bucket, skipping pairs within its largest component (`core`)."""
    components = members.join(leader_components, "node").groupBy("bucket", "part")
    components = components.agg(
        F.sum("share").alias("share"),
        F.min("tile").alias("low"),
        F.max("tile").alias("high"),
    )
    buckets = components.groupBy("bucket").agg(
        ((F.count("*") > 1) & (F.min("low") != F.max("high"))).alias("open"),
        F.max_by("part", "share").alias("core"),
        F.max("share").alias("core_share"),
        F.sum("share").alias("share"),
    )
    non_core_blocks = F.ceil(F.col("share") - F.col("core_share")).alias("loose")
    buckets = materialize_with_cleanup(
        buckets.where("open").select(
            "bucket", "core", non_core_blocks, F.ceil("core_share").alias("tight")
        )
    )

    assignments = salted_join(members.drop("lowest"), buckets, "bucket").join(
        leader_components.select("node", "part"), "node"
    )
    in_core = F.col("part") == F.col("core")
    block_id = F.when(in_core, F.col("loose") + node_block_id("tight")).otherwise(
        node_block_id("loose")
    )
    other_block_ids = F.sequence(
        F.lit(0), F.col("loose") - 1 + F.when(in_core, 0).otherwise(F.col("tight"))
    )
    assignments = assignments.withColumn("other", F.explode(other_block_ids)).where(
        F.col("other") != block_id
    )
    tile_id = F.xxhash64(
        "bucket", F.least(block_id, "other"), F.greatest(block_id, "other")
    )
    return assignments.select(
        "node", tile_id.alias("tile"), F.lit(False).alias("guest")
    )


def _find_tile_components(
    assignments: DataFrame, candidates: DataFrame, hashing: MinMaxHash
) -> DataFrame:
    """Label each non-`guest` assignment with `part`, the minimum node of its connected component within the tile."""

    def label_tile(tile: pa.RecordBatch) -> dict:
        roots = label_components(
            len(tile), *np.nonzero(hashing.links(hashing.shingle_sets(tile["text"])))
        )
        output_mask = ~tile["guest"].to_numpy(zero_copy_only=False)
        columns = {name: tile[name].to_numpy() for name in ("node", "tile", "share")}
        return {
            name: values[output_mask]
            for name, values in {**columns, "part": columns["node"][roots]}.items()
        }

    tile_rows = assignments.join(candidates.drop("leader"), "node")
    return map_tiles(
        tile_rows, label_tile, "node bigint, tile bigint, share double, part bigint"
    )
