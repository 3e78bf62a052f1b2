"""Group near-duplicate embeddings: an inverted multi-index finds candidates, and exact cosine similarity verifies them.

Identical vectors are deduplicated into one node. Each node is a resident of one index cell (its home cell) and probes
as many nearby cells as the target recall requires, as a visitor. The grid grows with the node count to keep cell sizes
stable. A normal cell maps to one tile. An oversized cell is split into resident blocks and visitor blocks, with one
tile per (resident block, visitor block) pair.

Nodes are first shuffled to their tiles as compact codes (`vector_codes`), and full vectors are joined in only where the
codes cannot rule out a link. Each tile emits one row per node, with its link count and the lowest node connected to
it, so the pairs of a large group are never written out. Members of very large, dense groups are not compared with each
other at all; see `cliques`.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.cliques import Cliques
from tillroll.llm.multi_index import MultiIndex, to_unit_vectors
from tillroll.llm.rows import bounded_sample, expand_struct, materialize_with_cleanup
from tillroll.llm.tiles import node_block_id, label_components, map_tiles
from tillroll.llm.vector_codes import VectorCodes
from tillroll.operators.components import connected_components
from tillroll.operators.prefilter import might_contain_key
from tillroll.operators.skew import salted_join
from tillroll.scratch import keeping_only_result

_TILE_ASSIGNMENT_SCHEMA = "node bigint, resident boolean, tile bigint"


@dataclass(frozen=True)
class CosineSearch:
    """Similarity threshold and index settings for the near-duplicate search.

    `target_recall` is the required recall for pairs exactly at the `threshold`. Codebooks are fitted on at most
    `sample_size` vectors, targeting about `cell_size` vectors per cell. Each block holds about `block_size` vectors.
    """

    threshold: float = 0.95
    target_recall: float = 0.99
    sample_size: int = 20_000
    cell_size: int = 256
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                f"The threshold and the target recall must be above 0 and at most 1: {self}"
            )


@keeping_only_result
def embedding_groups(
    embeddings: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Group near-duplicate embeddings, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    `component_id` is the lowest ID in the row's connected component, and `kept` is true for rows with that ID.

    Two rows are linked if the search finds that the cosine similarity of their `embedding` values, in double precision,
    is at least the threshold. Vectors that are null, empty or all zeros, or that contain a null or non-finite value,
    are never linked. Shorter vectors are zero-padded. IDs need not be unique: duplicate rows link to each other and get
    the same result, and a null ID is the lowest only if its group has no other ID. Other columns are ignored, and
    empty input returns no rows.
    """
    distinct = embeddings.where(_is_valid_embedding()).groupBy("embedding")
    distinct = distinct.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first")
    )
    nodes = materialize_with_cleanup(
        distinct.withColumns(
            {"node": F.monotonically_increasing_id(), "digest": _hash_embedding()}
        )
    )

    links = materialize_with_cleanup(_find_links(nodes, search))
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "other"))
    grouped = nodes.select("node", "digest", "copies", "first").join(
        link_counts, "node", "left"
    )
    grouped = materialize_with_cleanup(
        grouped.join(components, "node", "left").select(
            "digest",
            "first",
            F.coalesce("leader", "node").alias("leader"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    component_lookup = salted_join(
        grouped.drop("first"),
        grouped.groupBy("leader").agg(F.min("first").alias("first")),
        "leader",
    )
    component_id = F.coalesce("first", "vec_id")
    digests = embeddings.select(
        "vec_id", F.when(_is_valid_embedding(), _hash_embedding()).alias("digest")
    )
    return salted_join(
        materialize_with_cleanup(digests),
        materialize_with_cleanup(component_lookup),
        "digest",
        "left",
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    search: CosineSearch = CosineSearch(),
    queries: int = 1_000,
) -> float:
    """Measure the link recall of `embedding_groups` on a sample of rows. Return 1 if the sample has no true links.

    At most `queries` rows with a unique ID are sampled by hash and compared with all rows by brute force.
    """
    counts_by_id = groups.groupBy("vec_id").agg(
        F.count("*").alias("rows"), F.sum("n_links").alias("n_links")
    )
    sampled_ids = bounded_sample(
        counts_by_id.where(F.col("rows") == 1), "vec_id", queries
    )
    valid_embeddings = embeddings.where(_is_valid_embedding()).select(
        "vec_id", "embedding"
    )
    query_table = valid_embeddings.join(F.broadcast(sampled_ids), "vec_id").toArrow()
    if not len(query_table):
        return 1.0
    dim = valid_embeddings.agg(F.max(F.size("embedding"))).first()[0]
    query_vectors = to_unit_vectors(query_table["embedding"], dim)

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = np.array_split(
                to_unit_vectors(batch["embedding"], dim),
                len(batch) // search.block_size + 1,
            )
            yield pa.record_batch(
                {
                    "matches": [
                        (block @ query_vectors.T >= search.threshold).sum()
                        for block in blocks
                    ]
                }
            )

    true_link_count = valid_embeddings.mapInArrow(count_matches, "matches bigint").agg(
        F.sum("matches")
    ).first()[0] - len(query_table)
    return (
        pc.sum(query_table["n_links"]).as_py() / true_link_count
        if true_link_count > 0
        else 1.0
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return is_finite & F.exists("embedding", lambda value: value != 0)


def _hash_embedding() -> Column:
    """Return a 128-bit hash that identifies a valid embedding."""
    return F.struct(
        *(F.xxhash64(F.lit(half), "embedding").alias(half) for half in ("high", "low"))
    )


def _find_links(nodes: DataFrame, search: CosineSearch) -> DataFrame:
    """Return the linked row count and an `other` connected node for each tile or clique where a `node` has links."""
    schema = "node bigint, other bigint, links bigint"
    node_count, dim = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not node_count:
        return nodes.sparkSession.createDataFrame([], schema)
    sample = bounded_sample(
        nodes.select("embedding"), "embedding", search.sample_size
    ).toArrow()["embedding"]
    sample = to_unit_vectors(sample, max(dim, 2))
    rng = np.random.default_rng(search.seed)
    index = MultiIndex.fit(
        sample, math.ceil(math.sqrt(node_count / search.cell_size)), rng
    )
    num_probes = index.probes_for_recall(
        sample, search.threshold, search.target_recall, rng
    )
    cliques = Cliques.fit(
        sample,
        search.threshold,
        least=max(search.cell_size * len(sample) // node_count, 4),
    )
    encoder = VectorCodes(sample.mean(axis=0))

    @F.arrow_udf("cells array<bigint>, code binary")
    def assign_cells_and_encode(embeddings: pa.Array) -> pa.Array:
        vectors = to_unit_vectors(embeddings, index.width)
        cells = cliques.amend(vectors, index.nearest_cells(vectors, num_probes))
        return pa.StructArray.from_arrays(
            [cells, encoder.encode(vectors)], ["cells", "code"]
        )

    indexed_nodes = materialize_with_cleanup(
        nodes.select(
            "node", "copies", expand_struct(assign_cells_and_encode("embedding"))
        )
    )
    tile_assignments = _assign_to_tiles(indexed_nodes, search.block_size, num_probes)
    candidates = materialize_with_cleanup(
        map_tiles(
            tile_assignments,
            lambda tile: _prune_tile_assignments(tile, encoder, search),
            _TILE_ASSIGNMENT_SCHEMA,
        )
    )
    candidate_vectors = candidates.join(indexed_nodes.drop("code"), "node").join(
        nodes.select("node", "embedding"), "node"
    )
    candidate_vectors = candidate_vectors.withColumns(
        {"home": F.col("cells")[0], "cells": F.when(F.col("resident"), F.col("cells"))}
    )
    tile_links = map_tiles(
        candidate_vectors,
        lambda tile: _find_links_in_tile(tile, dim, search.threshold),
        schema,
    )
    return tile_links.unionByName(_find_links_in_cliques(indexed_nodes))


def _find_links_in_cliques(indexed_nodes: DataFrame) -> DataFrame:
    members = indexed_nodes.select(
        "node", "copies", F.col("cells")[0].alias("cell")
    ).where(F.col("cell") < 0)
    # Safe to broadcast: there are at most a few hundred cliques.
    cliques = F.broadcast(
        members.groupBy("cell").agg(
            F.min("node").alias("other"), F.sum("copies").alias("rows")
        )
    )
    return members.join(cliques, "cell").select(
        "node", "other", (F.col("rows") - F.col("copies")).alias("links")
    )


def _assign_to_tiles(
    indexed_nodes: DataFrame, block_size: int, num_probes: int
) -> DataFrame:
    """Assign each `node` and its `code` to tiles as a `resident`, a `visitor` or both. No node visits its own clique.

    A `tile` holds one block of residents and one block of visitors per probe. Only nodes in cells that exceed this
    capacity go through a join, so all other codes are shuffled just once.
    """
    cell_assignments = indexed_nodes.select(
        "node", "code", F.posexplode("cells").alias("rank", "cell")
    )
    is_home = F.col("rank") == 0
    cell_assignments = cell_assignments.withColumns(
        {"resident": is_home, "visitor": ~is_home | (F.col("cell") >= 0)}
    )
    block_counts = cell_assignments.groupBy("cell").agg(
        F.ceil(F.count_if("resident") / block_size).alias("residents"),
        F.ceil(F.count_if("visitor") / (block_size * num_probes)).alias("visitors"),
    )
    oversized_cells = materialize_with_cleanup(
        block_counts.where(F.greatest("residents", "visitors") > 1)
    )
    tile_assignments = cell_assignments.withColumn("tile", F.xxhash64("cell"))
    if not oversized_cells.isEmpty():
        may_be_oversized = might_contain_key("cell", oversized_cells)
        split_assignments = _split_cells_into_tiles(
            salted_join(
                cell_assignments.where(may_be_oversized),
                oversized_cells,
                "cell",
                "left",
                salt_by=["node"],
            )
        )
        tile_assignments = tile_assignments.where(~may_be_oversized).unionByName(
            split_assignments.select(tile_assignments.columns)
        )
    return tile_assignments.drop("rank", "cell")


def _split_cells_into_tiles(cell_assignments: DataFrame) -> DataFrame:
    """Split each cell into one `tile` per (resident block, visitor block) pair. Null block counts default to 1."""
    cell_assignments = cell_assignments.fillna(1, ["residents", "visitors"]).where(
        F.least("residents", "visitors") > 0
    )
    is_resident = F.col("resident")
    roles = F.array_compact(
        F.array(F.when(is_resident, True), F.when(F.col("visitor"), False))
    )
    other_block_ids = F.sequence(
        F.lit(0),
        F.when(is_resident, F.col("visitors")).otherwise(F.col("residents")) - 1,
    )
    exploded = cell_assignments.withColumn("resident", F.explode(roles)).withColumn(
        "other", F.explode(other_block_ids)
    )
    resident_tile = F.xxhash64("cell", node_block_id("residents"), "other")
    visitor_tile = F.xxhash64("cell", "other", node_block_id("visitors"))
    return exploded.withColumns(
        {
            "visitor": ~is_resident,
            "tile": F.when(is_resident, resident_tile).otherwise(visitor_tile),
        }
    )


def _prune_tile_assignments(
    tile: pa.RecordBatch, encoder: VectorCodes, search: CosineSearch
) -> dict:
    """Keep the assignments whose codes do not rule out a link. Each visitor block is emitted as a separate tile."""
    nodes = tile["node"].to_numpy()
    residents, visitors = (
        pc.indices_nonzero(tile[role]).to_numpy() for role in ("resident", "visitor")
    )
    resident_codes = tile["code"].take(residents)
    index_groups = []
    for block in np.array_split(visitors, len(visitors) // search.block_size + 1):
        is_candidate = encoder.may_be_near(
            tile["code"].take(block), resident_codes, search.threshold
        )
        is_candidate &= nodes[block, None] != nodes[residents]
        index_groups += [
            residents[is_candidate.any(axis=0)],
            block[is_candidate.any(axis=1)],
        ]
    block_ids, roles = np.divmod(
        np.repeat(np.arange(len(index_groups)), list(map(len, index_groups))), 2
    )
    return {
        "node": nodes[np.concatenate(index_groups)],
        "resident": roles == 0,
        "tile": block_ids ^ tile["tile"][0].as_py(),
    }


def _find_links_in_tile(tile: pa.RecordBatch, dim: int, threshold: float) -> dict:
    is_resident = tile["resident"].to_numpy(zero_copy_only=False)
    residents = np.flatnonzero(is_resident)
    visitors = np.flatnonzero(~is_resident)
    vectors = to_unit_vectors(tile["embedding"], dim)
    rows, columns = np.nonzero(vectors[visitors] @ vectors[residents].T >= threshold)
    visitors = visitors[rows]
    residents = residents[columns]

    # Nodes that probe each other's home cells match twice. Count only the pair where the visitor has the lower ID.
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    keep_mask = (node_indices[visitors] < node_indices[residents]) | ~_probes_home_cell(
        tile, residents, visitors
    )
    visitors = visitors[keep_mask]
    residents = residents[keep_mask]

    copies = tile["copies"].to_numpy()
    src = node_indices[visitors]
    dst = node_indices[residents]
    link_counts = np.bincount(src, copies[residents], len(nodes)) + np.bincount(
        dst, copies[visitors], len(nodes)
    )
    has_links = link_counts > 0
    component_ids = nodes[label_components(len(nodes), src, dst)]
    return {
        "node": nodes[has_links],
        "other": component_ids[has_links],
        "links": link_counts[has_links].astype(np.int64),
    }


def _probes_home_cell(
    tile: pa.RecordBatch, residents: np.ndarray, visitors: np.ndarray
) -> np.ndarray:
    """Return whether the resident probes the visitor's home cell, for each given pair of tile rows."""
    home_cells, home_indices = np.unique(tile["home"].to_numpy(), return_inverse=True)
    cells = tile["cells"].flatten().to_numpy()
    row_indices = pc.list_parent_indices(tile["cells"]).to_numpy()
    is_home = np.isin(cells, home_cells)
    probe_matrix = np.zeros((len(tile), len(home_cells)), bool)
    probe_matrix[row_indices[is_home], np.searchsorted(home_cells, cells[is_home])] = (
        True
    )
    return probe_matrix[residents, home_indices[visitors]]
