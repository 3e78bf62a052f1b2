"""Pairwise row comparison within tiles (small groups that fit in one task's memory), without emitting the pairs."""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import iter_run_slices
from tillroll.session import get_shuffle_partitions

_OUTPUT_BATCH_SIZE = 5_000


def map_tiles(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to the rows of each numeric `tile`, sorted by `node`. It must return a dict of columns by name.

    Most tiles have only a few rows, so many tiles share each batch sent to and from Python.
    """

    def process_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_rows = [], 0
        for _, parts in groupby(_iter_tile_batches(batches), itemgetter(0)):
            results.append(
                pa.record_batch(func(pa.concat_batches([part for _, part in parts])))
            )
            buffered_rows += max(len(results[-1]), 1)
            if buffered_rows >= _OUTPUT_BATCH_SIZE:
                yield pa.concat_batches(results)
                results, buffered_rows = [], 0
        if results:
            yield pa.concat_batches(results)

    # Comparisons dominate the cost, so fix the partition count to stop Spark from coalescing small partitions.
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), "tile")
    return partitioned.sortWithinPartitions("tile", "node").mapInArrow(
        process_tiles, schema
    )


def node_block_id(num_blocks: Column | str) -> Column:
    """Hash `node` uniformly into one of `num_blocks` blocks."""
    return F.pmod(F.xxhash64("node"), num_blocks)


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given the edges between `src` and `dst`."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        for run in iter_run_slices(tile_ids):
            yield tile_ids[run.start], batch[run]
