"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
grows, and the number of steps is roughly logarithmic in the length of the longest path. Each task
first contracts blocks of its own edges locally, which avoids the first few shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.llm.arrays import flag_key_changes
from chipledger.llm.batches import Batches, Columns, map_batches, columns_to_numpy
from chipledger.llm.workspace import Workspace, aggregate_for_skew_join

BLOCK_EDGES = 250_000


def connected_components(
    input_edges: DataFrame, workspace: Workspace, edges_per_block: int = BLOCK_EDGES
) -> DataFrame:
    """Map each node to the smallest node id in its connected component.

    Both ``input_edges`` and the result have the columns ``id`` and ``root``, with ``id > root``.
    A component's root has no row of its own. ``input_edges`` is scanned twice.

    Args:
        edges_per_block: Approximate block size for local contraction. Does not affect the result.
    """

    def contract_blocks(batches: Batches) -> Iterator[Columns]:
        block: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(map(len, block)) >= edges_per_block:
                yield _contract_block(block)
                block = []
            block.append(batch)
        if block:
            yield _contract_block(block)

    num_partitions = 1 + input_edges.count() // edges_per_block
    edges = workspace.save(
        map_batches(
            input_edges.coalesce(num_partitions), contract_blocks, "id long, root long"
        )
    )
    while not _is_star_forest(edges):
        large_star_edges = workspace.save(_large_star(edges))
        workspace.discard(edges)
        edges = workspace.save(_small_star(large_star_edges))
        workspace.discard(large_star_edges)
    return edges


def add_root_self_loops(components: DataFrame) -> DataFrame:
    """Add a self-loop row (``id == root``) for each component root."""
    roots = components.select("root").distinct()
    return components.unionByName(roots.withColumn("id", F.col("root")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_smallest_neighbours(edges, "root"), "root", "left")
    return joined.select("id", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    node = F.when(F.col("root") == F.col("smallest"), F.col("id")).otherwise(
        F.col("root")
    )
    joined = edges.join(_smallest_neighbours(edges, "id"), "id")
    return joined.select(node.alias("id"), F.col("smallest").alias("root")).distinct()


def _smallest_neighbours(edges: DataFrame, key: str) -> DataFrame:
    min_neighbours = aggregate_for_skew_join(
        edges, "id", F.min("root").alias("smallest")
    )
    return min_neighbours.withColumnRenamed("id", key)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.unpivot([], ["id", "root"], "side", "node")
    is_unconverged = (F.count("*") > 1) & F.bool_or(F.col("side") == "id")
    return (
        not endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .where("unsettled")
        .count()
    )


def _contract_block(block: list[pa.RecordBatch]) -> Columns:
    """Run large-star and small-star steps in memory until the block's edges form a star forest."""
    endpoints = np.stack(columns_to_numpy(pa.concat_batches(block), "id", "root"))
    nodes, (high, low) = np.unique(endpoints, return_inverse=True)

    def find_min_neighbours() -> np.ndarray:
        min_neighbours = np.arange(len(nodes))
        np.minimum.at(min_neighbours, high, low)
        return min_neighbours

    while True:
        high, low = np.divmod(np.unique(high * len(nodes) + low), len(nodes))
        new_roots = find_min_neighbours()[low]
        if flag_key_changes(high).all() and (new_roots == low).all():
            return nodes[high], nodes[low]
        low = new_roots
        new_roots = find_min_neighbours()[high]
        high, low = np.where(low == new_roots, high, low), new_roots
