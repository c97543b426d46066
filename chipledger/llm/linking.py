"""Link similar members within groups of any size, without materialising all pairs.

The output edges yield the same connected components as all similar pairs in each group would.
Members are compared within tasks, in *tiles* of bounded size. Each tile skips pairs that are
already connected and emits at most one edge per member.

* A group that fits in one tile is processed as a single tile.
* An oversized group is hash-partitioned into blocks, and its highest-weight member, the *hub*, is
  replicated to every block. For near-duplicates, this links almost all members in linear time.
* *Unmatched* members, those not connected to the hub (the ``stray`` column), are then compared with
  every block of their group, so no edge is missed. The cost is proportional to the unmatched count
  times the group size, distributed over many tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.llm.arrays import RaggedArray, flag_key_changes
from chipledger.llm.batches import (
    Batches,
    Columns,
    map_batches,
    columns_to_numpy,
    split_batches_by_group,
)
from chipledger.llm.workspace import Workspace

# Takes two arrays of row indices and returns a mask of the similar pairs. Both rows of a pair are
# in the same tile, and within one call all pairs of a tile share the same left row.
SimilarityPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds the predicate for a batch of rows from their payloads and tile indices.
Matcher = Callable[[RaggedArray, np.ndarray], SimilarityPredicate]

BLOCK_ROWS = 2048
_BLOCK_BYTES = 4 << 20
_TILE_KEYS = ("group", "block", "stray_block")
_NONE = -1
_MAX_WEIGHT = 2**63 - 1


def link_within_groups(
    members: DataFrame, matcher: Matcher, work: Workspace, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges with ``id > root`` that connect the similar members of each group.

    Args:
        members: ``group`` and ``id`` (long), a binary ``payload`` to compare, and a long ``weight``
            that is higher for members likely to have many matches. Weight only affects performance.
        block_rows: Target rows per block for small payloads. Blocks with large payloads hold fewer.
    """
    members = members.select("group", "id", "weight", "payload")
    group_stats = members.groupBy("group").agg(
        _count_blocks(F.octet_length("payload"), block_rows).alias("blocks"),
        F.max_by("id", "weight").alias("hub"),
    )
    oversized_groups = work.save(group_stats.where("blocks > 1"))
    if not oversized_groups.count():
        return _select_links(work.save(_scan_tiles(_assign_tiles(members), matcher)))

    is_hub = F.col("id") == F.col("hub")
    assigned_block = F.array(F.coalesce(_assign_block("blocks"), F.lit(_NONE)))
    reweighted = members.join(oversized_groups, "group", "left").withColumn(
        "weight", F.when(is_hub, _MAX_WEIGHT).otherwise(F.col("weight"))
    )
    blocks = F.explode(
        F.when(is_hub, _all_block_ids("blocks")).otherwise(assigned_block)
    )
    first_pass = work.save(_scan_tiles(_assign_tiles(reweighted, blocks), matcher))

    unmatched = first_pass.where("stray")
    if not unmatched.count():
        return _select_links(first_pass)
    block_counts = unmatched.groupBy("group").agg(
        _count_blocks("size", block_rows).alias("stray_blocks")
    )
    members_to_rescan = members.join(
        work.save(oversized_groups.join(block_counts, "group")), "group"
    )
    flagged = members_to_rescan.join(
        unmatched.select("group", "id", "stray"), ["group", "id"], "left"
    )
    return _select_links(
        first_pass.union(
            work.save(_scan_tiles(_build_unmatched_tiles(flagged), matcher))
        )
    )


def _build_unmatched_tiles(flagged: DataFrame) -> DataFrame:
    """Build tiles that pair each block of unmatched members with each block of their group."""
    is_unmatched = F.col("stray").isNotNull()
    # Members connected to the hub take its id. Unmatched members sort first and are compared with
    # each other only once.
    members = flagged.withColumns(
        {
            "block": _assign_block("blocks"),
            "id": F.when(is_unmatched, F.col("id")).otherwise(F.col("hub")),
            "weight": is_unmatched.cast("long"),
        }
    )
    probes = _assign_tiles(
        members.where(is_unmatched),
        F.explode(_all_block_ids("blocks")),
        _assign_block("stray_blocks"),
    )
    candidates = _assign_tiles(
        members, F.col("block"), F.explode(_all_block_ids("stray_blocks"))
    )
    return probes.withColumn("answers", F.lit(False)).union(
        candidates.withColumn("asks", F.lit(False))
    )


def _count_blocks(payload_bytes: Column | str, block_rows: int) -> Column:
    """Return an aggregate expression for the number of blocks a group needs."""
    return F.least(
        F.ceil(F.count("*") / block_rows + F.sum(payload_bytes) / _BLOCK_BYTES),
        F.count("*"),
    )


def _assign_block(count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _assign_tiles(
    members: DataFrame,
    block: Column | int = _NONE,
    unmatched_block: Column | int = _NONE,
) -> DataFrame:
    """Assign members to tiles.

    Each probe row (``asks``) is compared with the later candidate rows (``answers``) in its tile.
    """
    return members.select(
        "group",
        F.lit(block).alias("block"),
        F.lit(unmatched_block).alias("stray_block"),
        "id",
        "weight",
        "payload",
        F.lit(True).alias("asks"),
        F.lit(True).alias("answers"),
    )


def _select_links(scanned: DataFrame) -> DataFrame:
    return scanned.where(F.col("id") > F.col("root")).select("id", "root")


def _scan_tiles(tiled: DataFrame, matcher: Matcher) -> DataFrame:
    def scan_partition(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches_by_group(batches, _TILE_KEYS, "payload"):
            yield _connect_tiles(batch, matcher)

    sorted_tiles = tiled.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, F.desc("weight"), F.desc("id")
    )
    schema = "group long, id long, root long, stray boolean, size long"
    return map_batches(sorted_tiles.drop("weight"), scan_partition, schema)


def _connect_tiles(batch: pa.RecordBatch, matcher: Matcher) -> Columns:
    """Return linked and unmatched members, each with the smallest connected id in its tile."""
    group, block, unmatched_block, ids, is_probe, is_candidate = columns_to_numpy(
        batch, *_TILE_KEYS, "id", "asks", "answers"
    )
    is_tile_start = flag_key_changes(group, block, unmatched_block)
    tile = np.cumsum(is_tile_start) - 1
    payloads = RaggedArray.of_bytes(batch["payload"])
    labels = _label_components(tile, is_probe, is_candidate, matcher(payloads, tile))

    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    root = min_ids[labels]
    is_unmatched = (
        (block != _NONE)
        & (unmatched_block == _NONE)
        & (labels != labels[is_tile_start][tile])
    )
    selected = np.flatnonzero((root != ids) | is_unmatched)
    selected = selected[flag_key_changes(tile[selected], ids[selected], root[selected])]
    return (
        group[selected],
        ids[selected],
        root[selected],
        is_unmatched[selected],
        payloads.lengths[selected],
    )


def _label_components(
    tile: np.ndarray,
    is_probe: np.ndarray,
    is_candidate: np.ndarray,
    is_similar: SimilarityPredicate,
) -> np.ndarray:
    """Label each connected component in each tile with the index of one of its rows.

    The loop is vectorised across tiles. Each iteration compares a tile's first remaining row with
    the later rows not yet connected to it, then drops it. A tile is done when no such pair remains.
    """
    labels = np.arange(len(tile))
    remaining = np.arange(len(tile))
    while len(remaining):
        is_pivot = flag_key_changes(tile[remaining])
        starts = np.flatnonzero(is_pivot)
        sizes = np.diff(starts, append=len(remaining))
        pivot = np.repeat(remaining[starts], sizes)
        is_unconnected = labels[pivot] != labels[remaining]
        has_unconnected, has_probe = (
            np.logical_or.reduceat(mask, starts)
            for mask in (is_unconnected, is_probe[remaining])
        )
        is_active = np.repeat(has_unconnected & has_probe, sizes)

        pairs = np.flatnonzero(
            is_unconnected & is_probe[pivot] & is_candidate[remaining]
        )
        matches = (
            pairs[is_similar(pivot[pairs], remaining[pairs])] if len(pairs) else pairs
        )
        if len(matches):
            label_map = np.arange(len(labels))
            label_map[labels[remaining[matches]]] = labels[pivot[matches]]
            labels = label_map[labels]
        remaining = remaining[is_active & ~is_pivot]
    return labels
