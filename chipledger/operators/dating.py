"""Infer missing upload times from neighbouring runs, given that run ids increase over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chipledger.sources.scratch import materialize

# Each window partition is one block of 2**16 keys, so four levels of blocks cover all 64-bit ids.
_BLOCK_BITS = 16
_LEVELS = 4


def infer_missing_upload_dates(results: DataFrame) -> DataFrame:
    """Find the previous and next dated run for each run id that has no upload time.

    Each id uses its earliest upload time. ``inferred_uploaded`` is the neighbours' timestamp if
    both match, and null otherwise. Neighbours may be any distance away, but each window partition
    is limited to one block.
    """
    upload_times = (
        results.where(F.col("cpu_result_id").isNotNull())
        .groupBy(F.col("cpu_result_id").alias("key"))
        .agg(F.min("uploaded").alias("uploaded"))
    )
    dated_run = F.when(F.col("uploaded").isNotNull(), F.struct("key", "uploaded"))
    leaves = materialize(upload_times).select(
        "key", dated_run.alias("lowest"), dated_run.alias("highest")
    )
    previous_run = F.col("previous")
    next_run = F.col("next")
    return (
        _with_neighbours(leaves, _LEVELS, wanted=F.col("lowest").isNull())
        .select(
            F.col("key").alias("cpu_result_id"),
            previous_run["key"].alias("previous_result_id"),
            next_run["key"].alias("next_result_id"),
            previous_run["uploaded"].alias("previous_uploaded"),
            next_run["uploaded"].alias("next_uploaded"),
        )
        .withColumn(
            "inferred_uploaded",
            F.when(
                F.col("previous_uploaded") == F.col("next_uploaded"),
                F.col("next_uploaded"),
            ),
        )
    )


def _with_neighbours(nodes: DataFrame, levels: int, wanted: Column) -> DataFrame:
    """Return the ``previous`` and ``next`` dated run for each node matching the ``wanted`` filter.

    A node is a single id or a block of nodes, with its ``lowest`` and ``highest`` dated run. If a
    neighbour is not in the node's own block, the search recursively falls back to the neighbours
    of that block.
    """
    nodes = nodes.withColumn(
        "block", F.shiftright("key", _BLOCK_BITS) if levels > 1 else F.lit(0)
    )

    def find_nearest_in_block(run_column: str, order: Column) -> Column:
        block_window = Window.partitionBy("block").orderBy(order)
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(run_column, ignorenulls=True).over(preceding_window)

    local_neighbours = nodes.withColumns(
        {
            "previous": find_nearest_in_block("highest", F.asc("key")),
            "next": find_nearest_in_block("lowest", F.desc("key")),
        }
    ).where(wanted)
    if levels == 1:
        return local_neighbours.select("key", "previous", "next")

    blocks = nodes.groupBy(F.col("block").alias("key")).agg(
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )
    block_neighbours = _with_neighbours(materialize(blocks), levels - 1, F.lit(True))
    return local_neighbours.join(
        block_neighbours.toDF("block", "before", "after"), "block"
    ).select(
        "key",
        F.coalesce("previous", "before").alias("previous"),
        F.coalesce("next", "after").alias("next"),
    )
