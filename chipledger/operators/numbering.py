"""Consecutive row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.sources.scratch import materialize

# monotonically_increasing_id stores the row index in this many low bits, the partition id above.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str, start: int = 1
) -> DataFrame:
    """Add ``output_col`` with consecutive numbers from ``start``, by ``order_by`` (nulls first).

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the
    cumulative partition sizes. The numbered partitions are materialized first, because the range
    bounds are sampled and would differ on recomputation.
    """
    numbered = materialize(
        # The source partition id spreads a large group of tied rows over several partitions.
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .drop("_source")
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(
        numbered.groupBy(partition_id).count().collect()
    )  # One row per shuffle partition.
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = F.expr(
        f"array({', '.join(f'{n}L' for n in accumulate(preceding_sizes, initial=start))})"
    )
    return numbered.withColumn(
        output_col, offsets[partition_id] + F.col(output_col) % (1 << _ROW_BITS)
    )
