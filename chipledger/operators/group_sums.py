"""Add per-group sums to each row without sending an oversized group to a single task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chipledger.operators.joins import lookup
from chipledger.sources.scratch import materialize

# Maximum rows per window partition, since each one is processed by a single task.
MAX_WINDOW_ROWS = 2_000_000


def fits_in_window(rows: DataFrame, column: str) -> bool:
    """Return whether a group with one row per value of ``column`` fits in a window partition.

    Uses the column's table-wide cardinality, estimated in one cheap scan, as an upper bound.
    """
    return rows.agg(F.approx_count_distinct(column)).first()[0] <= MAX_WINDOW_ROWS


def with_group_sums(
    rows: DataFrame, terms: Mapping[str, Column], *, key: str, by_window: bool
) -> DataFrame:
    """Add a column for each named expression in ``terms``, summed by non-null ``key``.

    Args:
        by_window: Use a window so that successive sums share one shuffle; see
            :func:`fits_in_window`. Otherwise the sums are aggregated and joined back.
    """
    if by_window:
        group_window = Window.partitionBy(key)
        return rows.withColumns(
            {name: F.sum(term).over(group_window) for name, term in terms.items()}
        )
    rows = materialize(rows)
    sums = rows.groupBy(key).agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    return lookup(rows, sums, key)
