"""Helpers for unioning batches and deduplicating them against the stored results."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, VariantType

from chipledger.operators.sizes import can_broadcast


def find_mixed_type_columns(batches: Sequence[DataFrame]) -> set[str]:
    """Return the columns whose type differs between batches or may vary by row (variant)."""
    types_by_col: dict[str, set[str]] = defaultdict(set)
    for batch in batches:
        for field in batch.schema:
            if field.dataType != NullType():
                types_by_col[field.name].add(field.dataType.simpleString())
    variant = VariantType().simpleString()
    return {
        name
        for name, types in types_by_col.items()
        if len(types) > 1 or variant in types
    }


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name.

    Missing columns are filled with null. Mixed-type columns are cast to string, preserving nulls.
    """
    mixed_cols = find_mixed_type_columns(batches)
    aligned_batches = [
        batch.withColumns(
            {name: batch[name].cast("string") for name in mixed_cols & {*batch.columns}}
        )
        for batch in batches
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), aligned_batches
    )


def find_duplicate_candidates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return a subset of ``stored`` that includes every row also present in ``batch``.

    ``stored`` should already be pruned to the batch's months. For a small batch it is also filtered
    by id with a broadcast semi join, ahead of the shuffle that compares full rows.
    """
    ids = batch.select(F.col("cpu_result_id").alias("run_id")).distinct()
    if not can_broadcast(ids):
        return stored
    return stored.join(
        F.broadcast(ids), F.expr("cpu_result_id <=> run_id"), "left_semi"
    )
