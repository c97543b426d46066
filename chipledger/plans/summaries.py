"""Maintain pre-aggregated summaries so that queries need not rescan the results table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chipledger.operators.sketches import build_monthly_summaries
from chipledger.operators.summaries import (
    SUMMARY_SCHEMA,
    merge_into_summary,
    finalize_summary,
)
from chipledger.sources.saved_models import load_model, save_model
from chipledger.sources.tables import Table, WriteResult, create_empty_df
from chipledger.sources.warehouse import Warehouse

SCORE_SUMMARY_TABLE = "score_summary"
MONTHLY_SUMMARIES_TABLE = "monthly_score_summaries"


def merge_increment(
    warehouse: Warehouse, results: DataFrame, increment_id: str
) -> bool:
    """Merge an increment into the stored per-processor summary; return whether it was new.

    The increment id is committed in the same write as the summary, so a redelivered increment is
    counted exactly once, regardless of where an earlier attempt was interrupted.
    """
    summary, merged_ids = _read_stored_summary(warehouse)
    if increment_id in merged_ids:
        return False
    updated_summary = merge_into_summary(summary, results)
    save_model(
        warehouse.path(SCORE_SUMMARY_TABLE),
        updated_summary,
        increments=[*merged_ids, increment_id],
    )
    return True


def read_score_summary(warehouse: Warehouse) -> DataFrame:
    """Return summary statistics across all merged increments."""
    summary, _ = _read_stored_summary(warehouse)
    return finalize_summary(summary).drop("max_result_id")


def rebuild_monthly_summaries(warehouse: Warehouse) -> WriteResult:
    """Rebuild ``monthly_score_summaries``, which can be rolled up over any range of months."""
    table = Table(
        warehouse.spark,
        warehouse.path(MONTHLY_SUMMARIES_TABLE),
        sort_by=["upload_month"],
    )
    return table.replace(build_monthly_summaries(warehouse.results.read()))


def _read_stored_summary(warehouse: Warehouse) -> tuple[DataFrame, list[str]]:
    try:
        summary, metadata = load_model(
            warehouse.spark, warehouse.path(SCORE_SUMMARY_TABLE)
        )
    except FileNotFoundError:
        return create_empty_df(warehouse.spark, SUMMARY_SCHEMA), []
    return summary, metadata["increments"]
