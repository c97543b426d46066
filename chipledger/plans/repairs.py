"""Manually triggered data repair jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.functions.dates import (
    TimestampLike,
    as_datetime,
    month_label,
    timestamp_literal,
)
from chipledger.operators.dimensions import (
    MODELS,
    ambiguous_model_ids,
    remap_model_ids,
    find_duplicate_model_ids,
)
from chipledger.operators.joins import lookup
from chipledger.plans.results import sync_results
from chipledger.session import run_concurrently
from chipledger.sources.scratch import materialize, scratch_scope
from chipledger.sources.tables import WriteResult
from chipledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Audit tables for the most recent merge.
MERGED_IDS_TABLE = "merged_model_ids"
AMBIGUOUS_IDS_TABLE = "ambiguous_model_ids"


@dataclass(frozen=True)
class DeletionResult:
    """The outcome of a request to delete results."""

    rows_deleted: int = 0
    refused: bool = False


def delete_results_since(
    warehouse: Warehouse, cpu_model: str, since: TimestampLike
) -> DeletionResult:
    """Delete a processor's results uploaded at or after ``since`` so they can be reloaded.

    Results without an upload date are kept, and an unknown name is a no-op. The request is refused
    if the name matches multiple dimension rows, since it could delete the wrong results. Only month
    partitions from ``since`` onward are read, and only those with deleted rows are rewritten.

    Raises:
        ValueError: If ``since`` is not a valid date.
    """
    start_time = timestamp_literal(since)
    matching_models = warehouse.model_names.read().where(
        F.col(MODELS.name) == cpu_model
    )
    match_count, model_id = matching_models.agg(F.count("*"), F.max(MODELS.id)).first()
    if match_count > 1:
        log.warning(
            "refusing to delete: %r is registered %d times", cpu_model, match_count
        )
        return DeletionResult(refused=True)

    table = warehouse.results
    should_delete = (F.col(MODELS.id) == F.lit(model_id)) & (
        F.col("uploaded") >= start_time
    )
    recent_df = table.read_months(table.months_from(as_datetime(since).isoformat()[:7]))
    deletes_by_month = dict(
        recent_df.where(should_delete)
        .groupBy(month_label(F.col("uploaded")))
        .count()
        .collect()
    )
    if deletes_by_month:
        unchecked_months = table.unchecked_months()
        retained_df = table.read_months(deletes_by_month).where(
            ~F.coalesce(should_delete, F.lit(False))
        )
        table.replace_months(
            retained_df, deletes_by_month, distinct=unchecked_months == []
        )
    rows_deleted = sum(deletes_by_month.values())
    log.info("deleted %d results of %r", rows_deleted, cpu_model)
    return DeletionResult(rows_deleted)


def reload_model_since(
    warehouse: Warehouse,
    search_pages: DataFrame,
    cpu_model: str,
    since: TimestampLike,
    as_of: TimestampLike,
) -> DataFrame:
    """Delete a processor's recent results, then load the search pages from the lowered watermark.

    Returns:
        The processor's ``rows_before``, ``rows_deleted`` and ``rows_after`` per ``upload_day``,
        showing which days could not be restored from the pages.
    """
    before_df = warehouse.results.read()
    deletion = delete_results_since(warehouse, cpu_model, since)
    if not deletion.refused:
        # A watermark snapshot from an interrupted load would filter out the deleted runs.
        warehouse.progress("sync_results").clear()
    sync_results(warehouse, search_pages, as_of)

    model_ids = (
        warehouse.model_names.read()
        .where(F.col(MODELS.name) == cpu_model)
        .select(MODELS.id)
    )
    is_before = F.col("is_before")
    is_deleted = F.lit(deletion.rows_deleted > 0) & (
        F.col("uploaded") >= timestamp_literal(since)
    )
    combined_df = before_df.select(
        MODELS.id, "uploaded", F.lit(True).alias("is_before")
    ).union(warehouse.results.read().select(MODELS.id, "uploaded", F.lit(False)))
    return (
        lookup(combined_df, model_ids.distinct(), MODELS.id, "left_semi")
        .groupBy(F.col("uploaded").cast("date").alias("upload_day"))
        .agg(
            F.count_if(is_before).alias("rows_before"),
            F.count_if(is_before & is_deleted).alias("rows_deleted"),
            F.count_if(~is_before).alias("rows_after"),
        )
    )


@scratch_scope()
def merge_repeated_model_ids(warehouse: Warehouse) -> WriteResult:
    """Remap the results and details of each duplicated model name to its highest id.

    The lower ids are removed from the dimension table last, so a rerun after an interruption
    computes the same mapping. Ids with multiple names are skipped and reported in
    ``ambiguous_model_ids``. Only month partitions containing remapped results are rewritten.

    Returns:
        The write result for ``merged_model_ids``: each retired id, its new id and row counts.
    """
    names, results, details = (
        table.read()
        for table in (warehouse.model_names, warehouse.results, warehouse.details)
    )
    id_mapping, ambiguous = run_concurrently(
        warehouse.spark,
        lambda: materialize(find_duplicate_model_ids(names)),
        lambda: warehouse.table(AMBIGUOUS_IDS_TABLE).replace(
            ambiguous_model_ids(names)
        ),
    )
    if ambiguous.row_count:
        log.warning(
            "left %d ambiguous ids alone; see %s",
            ambiguous.row_count,
            AMBIGUOUS_IDS_TABLE,
        )

    retired_ids = id_mapping.select(F.col("old_id").alias(MODELS.id))

    def remap_results() -> None:
        table = warehouse.results
        keys = results.select(MODELS.id, "uploaded", "cpu_result_id")
        if months := table.months_of(lookup(keys, retired_ids, MODELS.id, "left_semi")):
            table.replace_months(
                remap_model_ids(table.read_months(months), id_mapping), months
            )

    def remap_details() -> None:
        if not lookup(
            details.select(MODELS.id), retired_ids, MODELS.id, "left_semi"
        ).isEmpty():
            warehouse.details.replace(remap_model_ids(details, id_mapping))

    if not id_mapping.isEmpty():
        run_concurrently(warehouse.spark, remap_results, remap_details)
        warehouse.model_names.replace(
            lookup(names, retired_ids, MODELS.id, "left_anti")
        )

    count_specs = {
        "moved_results": (results, "old_id"),
        "moved_details": (details, "old_id"),
        "results_after": (warehouse.results.read(), "new_id"),
    }
    report = id_mapping
    for metric, (df, join_key) in count_specs.items():
        counts = df.groupBy(F.col(MODELS.id).alias(join_key)).agg(
            F.count("*").alias(metric)
        )
        report = report.join(counts, join_key, "left")
    report = report.select(*id_mapping.columns, *count_specs).fillna(
        0, list(count_specs)
    )
    return warehouse.table(MERGED_IDS_TABLE).replace(report)
