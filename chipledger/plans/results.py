"""Load benchmark runs into the results table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.extraction.search import explode_runs, parse_search_pages
from chipledger.functions.dates import TimestampLike, as_datetime
from chipledger.operators.batches import find_duplicate_candidates
from chipledger.operators.dimensions import MODELS, SYSTEMS, encode_keys, decode_keys
from chipledger.operators.joins import distinct_except, lookup
from chipledger.operators.watermarks import (
    filter_by_watermark,
    compute_model_watermarks,
    build_worklist,
)
from chipledger.plans.names import register_names
from chipledger.plans.quarantine import set_aside
from chipledger.schemas import RESULTS_SCHEMA, RUNS_SCHEMA
from chipledger.session import run_concurrently
from chipledger.sources.progress import JobCheckpoint, content_digest, pages_digest
from chipledger.sources.scratch import materialize, scratch_scope
from chipledger.sources.tables import WriteResult
from chipledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def named_results(warehouse: Warehouse, results: DataFrame | None = None) -> DataFrame:
    """Join results to their current model and system names, defaulting to all stored results."""
    results = warehouse.results.read() if results is None else results
    return decode_keys(
        results, warehouse.model_names.read(), warehouse.system_names.read()
    )


def dedup_results(warehouse: Warehouse) -> int:
    """Deduplicate results on all columns and return the number of rows removed.

    Only month partitions that may contain duplicates are read, so this is a no-op after
    regular loads.
    """
    months = warehouse.results.unchecked_months()
    if months == []:
        return 0
    existing_df = warehouse.results.read_months(months)
    rows_before = existing_df.count()
    write_result = warehouse.results.replace_months(
        existing_df.distinct(), months, distinct=True
    )
    log.info("removed %d repeated results", rows_before - write_result.row_count)
    return rows_before - write_result.row_count


@scratch_scope()
def append_new_results(warehouse: Warehouse, runs: DataFrame) -> WriteResult:
    """Append distinct runs that are not yet stored, so replaying a batch is idempotent.

    New names are registered first, so an interruption can leave unused names but never orphaned
    ids. Only the month partitions covered by the runs are read. ``runs`` is scanned several times,
    so it should be a table or materialized.
    """
    runs = runs.select(RUNS_SCHEMA.fieldNames())
    months, *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.results.months_of(runs),
        lambda: register_names(warehouse.model_names, MODELS, runs),
        lambda: register_names(warehouse.system_names, SYSTEMS, runs),
    )
    encoded_df = encode_keys(
        runs, warehouse.model_names.read(), warehouse.system_names.read()
    )
    existing_df = find_duplicate_candidates(warehouse.results.read_months(months), runs)
    new_df = distinct_except(
        encoded_df.select(RESULTS_SCHEMA.fieldNames()), existing_df
    )
    return warehouse.results.append(new_df, distinct=True)


@scratch_scope()
def load_scraped_results(
    warehouse: Warehouse, scraped: DataFrame, batches_per_commit: int = 250
) -> int:
    """Append scraped runs in commits ordered by ``batch_id``; return the number of rows added.

    Each commit checkpoints its last batch id and a digest of all batches up to it. A restart
    resumes from the checkpoint if those batches are unchanged, and otherwise reloads everything.
    """
    checkpoint = warehouse.progress("load_scraped_results")
    batch_id = F.col("batch_id")
    row_hash = F.xxhash64(*RUNS_SCHEMA.fieldNames()).cast("decimal(38, 0)")
    batch_hashes = materialize(
        scraped.groupBy(batch_id).agg(F.sum(row_hash).alias("content"))
    )
    state = checkpoint.load()
    last_batch_id = state.get("last_batch_id")
    if last_batch_id is not None and state.get("input") != content_digest(
        batch_hashes.where(batch_id <= last_batch_id)
    ):
        last_batch_id = None
    rows_added = 0
    while True:
        is_pending = F.lit(True) if last_batch_id is None else batch_id > last_batch_id
        next_batches = (
            batch_hashes.where(is_pending).orderBy(batch_id).limit(batches_per_commit)
        )
        last_batch_id = next_batches.agg(F.max(batch_id)).first()[0]
        if last_batch_id is None:
            break
        rows_added += append_new_results(
            warehouse, scraped.where(is_pending & (batch_id <= last_batch_id))
        ).row_count
        checkpoint.save(
            last_batch_id=last_batch_id,
            input=content_digest(batch_hashes.where(batch_id <= last_batch_id)),
        )
    checkpoint.clear()
    return rows_added


def get_remaining_worklist(warehouse: Warehouse, as_of: TimestampLike) -> DataFrame:
    """Return the processors that :func:`sync_results` has yet to load, with their watermarks.

    All processors are included unless a load was interrupted, in which case its checkpointed
    offset and watermarks apply.
    """
    checkpoint = warehouse.progress("sync_results")
    snapshot = checkpoint.frozen("watermarks")
    return build_worklist(
        _compute_current_watermarks(warehouse, as_of) if snapshot is None else snapshot,
        checkpoint.offset(),
    )


@scratch_scope()
def sync_results(
    warehouse: Warehouse,
    search_pages: DataFrame,
    as_of: TimestampLike,
    *,
    models_per_commit: int | None = None,
) -> int:
    """Incrementally load runs from search pages and return the number of rows added.

    New names are added to both dimension tables, and the results table is deduplicated. After an
    interruption, completed commits are skipped only if the pages and run time are unchanged.

    Args:
        as_of: The run time, which anchors the lookback window for processors without results.
        models_per_commit: Commit the searches for this many processors at a time, so that a
            restart skips the completed ones. Defaults to a single commit.
    """
    checkpoint = warehouse.progress("sync_results")
    watermarks, parsed = run_concurrently(
        warehouse.spark,
        lambda: _begin_load(warehouse, checkpoint, search_pages, as_of),
        lambda: materialize(parse_search_pages(search_pages)),
    )
    runs = prepare_load(warehouse, parsed, watermarks)
    if models_per_commit is None:
        rows_added = append_new_results(warehouse, runs).row_count
    else:
        rows_added = _append_in_batches(
            warehouse, checkpoint, runs, watermarks, models_per_commit
        )
    checkpoint.clear()
    return rows_added


@scratch_scope()
def backfill_results(warehouse: Warehouse, search_pages: DataFrame) -> WriteResult:
    """Load all runs on the search pages that are not yet stored, regardless of date or search term.

    Use this for a full crawl, or for late-arriving runs that the watermarks in
    :func:`sync_results` filter out.
    """
    parsed = materialize(parse_search_pages(search_pages))
    set_aside(warehouse, parsed)
    return append_new_results(warehouse, materialize(explode_runs(parsed)))


def get_watermark_snapshot(
    warehouse: Warehouse, checkpoint: JobCheckpoint, as_of: TimestampLike
) -> DataFrame:
    """Return a snapshot of the watermarks taken before the load's first write.

    Pages list the newest runs first, so watermarks recomputed after a partial load would already
    have advanced and would filter out the remaining runs.
    """
    return checkpoint.freeze(
        "watermarks", lambda: _compute_current_watermarks(warehouse, as_of)
    )


def prepare_load(
    warehouse: Warehouse, parsed: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the runs from materialized, parsed search pages, filtered by watermark.

    Invalid pages are quarantined and stored results are deduplicated concurrently.
    """

    def filter_runs() -> DataFrame:
        filtered_runs = filter_by_watermark(explode_runs(parsed), watermarks)
        return materialize(
            filtered_runs.select(*RUNS_SCHEMA.fieldNames(), "search_term")
        )

    return run_concurrently(
        warehouse.spark,
        filter_runs,
        lambda: set_aside(warehouse, parsed),
        lambda: dedup_results(warehouse),
    )[0]


def _begin_load(
    warehouse: Warehouse,
    checkpoint: JobCheckpoint,
    search_pages: DataFrame,
    as_of: TimestampLike,
) -> DataFrame:
    """Initialize the checkpoint and return the watermarks for a new or resumed load."""
    input_changed = checkpoint.begin(
        f"{as_datetime(as_of)} {pages_digest(search_pages)}"
    )
    watermarks = get_watermark_snapshot(warehouse, checkpoint, as_of)
    if not input_changed:
        return watermarks
    # The interrupted load advanced the watermarks, so keep its snapshot and add only new models.
    new_watermarks = _compute_current_watermarks(warehouse, as_of).join(
        watermarks, [MODELS.id, MODELS.name], "left_anti"
    )
    return checkpoint.store("watermarks", watermarks.unionByName(new_watermarks))


def _compute_current_watermarks(
    warehouse: Warehouse, as_of: TimestampLike
) -> DataFrame:
    return compute_model_watermarks(
        warehouse.model_names.read(), warehouse.results.read(), as_of
    )


def _append_in_batches(
    warehouse: Warehouse,
    checkpoint: JobCheckpoint,
    runs: DataFrame,
    watermarks: DataFrame,
    batch_size: int,
) -> int:
    position = F.col("list_position")
    positions = (
        build_worklist(watermarks)
        .groupBy(F.col("cpu_model").alias("search_term"))
        .agg(F.min(position).alias("list_position"))
    )
    # Sorted files enable data skipping, so each commit reads only its own range.
    sorted_runs = materialize(
        lookup(runs, positions, "search_term").orderBy(position, "cpu_result_id")
    )
    rows_added = 0
    while True:
        pending_runs = sorted_runs.where(position >= checkpoint.offset())
        first_position = pending_runs.agg(F.min(position)).first()[0]
        if first_position is None:
            return rows_added
        end_offset = (first_position // batch_size + 1) * batch_size
        rows_added += append_new_results(
            warehouse, pending_runs.where(position < end_offset)
        ).row_count
        checkpoint.save(offset=end_offset)
