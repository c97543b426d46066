"""Streaming ingestion of fetched pages.

These streams are stateless: the warehouse tables track what has been loaded, and every write is
idempotent, so batches are safe to replay. The results and details streams operate in *runs*: the
cutoffs and backlog are snapshotted on first start and reused across restarts until :func:`end_run`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chipledger import schemas
from chipledger.extraction.detail import parse_detail_pages
from chipledger.extraction.latest import select_latest_model_names, parse_latest_pages
from chipledger.extraction.ranking import (
    parse_ranking_pages,
    ranking_rows,
    has_invalid_scores,
)
from chipledger.extraction.search import SEARCH_KEYS, parse_search_pages
from chipledger.functions.dates import TimestampLike
from chipledger.operators.details import filter_backlog_pages, build_details_from_pages
from chipledger.operators.dimensions import MODELS
from chipledger.operators.joins import distinct_except, keep_last, lookup
from chipledger.operators.watermarks import compute_search_cutoffs
from chipledger.plans.details import get_pending_backlog
from chipledger.plans.names import register_names
from chipledger.plans.quarantine import set_aside
from chipledger.plans.results import (
    append_new_results,
    dedup_results,
    get_watermark_snapshot,
    prepare_load,
)
from chipledger.schemas import INT, LONG, TEXT, struct
from chipledger.session import run_concurrently
from chipledger.sources.scratch import materialize
from chipledger.sources.warehouse import Warehouse
from chipledger.streaming.inbox import Inbox, has_unfinished_batch, start
from chipledger.streaming.upserts import KeyedTable, upsert

log = logging.getLogger(__name__)

# The table of searches that were not loaded because their term had no cutoff.
DROPPED_SEARCHES_TABLE = "dropped_searches"

_SEARCHES_SCHEMA = struct(crawl_id=LONG, search_term=TEXT)
_DETAIL_SOURCES_SCHEMA = struct(cpu_model_id=LONG, page_id=LONG)
_LATEST_RANKINGS_SCHEMA = struct(
    cpu_model=TEXT,
    section=TEXT,
    crawl_id=LONG,
    frequency=TEXT,
    cores=LONG,
    score=LONG,
    page_id=LONG,
    pos=INT,
)


class UnfinishedRunError(RuntimeError):
    """Raised when ending a run whose cutoffs are still needed by an uncommitted batch."""


def end_run(warehouse: Warehouse) -> None:
    """End the current run of the results and details streams. Both must be stopped first.

    On their next start they compute new cutoffs and a new backlog, picking up CPU models registered
    in the meantime. Search pages are not reprocessed. Detail pages are, since the new backlog may
    need a page that arrived earlier.

    Raises:
        UnfinishedRunError: If the results stream was interrupted mid-batch; restart it first.
    """
    if has_unfinished_batch(warehouse, "stream_results"):
        raise UnfinishedRunError("the results stream has an unfinished batch")
    warehouse.progress("stream_results").clear()
    checkpoint = warehouse.progress("stream_details")
    checkpoint.clear(run=checkpoint.load().get("run", 1) + 1)


def get_details_run_name(warehouse: Warehouse) -> str:
    """Return the name of the details stream's current run, which also names its output partition."""
    return f"stream_details-{warehouse.progress('stream_details').load().get('run', 1)}"


def stream_results(
    warehouse: Warehouse, inbox: Inbox, as_of: TimestampLike
) -> StreamingQuery:
    """Load search pages into the results and name tables.

    All pages of one search must arrive together. The cutoffs stay fixed until
    :func:`end_run`, so out-of-order results are not lost. Searches without a cutoff
    are recorded in ``dropped_searches``.
    """
    watermarks = get_watermark_snapshot(
        warehouse, warehouse.progress("stream_results"), as_of
    )
    dedup_results(warehouse)
    dropped_table = warehouse.table(DROPPED_SEARCHES_TABLE, _SEARCHES_SCHEMA)

    def record_dropped_searches(searches_df: DataFrame) -> None:
        unmatched_df = lookup(
            searches_df, compute_search_cutoffs(watermarks), "search_term", "left_anti"
        )
        newly_dropped_df = materialize(
            distinct_except(unmatched_df, dropped_table.read())
        )
        if count := newly_dropped_df.count():
            dropped_table.append(newly_dropped_df)
            log.warning(
                "dropped %d searches without a cutoff; see %s",
                count,
                dropped_table.path,
            )

    def write_batch(pages_df: DataFrame, _batch_id: int) -> None:
        parsed_df = materialize(parse_search_pages(pages_df))
        run_concurrently(
            warehouse.spark,
            lambda: append_new_results(
                warehouse, prepare_load(warehouse, parsed_df, watermarks)
            ),
            lambda: record_dropped_searches(parsed_df.select(SEARCH_KEYS).distinct()),
        )

    pages_df = inbox.read(warehouse.spark, schemas.SEARCH_PAGES_SCHEMA)
    return start("stream_results", pages_df, inbox, warehouse, write_batch)


def stream_model_names(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Register the CPU model names found on incoming "latest" pages."""

    def write_batch(pages_df: DataFrame, _batch_id: int) -> None:
        parsed_df = materialize(parse_latest_pages(pages_df))
        run_concurrently(
            warehouse.spark,
            lambda: register_names(
                warehouse.model_names, MODELS, select_latest_model_names(parsed_df)
            ),
            lambda: set_aside(warehouse, parsed_df),
        )

    pages_df = inbox.read(warehouse.spark, schemas.LATEST_PAGES_SCHEMA)
    return start("stream_model_names", pages_df, inbox, warehouse, write_batch)


def stream_details(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Load details for the CPU models in the backlog from incoming detail pages.

    The backlog stays fixed until :func:`end_run`, so a newer fetch can still overwrite a row
    loaded from an older one. An older fetch that arrives late is ignored.
    """
    run_name = get_details_run_name(warehouse)
    checkpoint = warehouse.progress("stream_details")
    backlog_df = checkpoint.freeze("backlog", lambda: get_pending_backlog(warehouse))
    sources_table = warehouse.table("detail_sources", _DETAIL_SOURCES_SCHEMA)

    def get_newer_details(parsed_df: DataFrame) -> DataFrame:
        last_loaded_df = (
            sources_table.read()
            .groupBy(MODELS.id)
            .agg(F.max("page_id").alias("used_page_id"))
        )
        return materialize(
            build_details_from_pages(parsed_df, backlog_df)
            .join(last_loaded_df, MODELS.id, "left")
            .where("used_page_id IS NULL OR page_id > used_page_id")
        )

    def write_batch(pages_df: DataFrame, _batch_id: int) -> None:
        parsed_df = materialize(
            parse_detail_pages(filter_backlog_pages(pages_df, backlog_df))
        )
        updates_df, _ = run_concurrently(
            warehouse.spark,
            lambda: get_newer_details(parsed_df),
            lambda: set_aside(warehouse, parsed_df),
        )
        if not updates_df.isEmpty():
            # An interruption between these two writes is safe: the replay upserts the same rows.
            upsert(warehouse.details, run_name, updates_df, [MODELS.id])
            sources_table.append(updates_df)

    pages_df = inbox.read(warehouse.spark, schemas.DETAIL_PAGES_SCHEMA)
    return start(run_name, pages_df, inbox, warehouse, write_batch)


def latest_rankings(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the latest ranking per section for every CPU model ever ranked."""
    table = warehouse.table("latest_rankings", _LATEST_RANKINGS_SCHEMA)
    return KeyedTable(
        table, keys=["cpu_model", "section"], order=["crawl_id", "page_id", "pos"]
    )


def stream_benchmark_upserts(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Upsert rows from incoming ranking pages into :func:`latest_rankings`.

    Rows are ordered by crawl, page and position, so arrival order does not matter.
    """
    table = latest_rankings(warehouse)

    def write_batch(pages_df: DataFrame, _batch_id: int) -> None:
        parsed_df = materialize(parse_ranking_pages(pages_df))
        latest_df = keep_last(ranking_rows(parsed_df), table.keys, table.order)
        run_concurrently(
            warehouse.spark,
            lambda: table.upsert(latest_df),
            lambda: set_aside(warehouse, parsed_df.where(has_invalid_scores())),
        )

    pages_df = inbox.read(warehouse.spark, schemas.RANKING_PAGES_SCHEMA)
    return start("stream_benchmark_upserts", pages_df, inbox, warehouse, write_batch)
