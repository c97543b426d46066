"""Recover complete runs from truncated search page downloads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.extraction.search import explode_runs, parse_search_pages
from chipledger.schemas import RUNS_SCHEMA
from chipledger.sources.scratch import materialize
from chipledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Data quality table for the most recent recovery.
INCOMPLETE_DOWNLOADS_TABLE = "unfinished_downloads"


def salvage_runs(warehouse: Warehouse, downloads: DataFrame) -> DataFrame:
    """Return the runs from fully downloaded entries, keyed by ``page_id`` and ``pos``.

    Truncated entries are dropped so that partial names or scores never propagate downstream. Pages
    with a missing or truncated result list are recorded in ``unfinished_downloads`` for refetching.
    """
    parsed = materialize(parse_search_pages(downloads, whole_entries=True))
    reason = F.when(F.col("entries").isNull(), "no_list").when(
        F.col("list_is_cut"), "cut_list"
    )
    incomplete_pages = parsed.select("page_id", "url", reason.alias("reason")).dropna(
        subset="reason"
    )
    table = warehouse.table(INCOMPLETE_DOWNLOADS_TABLE)
    if count := table.replace(incomplete_pages).row_count:
        log.warning("%d downloads should be fetched again; see %s", count, table.path)
    return explode_runs(parsed).select("page_id", "pos", *RUNS_SCHEMA.fieldNames())
