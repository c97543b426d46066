"""Sync the site's published benchmark scores."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.extraction.ranking import (
    parse_ranking_pages,
    ranking_rows,
    has_invalid_scores,
)
from chipledger.operators.rankings import (
    validate_crawls,
    merge_sections,
    ranking_history,
)
from chipledger.plans.quarantine import set_aside
from chipledger.session import run_concurrently
from chipledger.sources.scratch import materialize, scratch_scope
from chipledger.sources.tables import WriteResult
from chipledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CRAWL_VALIDATION_TABLE = "ranking_crawl_verdicts"
RANKING_HISTORY_TABLE = "ranking_history"


@scratch_scope()
def sync_benchmarks(warehouse: Warehouse, ranking_pages: DataFrame) -> int | None:
    """Overwrite the published scores with the latest valid crawl and return its id.

    If no crawl is valid, the stored scores are unchanged. Each crawl's validation result is written
    to ``ranking_crawl_verdicts``, and invalid pages are quarantined with their crawl id.
    """
    parsed = materialize(parse_ranking_pages(ranking_pages))
    validation_df, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(CRAWL_VALIDATION_TABLE)
        .replace(validate_crawls(parsed))
        .read(),
        lambda: set_aside(warehouse, parsed.where(has_invalid_scores())),
    )
    is_valid = F.col("is_sound")
    crawl_id = F.col("crawl_id")
    latest_id, rejected_count = validation_df.agg(
        F.max(F.when(is_valid, crawl_id)), F.count_if(~is_valid)
    ).first()
    if rejected_count:
        log.warning(
            "rejected %d ranking crawls; see %s",
            rejected_count,
            warehouse.path(CRAWL_VALIDATION_TABLE),
        )
    if latest_id is not None:
        warehouse.benchmarks.replace(
            merge_sections(ranking_rows(parsed.where(crawl_id == latest_id)))
        )
    return latest_id


@scratch_scope()
def rebuild_ranking_history(
    warehouse: Warehouse, ranking_pages: DataFrame
) -> WriteResult:
    """Rebuild ``ranking_history``, which retains the earlier scores that each sync overwrites."""
    parsed = materialize(parse_ranking_pages(ranking_pages))
    return warehouse.table(RANKING_HISTORY_TABLE).replace(ranking_history(parsed))
