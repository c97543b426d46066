"""Build the crawl frontier: the pages the crawler should fetch next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.extraction.search import SEARCH_KEYS, page_counts
from chipledger.functions.urls import latest_url, search_url
from chipledger.operators.sizes import repartition_for_explode

# Number of pages in the site's listing of latest runs.
LATEST_PAGE_COUNT = 100

_PAGES_PER_BLOCK = 10_000


def explode_page_range(
    df: DataFrame,
    total_pages: Column,
    start_page: int = 1,
    end_page: int | None = None,
    max_pages: int | None = None,
) -> DataFrame:
    """Explode each row of ``df`` into one row per ``page`` in the requested range.

    The range is clamped to 1 through ``total_pages``, and an empty range produces no rows.
    ``max_pages`` caps the page number; ``None``, zero or a negative value means no limit.
    """
    first_page = F.lit(max(start_page, 1)).cast("bigint")
    limits = [end_page] if end_page is not None else []
    limits += [max_pages] if max_pages is not None and max_pages > 0 else []
    last_page = F.least(total_pages, F.lit(min(limits))) if limits else total_pages

    # Scraped page counts may be arbitrarily large, so distribute long ranges across tasks in blocks.
    block_starts = F.when(
        first_page <= F.col("_last"),
        F.sequence(first_page, "_last", F.lit(_PAGES_PER_BLOCK)),
    )
    blocks = df.withColumn("_last", last_page.cast("bigint")).withColumn(
        "_from", F.explode(block_starts)
    )
    if not limits or min(limits) > _PAGES_PER_BLOCK:
        blocks = repartition_for_explode(blocks)
    block_pages = F.sequence(
        "_from", F.least(F.col("_from") + _PAGES_PER_BLOCK - 1, "_last")
    )
    return blocks.select(
        *df.columns, F.explode(block_pages.cast("array<int>")).alias("page")
    )


def build_search_frontier(
    searches: DataFrame, site: str, **page_limits: int | None
) -> DataFrame:
    """Build each search's page URLs from its ``total_pages``; see :func:`explode_page_range`."""
    pages = explode_page_range(
        searches.select(*SEARCH_KEYS, "total_pages"),
        F.col("total_pages"),
        **page_limits,
    )
    url = search_url(site, F.col("search_term"), F.col("page"))
    return pages.select(*SEARCH_KEYS, "page", "total_pages", url.alias("url"))


def build_latest_frontier(
    crawls: DataFrame, site: str, **page_limits: int | None
) -> DataFrame:
    """Build the latest-runs page URLs for each ``crawl_id``; see :func:`explode_page_range`."""
    crawl_ids = crawls.select("crawl_id").distinct()
    pages = explode_page_range(crawl_ids, F.lit(LATEST_PAGE_COUNT), **page_limits)
    return pages.withColumn("url", latest_url(site, F.col("page")))


def find_missing_pages(
    parsed_search_pages: DataFrame, latest_pages: DataFrame
) -> DataFrame:
    """Return each crawl's expected pages that have no valid fetch, with their ``attempts``.

    The crawler stops early by design, so a search is only expected to have pages up to the highest
    one fetched, capped at the site's page count. ``parsed_search_pages`` is read three times, so it
    should be materialized.
    """
    searches = (
        parsed_search_pages.groupBy(SEARCH_KEYS)
        .agg(F.max("page").alias("highest"))
        .join(page_counts(parsed_search_pages), SEARCH_KEYS, "left")
    )
    last_page = F.least("highest", F.coalesce("total_pages", F.lit(1)))
    search_gaps = _find_page_gaps(
        explode_page_range(searches, last_page),
        parsed_search_pages,
        SEARCH_KEYS,
        F.col("reason").isNull(),
    )

    crawl_ids = latest_pages.select("crawl_id").distinct()
    expected_pages = explode_page_range(
        crawl_ids, F.lit(LATEST_PAGE_COUNT), end_page=LATEST_PAGE_COUNT
    )
    latest_gaps = _find_page_gaps(
        expected_pages, latest_pages, ["crawl_id"], F.col("html").isNotNull()
    )

    return search_gaps.select(F.lit("search").alias("kind"), "*").unionByName(
        latest_gaps.withColumn("kind", F.lit("latest")), allowMissingColumns=True
    )


def build_detail_backlog(
    results: DataFrame, details: DataFrame, *, null_aware: bool = True
) -> DataFrame:
    """Return the highest ``cpu_result_id`` for each processor that has results but no details.

    Args:
        null_aware: Use SQL ``NOT IN`` null semantics: a null model id in ``details`` empties the
            backlog, and a null model id in ``results`` is included only if ``details`` is empty.
            If false, null ids are ignored on both sides, so they cannot stall a load.
    """
    model_id = F.col("cpu_model_id")
    latest_results = results.groupBy(model_id).agg(
        F.max("cpu_result_id").alias("cpu_result_id")
    )
    backlog = latest_results.join(
        details.select(model_id).distinct(), "cpu_model_id", "left_anti"
    )
    if not null_aware:
        return backlog.where(model_id.isNotNull())
    # Emulate NOT IN, which would broadcast the details table regardless of its size.
    counts = F.struct(F.count("*").alias("rows"), F.count(model_id).alias("ids"))
    stats = details.select(counts).scalar()
    return backlog.where(
        (stats.rows == 0) | (model_id.isNotNull() & (stats.ids == stats.rows))
    )


def _find_page_gaps(
    expected_pages: DataFrame, fetches: DataFrame, keys: list[str], is_valid: Column
) -> DataFrame:
    join_keys = [*keys, "page"]
    fetch_stats = fetches.groupBy(join_keys).agg(
        F.count("*").alias("attempts"), F.bool_or(is_valid).alias("arrived")
    )
    return (
        expected_pages.join(fetch_stats, join_keys, "left")
        .where(~F.coalesce("arrived", F.lit(False)))
        .select(*join_keys, F.coalesce("attempts", F.lit(0)).alias("attempts"))
    )
