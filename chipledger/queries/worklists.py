"""Queries that determine which pages and runs still need to be collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.extraction.search import (
    SEARCH_KEYS,
    extract_page_counts,
    explode_runs,
    parse_search_pages,
)
from chipledger.functions.dates import TimestampLike
from chipledger.functions.urls import detail_url, search_url
from chipledger.operators import frontier, watermarks
from chipledger.queries.defaults import RUN_TIME, SITE
from chipledger.sources.inputs import read_input, read_inputs
from chipledger.sources.scratch import materialize

_ENTRY_COLUMNS = ["page_id", "pos", *SEARCH_KEYS, "page", "cpu_result_id", "uploaded"]


def model_watermarks(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = RUN_TIME
) -> DataFrame:
    """Return the incremental load watermark for each registered CPU model."""
    tables = read_inputs(spark, data_dir, "cpu_model_names", "cpu_model_results")
    return watermarks.compute_model_watermarks(*tables, as_of)


MODEL_WATERMARKS_SQL = f"""
SELECT n.cpu_model_id, n.cpu_model,
       coalesce(max(r.uploaded), TIMESTAMP '{RUN_TIME}' - INTERVAL 30 DAY) AS last_uploaded,
       count(r.uploaded) = 0 AS is_default
FROM cpu_model_names n LEFT JOIN cpu_model_results r USING (cpu_model_id)
WHERE n.cpu_model <> 'ARM'
GROUP BY n.cpu_model_id, n.cpu_model
"""


def detail_backlog(spark: SparkSession, data_dir: str, site: str = SITE) -> DataFrame:
    """Return the detail pages to fetch: the latest run of each CPU model that has no details."""
    tables = read_inputs(spark, data_dir, "cpu_model_results", "cpu_model_details")
    url = detail_url(site, F.col("cpu_result_id"))
    return frontier.build_detail_backlog(*tables).withColumn("url", url)


DETAIL_BACKLOG_SQL = f"""
SELECT cpu_model_id, max(cpu_result_id) AS cpu_result_id,
       '{SITE}/v6/cpu/' || max(cpu_result_id) AS url
FROM cpu_model_results
WHERE cpu_model_id NOT IN (SELECT cpu_model_id FROM cpu_model_details)
GROUP BY cpu_model_id
"""


def search_start_pages(
    spark: SparkSession,
    data_dir: str,
    site: str = SITE,
    as_of: TimestampLike = RUN_TIME,
) -> DataFrame:
    """Return the seed URL and pagination cutoff date for each search in a new crawl."""
    cutoffs_df = watermarks.compute_search_cutoffs(
        model_watermarks(spark, data_dir, as_of)
    )
    return cutoffs_df.withColumn(
        "url", search_url(site, F.col("search_term"), F.lit(1))
    )


SEARCH_START_PAGES_SQL = f"""
SELECT cpu_model AS search_term, min(last_uploaded) AS cutoff,
       '{SITE}/search?q=' || replace(url_encode(cpu_model), '%20', '+') || '&page=1' AS url
FROM ({MODEL_WATERMARKS_SQL}) GROUP BY cpu_model
"""


def search_page_frontier(
    spark: SparkSession, data_dir: str, site: str = SITE, max_pages: int | None = 30
) -> DataFrame:
    """Return each search's page URLs up to ``max_pages``, including those already fetched."""
    page_counts_df = extract_page_counts(read_input(spark, data_dir, "search_pages"))
    return frontier.build_search_frontier(page_counts_df, site, max_pages=max_pages)


def latest_page_frontier(
    spark: SparkSession, data_dir: str, site: str = SITE
) -> DataFrame:
    """Return the URLs of all latest-runs pages for each crawl that has started."""
    return frontier.build_latest_frontier(
        read_input(spark, data_dir, "latest_pages"), site
    )


LATEST_PAGE_FRONTIER_SQL = f"""
SELECT crawl_id, page::INTEGER AS page, '{SITE}/v6/cpu?page=' || page AS url
FROM (SELECT crawl_id, unnest(generate_series(1, 100)) AS page
      FROM (SELECT DISTINCT crawl_id FROM latest_pages))
"""


def refetch_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages in each crawl that are missing or have only invalid responses."""
    search_pages_df, latest_pages_df = read_inputs(
        spark, data_dir, "search_pages", "latest_pages"
    )
    parsed_df = parse_search_pages(search_pages_df).drop("entries", "html")
    return frontier.find_missing_pages(materialize(parsed_df), latest_pages_df)


def cut_at_watermark(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = RUN_TIME
) -> DataFrame:
    """Return the listed runs that pass the watermark filter, with their search's cutoff."""
    watermarks_df = model_watermarks(spark, data_dir, as_of)
    return watermarks.filter_by_watermark(
        _entries(spark, data_dir), watermarks_df
    ).select(*_ENTRY_COLUMNS, "cutoff")


def missed_late_results(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = RUN_TIME
) -> DataFrame:
    """Return the listed runs that incremental loads would never ingest, with the reason."""
    return watermarks.find_missed_late_results(
        _entries(spark, data_dir),
        model_watermarks(spark, data_dir, as_of),
        read_input(spark, data_dir, "cpu_model_results"),
    )


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    runs_df = explode_runs(
        parse_search_pages(read_input(spark, data_dir, "search_pages"))
    )
    return materialize(runs_df.select(*_ENTRY_COLUMNS, "date_text", "cpu_model"))
