"""Queries that extract and validate data from fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.extraction import detail, latest, ranking, search
from chipledger.operators import rankings
from chipledger.operators.dimensions import summarize_name_occurrences
from chipledger.plans import benchmarks, quarantine
from chipledger.sources import landing
from chipledger.sources.inputs import read_input
from chipledger.sources.scratch import materialize, create_scratch_folder
from chipledger.sources.warehouse import Warehouse


def extract_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed row per run listed on a valid search page."""
    return search.extract_results(read_input(spark, data_dir, "search_pages"))


def extract_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the number of result pages available for each search."""
    return search.extract_page_counts(read_input(spark, data_dir, "search_pages"))


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title, upload time, views, codename and scores from each valid detail page."""
    return detail.extract_details(read_input(spark, data_dir, "detail_pages"))


def extract_detail_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all system, CPU and memory specs from detail pages, including those not stored."""
    return detail.extract_detail_specs(read_input(spark, data_dir, "detail_pages"))


def extract_detail_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all single-core and multi-core workload scores from detail pages."""
    return detail.extract_detail_workloads(read_input(spark, data_dir, "detail_pages"))


def extract_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, clock speed, core count and published score from each ranking row."""
    return ranking.extract_rankings(read_input(spark, data_dir, "ranking_pages"))


def discover_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List where and when each processor name appears on the site, and whether it is registered."""
    latest_pages_df = latest.parse_latest_pages(
        read_input(spark, data_dir, "latest_pages")
    )
    ranking_pages_df = ranking.parse_ranking_pages(
        read_input(spark, data_dir, "ranking_pages")
    )
    return summarize_name_occurrences(
        latest.select_latest_model_names(latest_pages_df),
        ranking.select_ranking_model_names(ranking_pages_df),
        read_input(spark, data_dir, "cpu_model_names"),
    )


def ranking_crawl_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which ranking crawls can replace the published scores, with rejection reasons."""
    parsed_df = ranking.parse_ranking_pages(
        read_input(spark, data_dir, "ranking_pages")
    )
    return rankings.validate_crawls(materialize(parsed_df))


def ranking_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each processor's published score history as ranges of crawls."""
    pages_df = read_input(spark, data_dir, "ranking_pages")
    return benchmarks.rebuild_ranking_history(
        Warehouse.in_scratch(spark), pages_df
    ).read()


def quarantine_broken_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable pages of all four kinds and return them with the failure reason."""
    warehouse = Warehouse.in_scratch(spark)
    pages_by_kind = {
        kind: read_input(spark, data_dir, f"{kind}_pages")
        for kind in quarantine.PAGE_KINDS
    }
    quarantine.quarantine_broken_pages(warehouse, **pages_by_kind)
    return warehouse.quarantine.read().select("kind", "page_id", "url", "reason")


def read_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest and ranking pages as HTML files and return each file's length and SHA-256."""
    landing_dir = create_scratch_folder(spark, "pages")
    for kind in ("latest", "ranking"):
        non_empty_df = read_input(spark, data_dir, f"{kind}_pages").where(
            F.col("html") != ""
        )
        landing.land_pages(non_empty_df, kind, landing_dir)
    return landing.read_landed_files(spark, landing_dir).select(
        "kind",
        "page_id",
        "crawl_id",
        F.length("html").cast("bigint").alias("html_chars"),
        F.sha2("html", 256).alias("html_sha256"),
    )


READ_LANDED_PAGES_SQL = """
SELECT kind, page_id, crawl_id, length(html) AS html_chars, sha256(html) AS html_sha256
FROM (
    SELECT 'latest' AS kind, page_id, crawl_id, html FROM latest_pages
    UNION ALL
    SELECT 'ranking', page_id, crawl_id, html FROM ranking_pages
)
WHERE html <> ''
"""
