"""Queries that run load jobs and return the resulting warehouse data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.dates import TimestampLike
from chipledger.operators.audits import compute_model_coverage, compute_name_coverage
from chipledger.operators.details import build_details_overview
from chipledger.operators.dimensions import MODELS, SYSTEMS, encode_keys
from chipledger.plans import benchmarks, details, names, publishing, refresh, results
from chipledger.plans.quarantine import PAGE_KINDS
from chipledger.queries.defaults import RUN_TIME
from chipledger.schemas import RESULTS_SCHEMA
from chipledger.sources.inputs import read_input, read_inputs
from chipledger.sources.landing import land_pages
from chipledger.sources.scratch import create_scratch_folder
from chipledger.sources.warehouse import Warehouse


def sync_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the site's processor names and return the dimension; ``is_new`` flags inserts."""
    warehouse = Warehouse.branch(spark, data_dir)
    existing_df = warehouse.model_names.read()
    page_dfs = read_inputs(spark, data_dir, "latest_pages", "ranking_pages")
    names.sync_model_names(warehouse, *page_dfs)
    return _flag_new_rows(warehouse.model_names.read(), existing_df, MODELS.id)


def upsert_system_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the scraped system names and return the dimension; ``is_new`` flags inserts."""
    table = Warehouse.branch(spark, data_dir).system_names
    existing_df = table.read()
    names.register_names(table, SYSTEMS, read_input(spark, data_dir, "scraped_results"))
    return _flag_new_rows(table.read(), existing_df, SYSTEMS.id)


UPSERT_SYSTEM_NAMES_SQL = """
SELECT system_id, system, false AS is_new FROM system_names
UNION ALL
SELECT (SELECT coalesce(max(system_id), 0) FROM system_names)
           + row_number() OVER (ORDER BY system NULLS FIRST),
       system, true
FROM (SELECT system FROM scraped_results EXCEPT SELECT system FROM system_names)
"""


def encode_result_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace names in scraped results with surrogate keys and flag rows with unknown names."""
    input_dfs = read_inputs(
        spark, data_dir, "scraped_results", "cpu_model_names", "system_names"
    )
    return encode_keys(*input_dfs).select(
        *RESULTS_SCHEMA.fieldNames(), "batch_id", "has_unknown_name"
    )


ENCODE_RESULT_KEYS_SQL = """
SELECT cpu_result_id, frequency, cores, uploaded, platform, single_core_score, multi_core_score,
       m.id AS cpu_model_id, s.id AS system_id, batch_id,
       m.id IS NULL OR s.id IS NULL AS has_unknown_name
FROM scraped_results r
LEFT JOIN (SELECT cpu_model, max(cpu_model_id) AS id FROM cpu_model_names GROUP BY 1) m
       ON r.cpu_model IS NOT DISTINCT FROM m.cpu_model
LEFT JOIN (SELECT system, max(system_id) AS id FROM system_names GROUP BY 1) s
       ON r.system IS NOT DISTINCT FROM s.system
"""


def append_new_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new scraped results and return the inserted rows with their names."""
    warehouse = Warehouse.branch(spark, data_dir)
    inserted = results.append_new_results(
        warehouse, read_input(spark, data_dir, "scraped_results")
    )
    return results.named_results(warehouse, inserted.read())


APPEND_NEW_RESULTS_SQL = f"""
WITH models AS (
    SELECT cpu_model_id, cpu_model FROM cpu_model_names
    UNION ALL
    SELECT (SELECT coalesce(max(cpu_model_id), 0) FROM cpu_model_names)
               + row_number() OVER (ORDER BY cpu_model NULLS FIRST),
           cpu_model
    FROM (SELECT cpu_model FROM scraped_results EXCEPT SELECT cpu_model FROM cpu_model_names)
), systems AS ({UPSERT_SYSTEM_NAMES_SQL}
), added AS (
    SELECT cpu_result_id, frequency, cores, uploaded, platform, single_core_score,
           multi_core_score, m.id AS cpu_model_id, s.id AS system_id
    FROM scraped_results r
    JOIN (SELECT cpu_model, max(cpu_model_id) AS id FROM models GROUP BY 1) m
      ON r.cpu_model IS NOT DISTINCT FROM m.cpu_model
    JOIN (SELECT system, max(system_id) AS id FROM systems GROUP BY 1) s
      ON r.system IS NOT DISTINCT FROM s.system
    EXCEPT
    SELECT * FROM cpu_model_results
), model_of AS (SELECT cpu_model_id, max(cpu_model) AS cpu_model FROM models GROUP BY 1
), system_of AS (SELECT system_id, max(system) AS system FROM systems GROUP BY 1)
SELECT added.*, cpu_model, system
FROM added LEFT JOIN model_of USING (cpu_model_id) LEFT JOIN system_of USING (system_id)
"""


def sync_results(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = RUN_TIME
) -> DataFrame:
    """Incrementally load the search pages and return the full results table with names."""
    warehouse = Warehouse.branch(spark, data_dir)
    results.sync_results(warehouse, read_input(spark, data_dir, "search_pages"), as_of)
    return results.named_results(warehouse)


def backfill_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the search pages without a cutoff and return the inserted rows with their names."""
    warehouse = Warehouse.branch(spark, data_dir)
    inserted = results.backfill_results(
        warehouse, read_input(spark, data_dir, "search_pages")
    )
    return results.named_results(warehouse, inserted.read())


def sync_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the published scores with the latest valid ranking crawl and return them."""
    warehouse = Warehouse.branch(spark, data_dir)
    benchmarks.sync_benchmarks(warehouse, read_input(spark, data_dir, "ranking_pages"))
    return warehouse.benchmarks.read()


def sync_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load detail pages for processors without details and summarize the inserted rows."""
    pages_df = read_input(spark, data_dir, "detail_pages")
    inserted_df = details.sync_details(Warehouse.branch(spark, data_dir), pages_df)
    return build_details_overview(inserted_df).drop("null_records")


def load_scraped_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and append the scraped detail records, then summarize the inserted rows."""
    scraped_df = read_input(spark, data_dir, "scraped_details")
    inserted_df = details.load_scraped_details(
        Warehouse.branch(spark, data_dir), scraped_df
    )
    return build_details_overview(inserted_df)


def refresh_all(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = RUN_TIME
) -> DataFrame:
    """Run all five regular jobs, from page ingestion to export, and return the score report."""
    warehouse = Warehouse.branch(spark, data_dir)
    refresh.refresh(warehouse, data_dir, as_of)
    return publishing.build_warehouse_score_report(warehouse).drop("cpu_model_id")


def bootstrap_warehouse(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = RUN_TIME
) -> DataFrame:
    """Build a warehouse from only the fetched pages and return data coverage per processor."""
    warehouse = Warehouse.in_scratch(spark)
    refresh.bootstrap(warehouse, data_dir, as_of)
    tables = (
        warehouse.model_names,
        warehouse.results,
        warehouse.benchmarks,
        warehouse.details,
    )
    return compute_model_coverage(*(table.read() for table in tables))


def load_landed_pages(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = RUN_TIME
) -> DataFrame:
    """Land all pages as HTML files, load them and return data coverage per processor name."""
    landing_dir = create_scratch_folder(spark, "pages")
    for kind in PAGE_KINDS:
        land_pages(read_input(spark, data_dir, f"{kind}_pages"), kind, landing_dir)
    warehouse = Warehouse.branch(spark, data_dir)
    refresh.load_landed_pages(warehouse, landing_dir, as_of)
    tables = (
        warehouse.model_names,
        warehouse.results,
        warehouse.benchmarks,
        warehouse.details,
    )
    return compute_name_coverage(*(table.read() for table in tables))


def _flag_new_rows(after_df: DataFrame, before_df: DataFrame, key: str) -> DataFrame:
    max_existing_id = before_df.select(F.zeroifnull(F.max(key))).scalar()
    return after_df.withColumn("is_new", F.col(key) > max_existing_id)
