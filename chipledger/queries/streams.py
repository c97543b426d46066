"""Streaming queries that replay a full input table in several batches.

Each stream is restarted for every batch, as it would be under a scheduler, so all batches after
the first resume from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chipledger.extraction.search import SEARCH_KEYS
from chipledger.functions.dates import TimestampLike, timestamp_literal
from chipledger.operators.audits import count_added_rows_by_name
from chipledger.operators.details import build_details_overview
from chipledger.operators.dimensions import MODELS
from chipledger.operators.joins import lookup
from chipledger.operators.watermarks import compute_search_cutoffs
from chipledger.plans.results import dedup_results, named_results
from chipledger.queries.defaults import RUN_TIME
from chipledger.schemas import RUNS_SCHEMA
from chipledger.sources.inputs import read_input
from chipledger.sources.scratch import create_scratch_folder
from chipledger.sources.tables import MAIN_PART
from chipledger.sources.warehouse import Warehouse
from chipledger.streaming import pages, runs
from chipledger.streaming.inbox import Inbox

DELIVERIES = 3


def stream_results(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = RUN_TIME
) -> DataFrame:
    """Stream the search pages and return the full results table with names."""
    start_stream = partial(pages.stream_results, as_of=as_of)
    warehouse = _replay_as_stream(
        spark, data_dir, "search_pages", SEARCH_KEYS, start_stream
    )
    return named_results(warehouse)


def stream_model_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the latest pages and return the newly registered processor names with their ids."""
    warehouse = _replay_as_stream(
        spark, data_dir, "latest_pages", ["page_id"], pages.stream_model_names
    )
    return warehouse.model_names.read([MAIN_PART]).select("cpu_model", "cpu_model_id")


def stream_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the detail pages and summarize the rows inserted for processors in the backlog."""
    warehouse = _replay_as_stream(
        spark, data_dir, "detail_pages", ["page_id"], pages.stream_details
    )
    inserted_df = warehouse.details.read([pages.get_details_run_name(warehouse)])
    return build_details_overview(inserted_df).drop("null_records")


def stream_successive_crawls(
    spark: SparkSession,
    data_dir: str,
    run_times: tuple[TimestampLike, TimestampLike] = ("2025-12-22", RUN_TIME),
) -> DataFrame:
    """Report the cutoff and inserted result and detail counts per stream run and processor name.

    The first run processes searches that began before its run time, and the second processes the
    rest. Names from the latest pages are registered between the two runs.
    """
    warehouse = Warehouse.branch(spark, data_dir)
    search_source, detail_source, latest_source = (
        Inbox(create_scratch_folder(spark, "inbox")) for _ in range(3)
    )
    detail_source.add(read_input(spark, data_dir, "detail_pages"))
    latest_source.add(read_input(spark, data_dir, "latest_pages"))
    search_pages_df = read_input(spark, data_dir, "search_pages")
    first_run_keys_df = search_pages_df.where(
        F.col("fetched_at") < timestamp_literal(run_times[0])
    ).select(SEARCH_KEYS)

    def read_signed_rows(sign: int) -> DataFrame:
        results_df = warehouse.results.read().select(
            MODELS.id, F.lit(sign).alias("results_added")
        )
        details_df = warehouse.details.read().select(
            MODELS.id, F.lit(sign).alias("details_added")
        )
        return results_df.unionByName(details_df, allowMissingColumns=True)

    def run_streams(
        as_of: TimestampLike, join_type: str
    ) -> tuple[DataFrame, DataFrame]:
        before_df = read_signed_rows(-1)
        search_source.add(
            lookup(
                search_pages_df, first_run_keys_df.distinct(), SEARCH_KEYS, join_type
            )
        )
        pages.stream_results(warehouse, search_source, as_of).awaitTermination()
        pages.stream_details(warehouse, detail_source).awaitTermination()
        cutoffs_df = compute_search_cutoffs(
            warehouse.progress("stream_results").frozen("watermarks")
        )
        pages.end_run(warehouse)
        return cutoffs_df, before_df.union(read_signed_rows(1))

    # Deduplicate first so that the row count delta equals the number of new distinct results.
    dedup_results(warehouse)
    first_output = run_streams(run_times[0], "left_semi")
    pages.stream_model_names(warehouse, latest_source).awaitTermination()
    second_output = run_streams(run_times[1], "left_anti")
    names_df = warehouse.model_names.read()
    report_dfs = (
        count_added_rows_by_name(names_df, *output).select(
            F.lit(run_number).alias("run_number"), "*"
        )
        for run_number, output in enumerate([first_output, second_output], start=1)
    )
    return reduce(DataFrame.union, report_dfs)


def stream_benchmark_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ranking pages and return the latest published score of every processor ever ranked."""
    start_stream = pages.stream_benchmark_upserts
    warehouse = _replay_as_stream(
        spark, data_dir, "ranking_pages", ["page_id"], start_stream
    )
    return pages.latest_rankings(warehouse).read().drop("page_id", "pos")


def stream_distinct_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scraped results and deduplicate them across searches and batches."""
    start_stream = runs.stream_distinct_results
    warehouse = _replay_as_stream(
        spark, data_dir, "scraped_results", ["batch_id", "search_term"], start_stream
    )
    return warehouse.table(runs.DISTINCT_RUNS_TABLE, RUNS_SCHEMA).read()


STREAM_DISTINCT_RESULTS_SQL = """
SELECT DISTINCT * EXCLUDE (search_term, batch_id) FROM scraped_results
"""


def stream_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the scraped results and return running score statistics per processor name."""
    start_stream = runs.stream_score_stats
    warehouse = _replay_as_stream(
        spark, data_dir, "scraped_results", ["batch_id", "search_term"], start_stream
    )
    return runs.live_score_stats(warehouse)


STREAM_SCORE_STATS_SQL = f"""
SELECT cpu_model, count(*) AS data_count,
       avg(COLUMNS('.*_core_score')) AS "mean_\\0",
       stddev_pop(COLUMNS('.*_core_score')) AS "stddev_\\0",
       max(uploaded) AS max_uploaded, max(cpu_result_id) AS max_result_id
FROM ({STREAM_DISTINCT_RESULTS_SQL}) GROUP BY cpu_model
"""


def stream_upload_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream results and aggregate uploads and scores per platform in sliding seven-day windows."""
    start_stream = runs.stream_upload_windows
    warehouse = _replay_as_stream(
        spark, data_dir, "cpu_model_results", ["cpu_result_id"], start_stream
    )
    return runs.UPLOAD_WINDOWS.read(warehouse)


STREAM_UPLOAD_WINDOWS_SQL = """
SELECT uploaded::DATE - days_before::INTEGER AS window_start, platform, count(*) AS data_count,
       avg(single_core_score) AS mean_single_core_score,
       max(multi_core_score) AS max_multi_core_score
FROM (SELECT *, unnest(range(7)) AS days_before FROM cpu_model_results WHERE uploaded IS NOT NULL)
GROUP BY window_start, platform
"""


def _replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    group_keys: Sequence[str],
    start_stream: Callable[[Warehouse, Inbox], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.branch(spark, data_dir)
    source = Inbox(create_scratch_folder(spark, "inbox"))
    for _ in source.deliver(
        read_input(spark, data_dir, table_name), group_keys, DELIVERIES
    ):
        start_stream(warehouse, source).awaitTermination()
    return warehouse
