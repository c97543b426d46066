"""Queries for per-processor score statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.functions.dates import TimestampLike, as_datetime, timestamp_literal
from chipledger.operators import distributions, report, statistics
from chipledger.plans import summaries
from chipledger.sources.inputs import read_input, read_inputs
from chipledger.sources.warehouse import Warehouse

_REPORT_INPUTS = (
    "cpu_model_results",
    "cpu_model_names",
    "cpu_model_benchmarks",
    "cpu_model_details",
)


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded means, standard deviations, extremes and upload range per processor."""
    return statistics.score_stats(read_input(spark, data_dir, "cpu_model_results"))


SCORE_STATS_SQL = """
SELECT cpu_model_id, count(*) AS data_count,
       avg(COLUMNS('.*_core_score')) AS "mean_\\0",
       stddev_pop(COLUMNS('.*_core_score')) AS "stddev_\\0",
       max(single_core_score) AS max_single_core_score,
       min(multi_core_score) AS min_multi_core_score,
       min(uploaded) AS min_uploaded, max(uploaded) AS max_uploaded,
       max(cpu_result_id) AS max_result_id
FROM cpu_model_results GROUP BY cpu_model_id
"""


def score_medians_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each processor's exact median scores without interpolation."""
    return distributions.compute_exact_medians(
        read_input(spark, data_dir, "cpu_model_results")
    )


SCORE_MEDIANS_EXACT_SQL = """
SELECT cpu_model_id,
       count(single_core_score) AS single_count, count(multi_core_score) AS multi_count,
       quantile_disc(COLUMNS('.*_core_score'), 0.5) AS "median_\\0"
FROM cpu_model_results GROUP BY cpu_model_id
"""


def rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each processor's runs by single-core score and by multi-core score."""
    return statistics.rank_scores(read_input(spark, data_dir, "cpu_model_results"))


RANK_SCORES_SQL = """
SELECT cpu_model_id, single_rank,
       row_number() OVER (PARTITION BY cpu_model_id ORDER BY multi_core_score NULLS FIRST,
                          cpu_result_id NULLS FIRST, single_rank) AS multi_rank,
       count(*) OVER (PARTITION BY cpu_model_id) AS group_size,
       cpu_result_id, single_core_score, multi_core_score
FROM (
    SELECT *, row_number() OVER (PARTITION BY cpu_model_id ORDER BY single_core_score NULLS FIRST,
                                 cpu_result_id NULLS FIRST, multi_core_score NULLS FIRST)
              AS single_rank
    FROM cpu_model_results
)
"""


def trimmed_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean scores per processor, excluding the lowest and highest run on either score."""
    return statistics.compute_trimmed_means(
        read_input(spark, data_dir, "cpu_model_results")
    )


TRIMMED_MEANS_SQL = f"""
SELECT cpu_model_id, count(*) AS data_count, count(*) FILTER (kept) AS kept_count,
       avg(COLUMNS('.*_core_score')) FILTER (kept) AS "trimmed_mean_\\0"
FROM (
    SELECT *, NOT list_has_any([single_rank, multi_rank], [1, group_size]) AS kept
    FROM ({RANK_SCORES_SQL})
)
WHERE cpu_model_id IS NOT NULL
GROUP BY cpu_model_id
"""


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-processor report of measured and published scores, organized by codename."""
    return report.score_report(*read_inputs(spark, data_dir, *_REPORT_INPUTS))


def score_report_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score report with exact medians so that the output is deterministic."""
    return report.score_report(
        *read_inputs(spark, data_dir, *_REPORT_INPUTS), exact=True
    )


SCORE_REPORT_EXACT_SQL = f"""
SELECT cpu_model_id, cpu_codename, cpu_model,
       round(COLUMNS('^median_')::DOUBLE), round(COLUMNS('^benchmark_')::DOUBLE),
       round(COLUMNS('^mean_')), round(COLUMNS('^trimmed_mean_')),
       round(COLUMNS('^m(ax|in)_.*_score')::DOUBLE), round(round(COLUMNS('^stddev_'), 6)),
       max_uploaded, min_uploaded, data_count
FROM (
    SELECT s.*, median_single_core_score, median_multi_core_score,
           trimmed_mean_single_core_score, trimmed_mean_multi_core_score, cpu_model,
           single_core_score AS benchmark_single_core_score,
           multi_core_score AS benchmark_multi_core_score,
           (SELECT max(cpu_codename) FROM cpu_model_details WHERE cpu_model_id = s.cpu_model_id)
               AS cpu_codename
    FROM ({SCORE_STATS_SQL}) s
    LEFT JOIN ({TRIMMED_MEANS_SQL}) USING (cpu_model_id)
    LEFT JOIN (SELECT DISTINCT * FROM cpu_model_names) USING (cpu_model_id)
    LEFT JOIN cpu_model_benchmarks USING (cpu_model)
    JOIN ({SCORE_MEDIANS_EXACT_SQL}) m ON m.cpu_model_id IS NOT DISTINCT FROM s.cpu_model_id
)
"""


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find throttled or inflated runs whose scores are extreme outliers for their processor."""
    return distributions.find_score_outliers(
        read_input(spark, data_dir, "cpu_model_results")
    )


SCORE_OUTLIERS_SQL = """
WITH scores AS (
    SELECT cpu_model_id, cpu_result_id, unnest(['single', 'multi']) AS score_kind,
           unnest([single_core_score, multi_core_score]) AS score
    FROM cpu_model_results
), quartiles AS (
    SELECT cpu_model_id, score_kind,
           list(score ORDER BY score)[(count(*) + 3) // 4] AS q1,
           list(score ORDER BY score)[(3 * count(*) + 3) // 4] AS q3
    FROM scores WHERE score IS NOT NULL GROUP BY cpu_model_id, score_kind
)
SELECT scores.*, q1, q3, CASE WHEN score < q1 THEN 'low' ELSE 'high' END AS side
FROM scores JOIN quartiles USING (cpu_model_id, score_kind)
WHERE score NOT BETWEEN q1 - 3 * (q3::HUGEINT - q1) AND q3 + 3 * (q3::HUGEINT - q1)
"""


def sigma_clipped_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust single-core mean per processor using iterative sigma clipping."""
    return distributions.compute_sigma_clipped_means(
        read_input(spark, data_dir, "cpu_model_results")
    )


SIGMA_CLIPPED_MEANS_SQL = """
WITH RECURSIVE passes AS (
    SELECT cpu_model_id, count(*) AS score_count, 0 AS pass,
           list(single_core_score::HUGEINT) AS kept
    FROM cpu_model_results
    WHERE cpu_model_id IS NOT NULL AND single_core_score IS NOT NULL
    GROUP BY cpu_model_id
    UNION ALL
    SELECT cpu_model_id, score_count, pass + 1, near
    FROM (
        SELECT *, [x FOR x IN kept IF (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)] AS near
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([x * x FOR x IN kept]) AS q
              FROM passes)
    )
    WHERE pass < 10 AND len(near) < n
)
SELECT cpu_model_id, score_count, len(kept) AS kept_count, pass AS rounds,
       list_avg(kept) AS clipped_mean, list_stddev_pop(kept) AS clipped_stddev
FROM passes
QUALIFY pass = max(pass) OVER (PARTITION BY cpu_model_id)
"""


def refresh_stats_incrementally(
    spark: SparkSession, data_dir: str, since: TimestampLike = "2025-11-01"
) -> DataFrame:
    """Store a summary of older results, merge in uploads from ``since`` onward and return it."""
    results_df = read_input(spark, data_dir, "cpu_model_results")
    uploaded = F.col("uploaded")
    cutoff = timestamp_literal(since)
    warehouse = Warehouse.in_scratch(spark)
    base_df = results_df.where(uploaded.isNull() | (uploaded < cutoff))
    increment_df = results_df.where(uploaded >= cutoff)
    summaries.merge_increment(warehouse, base_df, "base")
    summaries.merge_increment(
        warehouse, increment_df, f"since-{as_datetime(since):%Y-%m-%d}"
    )
    return summaries.read_score_summary(warehouse)


REFRESH_STATS_INCREMENTALLY_SQL = """
SELECT cpu_model_id, count(*) AS data_count,
       avg(COLUMNS('.*_core_score')) AS "mean_\\0",
       stddev_pop(COLUMNS('.*_core_score')) AS "stddev_\\0",
       max(uploaded) AS max_uploaded,
       CASE count(*) FILTER (uploaded >= TIMESTAMP '2025-11-01')
           WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated'
       END AS change_kind
FROM cpu_model_results GROUP BY cpu_model_id
"""
