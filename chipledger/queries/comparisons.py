"""Compare scores across generations, platforms, months, systems and the published ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chipledger.operators import comparisons, families, neighbours
from chipledger.sources.inputs import read_input, read_inputs


def generation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model and run counts, mean scores and the fastest processor per chip generation."""
    tables = read_inputs(spark, data_dir, "cpu_model_results", "cpu_model_details")
    return comparisons.build_generation_report(*tables)


GENERATION_REPORT_SQL = """
SELECT cpu_codename, count(DISTINCT cpu_model_id) AS model_count, count(*) AS data_count,
       avg(COLUMNS('.*_core_score')) AS "mean_\\0", min(uploaded) AS first_uploaded,
       first(cpu_model_id ORDER BY speed DESC, cpu_model_id) FILTER (speed IS NOT NULL)
           AS best_model_id
FROM (
    SELECT *, sum(single_core_score) OVER model / count(single_core_score) OVER model AS speed,
           (SELECT max(cpu_codename) FROM cpu_model_details WHERE cpu_model_id = r.cpu_model_id)
               AS cpu_codename
    FROM cpu_model_results r WHERE cpu_model_id IS NOT NULL
    WINDOW model AS (PARTITION BY cpu_model_id)
)
GROUP BY cpu_codename
"""


def platform_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each processor's mean scores per operating system with its overall mean."""
    return comparisons.build_platform_score_report(
        read_input(spark, data_dir, "cpu_model_results")
    )


PLATFORM_SCORE_REPORT_SQL = """
WITH overall AS (
    SELECT cpu_model_id, count(*) AS runs,
           avg(single_core_score) AS single, avg(multi_core_score) AS multi
    FROM cpu_model_results GROUP BY cpu_model_id
)
SELECT cpu_model_id, platform, count(*) AS data_count, count(*) / runs AS run_share,
       avg(COLUMNS('.*_core_score')) AS "mean_\\0",
       avg(single_core_score) / nullif(single, 0) AS single_ratio,
       avg(multi_core_score) / nullif(multi, 0) AS multi_ratio
FROM cpu_model_results JOIN overall USING (cpu_model_id)
GROUP BY cpu_model_id, platform, runs, single, multi
"""


def monthly_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly upload counts and mean scores for each processor."""
    return comparisons.compute_monthly_score_trend(
        read_input(spark, data_dir, "cpu_model_results")
    )


MONTHLY_SCORE_TREND_SQL = """
WITH runs AS (
    SELECT *, date_trunc('month', uploaded)::DATE AS upload_month FROM cpu_model_results
    WHERE cpu_model_id IS NOT NULL AND uploaded IS NOT NULL
), months AS (
    SELECT cpu_model_id, upload_month, count(*) AS data_count,
           (sum(count(*)) OVER so_far)::BIGINT AS running_count,
           avg(COLUMNS('.*_core_score')) AS "mean_\\0",
           sum(sum(single_core_score)) OVER so_far / sum(count(single_core_score)) OVER so_far
               AS running_mean_single
    FROM runs GROUP BY cpu_model_id, upload_month
    WINDOW so_far AS (PARTITION BY cpu_model_id ORDER BY upload_month)
)
SELECT m.*, m.mean_single_core_score / nullif(p.mean_single_core_score, 0) AS single_vs_previous
FROM months m LEFT JOIN months p
  ON p.cpu_model_id = m.cpu_model_id AND p.upload_month + INTERVAL 1 MONTH = m.upload_month
"""


def ranking_vs_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published score with the runs that users uploaded."""
    table_names = "cpu_model_benchmarks", "cpu_model_names", "cpu_model_results"
    return comparisons.compare_ranking_to_measured(
        *read_inputs(spark, data_dir, *table_names)
    )


RANKING_VS_MEASURED_SQL = """
SELECT b.cpu_model, count(r.cpu_model_id) AS data_count,
       avg(r.single_core_score) / nullif(b.single_core_score, 0) AS single_ratio,
       avg((r.single_core_score >= b.single_core_score)::INTEGER) AS single_reached,
       avg(r.multi_core_score) / nullif(b.multi_core_score, 0) AS multi_ratio,
       avg((r.multi_core_score >= b.multi_core_score)::INTEGER) AS multi_reached
FROM cpu_model_benchmarks b
LEFT JOIN (SELECT DISTINCT * FROM cpu_model_names) n USING (cpu_model)
LEFT JOIN cpu_model_results r ON r.cpu_model_id = n.cpu_model_id
GROUP BY b.cpu_model, b.single_core_score, b.multi_core_score
"""


def top_systems_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five systems for each processor, ranked by best multi-core score."""
    tables = read_inputs(spark, data_dir, "cpu_model_results", "system_names")
    return comparisons.get_top_systems_per_model(*tables)


TOP_SYSTEMS_PER_MODEL_SQL = """
SELECT cpu_model_id,
       (row_number() OVER (PARTITION BY cpu_model_id ORDER BY best_score DESC, system_id))::INTEGER
           AS place,
       system_id, (SELECT max(system) FROM system_names WHERE system_id = s.system_id) AS system,
       best_score, run_count
FROM (
    SELECT cpu_model_id, system_id, max(multi_core_score) AS best_score, count(*) AS run_count
    FROM (SELECT DISTINCT * FROM cpu_model_results)
    WHERE cpu_model_id IS NOT NULL AND system_id IS NOT NULL AND multi_core_score IS NOT NULL
    GROUP BY cpu_model_id, system_id
) s
QUALIFY place <= 5
"""


def system_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the manufacturer and product family from each system's free-text name."""
    return families.infer_system_families(read_input(spark, data_dir, "system_names"))


def group_system_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores by manufacturer and product family, and compare with processor baselines."""
    results = read_input(spark, data_dir, "cpu_model_results")
    return families.aggregate_family_scores(system_families(spark, data_dir), results)


def similar_processors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each processor's five nearest neighbours by median scores."""
    return neighbours.find_similar_processors(
        read_input(spark, data_dir, "cpu_model_results")
    )
