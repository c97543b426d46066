"""Queries that fit statistical and ML models to the benchmark results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chipledger.learning import codenames, multi_core, platform_effects, tiers
from chipledger.sources.inputs import read_input, read_inputs
from chipledger.sources.scratch import materialize, create_scratch_folder
from chipledger.sources.tables import Table


def platform_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each processor's single-core score, controlling for platform effects."""
    results_df = read_input(spark, data_dir, "cpu_model_results")
    return platform_effects.platform_adjusted_scores(results_df)


PLATFORM_ADJUSTED_SCORES_SQL = """
WITH RECURSIVE fit AS (
    SELECT 0 AS pass, cpu_model_id, platform, ln(single_core_score) AS y,
           0::DOUBLE AS model_effect, 0::DOUBLE AS platform_effect
    FROM cpu_model_results
    WHERE cpu_model_id IS NOT NULL AND platform IS NOT NULL AND single_core_score > 0
    UNION ALL
    SELECT pass + 1, cpu_model_id, platform, y, own, avg(y - own) OVER (PARTITION BY platform)
    FROM (SELECT *, avg(y - platform_effect) OVER (PARTITION BY cpu_model_id) AS own
          FROM fit WHERE pass < 10)
)
SELECT cpu_model_id, platform, count(*) AS run_count,
       exp(max(model_effect)) AS adjusted_score, exp(max(platform_effect)) AS platform_factor
FROM fit WHERE pass = 10 GROUP BY cpu_model_id, platform
"""


def predict_multi_core_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a multi-core score for each distinct run, for imputing missing scores."""
    runs_df = materialize(
        multi_core.split_runs(read_input(spark, data_dir, "cpu_model_results"))
    )
    model = multi_core.train_multi_core_model(
        runs_df, create_scratch_folder(spark, "multi-core-model")
    )
    return model.predict(runs_df)


def performance_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster processors into five performance tiers by their measured scores."""
    centroids_table = Table(spark, create_scratch_folder(spark, "tier-centres"))
    return tiers.performance_tiers(
        read_input(spark, data_dir, "cpu_model_results"), centroids_table
    )


def predict_missing_codenames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a codename for each named processor, for report rows that lack one."""
    table_names = "cpu_model_names", "cpu_model_details", "cpu_model_results"
    features_df = materialize(
        codenames.build_model_features(*read_inputs(spark, data_dir, *table_names))
    )
    model = codenames.train_codename_model(
        features_df, create_scratch_folder(spark, "codename-model")
    )
    return model.predict(features_df).drop("log_speed")
