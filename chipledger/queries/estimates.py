"""Approximate aggregations based on data sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.operators import sketches
from chipledger.plans.summaries import rebuild_monthly_summaries
from chipledger.sources.inputs import read_input, read_inputs
from chipledger.sources.warehouse import Warehouse


def score_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five score percentiles for each processor."""
    return sketches.estimate_score_percentiles(
        read_input(spark, data_dir, "cpu_model_results")
    )


def yearly_medians_from_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each processor's yearly median single-core score from stored monthly summaries."""
    monthly_df = rebuild_monthly_summaries(Warehouse.branch(spark, data_dir)).read()
    return sketches.merge_monthly_summaries(
        monthly_df, F.year("upload_month").alias("upload_year")
    )


def distinct_systems_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct systems each processor was benchmarked in."""
    return sketches.estimate_distinct_systems(
        read_input(spark, data_dir, "cpu_model_results")
    )


def frequent_systems_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find system names, including placeholders, that account for at least 0.1% of uploads."""
    input_dfs = read_inputs(spark, data_dir, "cpu_model_results", "system_names")
    return sketches.find_frequent_systems(*input_dfs)
