"""Adjust processor scores for the effect of the platforms they were benchmarked on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.operators.group_sums import fits_in_window, with_group_sums
from chipledger.operators.joins import lookup
from chipledger.operators.sizes import estimate_cache_partitions
from chipledger.operators.statistics import MODEL_KEY, SINGLE
from chipledger.sources.scratch import materialize


def platform_adjusted_scores(results: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit ``single-core score = adjusted_score * platform_factor`` by alternating least squares.

    Platform effects are initialized to zero. Each iteration sets every processor's effect to the
    mean of its log scores minus their platform effects, then updates platform effects the same way.
    The runs are scanned once; iterations use one aggregated row per (processor, platform) pair.
    """
    if num_iterations < 1:
        raise ValueError("at least one pass is needed")
    pair_stats = materialize(
        results.dropna(subset=[MODEL_KEY, "platform"])
        .where(F.col(SINGLE) > 0)
        .groupBy(MODEL_KEY, "platform")
        .agg(F.count("*").alias("run_count"), F.sum(F.log(SINGLE)).alias("log_sum"))
    )
    use_window = fits_in_window(pair_stats, "platform")
    if use_window:
        # Cache partitioned by processor to avoid reshuffling per iteration; lost blocks are reread.
        by_model = pair_stats.repartition(
            estimate_cache_partitions(pair_stats), MODEL_KEY
        )
        pair_stats = by_model.sortWithinPartitions(MODEL_KEY).persist()

    run_count = F.col("run_count")
    log_sum = F.col("log_sum")
    model_terms = {
        "model_runs": run_count,
        "model_sum": log_sum - run_count * F.col("platform_effect"),
    }
    model_effect = F.col("model_sum") / F.col("model_runs")
    platform_effect = (
        F.sum(log_sum - run_count * model_effect) / F.sum(run_count)
    ).alias("platform_effect")
    try:
        with_effects = pair_stats.withColumn("platform_effect", F.lit(0.0))
        for _ in range(num_iterations):
            fitted = with_group_sums(
                with_effects, model_terms, key=MODEL_KEY, by_window=use_window
            )
            platforms = materialize(fitted.groupBy("platform").agg(platform_effect))
            with_effects = lookup(pair_stats, platforms, "platform")
    finally:
        pair_stats.unpersist()

    return lookup(
        fitted.drop("platform_effect"), platforms, "platform", skewed_like=pair_stats
    ).select(
        MODEL_KEY,
        "platform",
        "run_count",
        F.exp(model_effect).alias("adjusted_score"),
        F.exp("platform_effect").alias("platform_factor"),
    )
