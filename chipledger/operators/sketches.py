"""Approximate aggregations on bounded-size sketches, for when exact ones need too large a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.functions.dates import month_start
from chipledger.operators.dimensions import SYSTEMS
from chipledger.operators.statistics import MODEL_KEY, SINGLE
from chipledger.schemas import SCORE_COLUMNS

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000

# A rank error of about 0.3%, using at most about 20 kB per KLL sketch.
_QUANTILE_SKETCH_SIZE = 800
# 2^14 HyperLogLog registers: a standard error of 0.8%, and nearly exact at low cardinality.
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch that tracks m items has an error of at most 2.63 / m of the row count.
_TRACKED_PER_FREQUENT_ITEM = 12
_MERGE_BUCKETS = 512


def estimate_score_percentiles(
    results: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return the count and approximate percentiles per processor and score kind.

    Each ``p<N>`` column holds an observed score, without interpolation.
    """
    quantiles = [p / 100 for p in percentiles]
    aggs_per_kind = [
        F.struct(
            F.lit(kind).alias("score_kind"),
            F.count(column).alias("score_count"),
            F.percentile_approx(column, quantiles, PERCENTILE_ACCURACY).alias("found"),
        )
        for kind, column in SCORE_COLUMNS.items()
    ]
    return (
        results.groupBy(MODEL_KEY)
        .agg(F.array(aggs_per_kind).alias("kinds"))
        .select(MODEL_KEY, F.inline("kinds"))
        .where(F.col("score_count") > 0)
        .withColumns({f"p{p}": F.col("found")[i] for i, p in enumerate(percentiles)})
        .drop("found")
    )


def build_monthly_summaries(results: DataFrame) -> DataFrame:
    """Build a mergeable summary of single-core scores per processor and upload month."""
    return (
        results.dropna(subset=[MODEL_KEY, "uploaded", SINGLE])
        .groupBy(MODEL_KEY, month_start(F.col("uploaded")).alias("upload_month"))
        .agg(
            F.count("*").alias("score_count"),
            F.min(SINGLE).alias("min_score"),
            F.max(SINGLE).alias("max_score"),
            F.kll_sketch_agg_bigint(SINGLE, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )


def merge_monthly_summaries(
    summaries: DataFrame,
    *periods: Column,
    first_month: date = date.min,
    last_month: date = date.max,
) -> DataFrame:
    """Merge the output of :func:`build_monthly_summaries` per processor and optional ``periods``.

    A month bound may be any date in that month. Only ``median_score`` is approximate.
    """
    merged_sketch = F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    start, end = (
        F.lit(day.isoformat()).cast("date") for day in (first_month, last_month)
    )
    return (
        summaries.where(F.col("upload_month").between(month_start(start), end))
        .groupBy(MODEL_KEY, *periods)
        .agg(
            F.count("*").cast("int").alias("month_count"),
            F.sum("score_count").alias("score_count"),
            F.min("min_score").alias("min_score"),
            F.max("max_score").alias("max_score"),
            F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(0.5))
            .cast("double")
            .alias("median_score"),
        )
    )


def estimate_distinct_systems(results: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct system count per processor."""
    estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("system_id", _DISTINCT_SKETCH_BITS)
    )
    return results.groupBy(MODEL_KEY).agg(
        F.count("*").alias("data_count"),
        F.least(estimate, F.count("system_id")).alias("system_count"),
    )


def find_frequent_systems(
    results: DataFrame, system_names: DataFrame, k: int = 1000
) -> DataFrame:
    """Return the heavy hitters: systems with at least ``1 / k`` of the runs that have a system id.

    Uses frequent-items sketches in a single scan. The error in ``run_count`` is under a quarter of
    the threshold, so no heavy hitter is missed and no system below half the threshold is returned.
    """
    max_tracked = _TRACKED_PER_FREQUENT_ITEM * k
    sketch_sql = f"approx_top_k_accumulate(system_id, {max_tracked:d})"
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked:d}), {2 * k:d})"
    frequent = (
        results.select("system_id")
        .dropna()
        # Merge sketches in two stages, so that no task receives one from every file.
        .withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(F.expr(sketch_sql).alias("sketch"), F.count("*").alias("runs"))
        # Grouping by a constant returns no row for empty input, where Spark's merge would fail.
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_sql).alias("leaders"), F.sum("runs").alias("runs"))
        .select("runs", F.inline("leaders").alias("system_id", "run_count"))
        .where(F.col("run_count") >= F.col("runs") * (0.75 / k))
    )
    # There are at most 2 * k candidates, so broadcast them to filter the names without a shuffle.
    frequent_names = system_names.join(F.broadcast(frequent), "system_id", "left_semi")
    enriched = frequent.join(SYSTEMS.name_per_id(frequent_names), "system_id", "left")
    return enriched.select("system_id", "system", "run_count")
