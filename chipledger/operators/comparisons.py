"""Score comparisons across generations, platforms, months, systems and the published ranking.

Each report first aggregates the runs to counts and sums, so rollups and window functions only
process a few rows per processor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chipledger.functions.dates import month_start
from chipledger.operators.details import get_model_codenames
from chipledger.operators.dimensions import SYSTEMS
from chipledger.operators.group_sums import fits_in_window, with_group_sums
from chipledger.operators.joins import lookup
from chipledger.operators.statistics import MODEL_KEY, MULTI
from chipledger.schemas import SCORE_COLUMNS


def build_generation_report(results: DataFrame, details: DataFrame) -> DataFrame:
    """Return model and run counts, mean scores and the best single-core model per codename."""
    model_totals = (
        results.dropna(subset=MODEL_KEY)
        .groupBy(MODEL_KEY)
        .agg(*sum_count_aggs(), F.min("uploaded").alias("first_uploaded"))
    )
    mean_single = mean("single")
    sort_key = F.when(mean_single.isNotNull(), F.struct(-mean_single, MODEL_KEY))
    return (
        model_totals.join(get_model_codenames(details), MODEL_KEY, "left")
        .groupBy("cpu_codename")
        .agg(
            F.count("*").alias("model_count"),
            F.sum("data_count").alias("data_count"),
            *(
                pooled_mean(kind).alias(f"mean_{column}")
                for kind, column in SCORE_COLUMNS.items()
            ),
            F.min("first_uploaded").alias("first_uploaded"),
            F.min_by(MODEL_KEY, sort_key).alias("best_model_id"),
        )
    )


def build_platform_score_report(results: DataFrame) -> DataFrame:
    """Return each processor's run share, mean scores and ratios to its overall means by platform."""
    platform_totals = (
        results.dropna(subset=MODEL_KEY)
        .groupBy(MODEL_KEY, "platform")
        .agg(*sum_count_aggs())
    )
    sum_terms = {
        f"all_{name}": F.col(name)
        for name in platform_totals.drop(MODEL_KEY, "platform").columns
    }
    by_window = fits_in_window(results, "platform")
    return with_group_sums(
        platform_totals, sum_terms, key=MODEL_KEY, by_window=by_window
    ).select(
        MODEL_KEY,
        "platform",
        "data_count",
        (F.col("data_count") / F.col("all_data_count")).alias("run_share"),
        *(mean(kind).alias(f"mean_{column}") for kind, column in SCORE_COLUMNS.items()),
        *(
            F.try_divide(mean(kind), mean(f"all_{kind}")).alias(f"{kind}_ratio")
            for kind in SCORE_COLUMNS
        ),
    )


def compute_monthly_score_trend(results: DataFrame) -> DataFrame:
    """Return counts, means, running metrics and monthly change per processor and upload month."""
    month = F.col("upload_month")
    month_window = Window.partitionBy(MODEL_KEY).orderBy(month)
    is_consecutive = F.lag(month).over(month_window) == F.add_months(month, -1)
    previous_mean = F.when(is_consecutive, F.lag(mean("single")).over(month_window))
    return (
        results.dropna(subset=[MODEL_KEY, "uploaded"])
        .groupBy(MODEL_KEY, month_start(F.col("uploaded")).alias("upload_month"))
        .agg(*sum_count_aggs())
        .select(
            MODEL_KEY,
            month,
            "data_count",
            F.sum("data_count").over(month_window).alias("running_count"),
            *(
                mean(kind).alias(f"mean_{column}")
                for kind, column in SCORE_COLUMNS.items()
            ),
            pooled_mean("single", month_window).alias("running_mean_single"),
            F.try_divide(mean("single"), previous_mean).alias("single_vs_previous"),
        )
    )


def compare_ranking_to_measured(
    benchmarks: DataFrame, model_names: DataFrame, results: DataFrame
) -> DataFrame:
    """Compare measured scores to the published score of each ranked model name.

    Returns the ratio of the measured mean to the published score, and the fraction of runs that
    meet or exceed that score.
    """
    published = benchmarks.select(
        "cpu_model",
        *(
            F.col(column).alias(f"{kind}_published")
            for kind, column in SCORE_COLUMNS.items()
        ),
    )
    published_with_ids = model_names.distinct().join(published, "cpu_model")
    reached_counts = [
        F.count_if(F.col(column) >= F.col(f"{kind}_published")).alias(f"{kind}_reached")
        for kind, column in SCORE_COLUMNS.items()
    ]
    measured = (
        lookup(
            results.select(MODEL_KEY, *SCORE_COLUMNS.values()),
            published_with_ids,
            MODEL_KEY,
            "inner",
        )
        .groupBy("cpu_model")
        .agg(*sum_count_aggs(), *reached_counts)
    )

    metrics = []
    for kind in SCORE_COLUMNS:
        published_score = F.col(f"{kind}_published")
        reached_share = F.try_divide(f"{kind}_reached", f"{kind}_count")
        metrics.append(F.try_divide(mean(kind), published_score).alias(f"{kind}_ratio"))
        metrics.append(
            F.when(published_score.isNotNull(), reached_share).alias(f"{kind}_reached")
        )
    return published.join(measured, "cpu_model", "left").select(
        "cpu_model", F.coalesce("data_count", F.lit(0)).alias("data_count"), *metrics
    )


def get_top_systems_per_model(
    results: DataFrame, system_names: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` systems for each processor, ranked by best multi-core score.

    Spark applies the limit within each partition before the window's shuffle, so even a processor
    measured in millions of systems shuffles only ``top_n`` rows per partition.
    """
    rank_window = Window.partitionBy(MODEL_KEY).orderBy(
        F.desc("best_score"), "system_id"
    )
    top_systems = (
        results.dropna(subset=[MODEL_KEY, "system_id", MULTI])
        .distinct()
        .groupBy(MODEL_KEY, "system_id")
        .agg(F.max(MULTI).alias("best_score"), F.count("*").alias("run_count"))
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
    )
    with_names = lookup(
        top_systems, SYSTEMS.name_per_id(system_names), "system_id", skewed_like=results
    )
    return with_names.select(
        MODEL_KEY, "place", "system_id", "system", "best_score", "run_count"
    )


def sum_count_aggs() -> list[Column]:
    """Return aggregates for the row count and each score's ``<kind>_sum`` and ``<kind>_count``."""
    return [
        F.count("*").alias("data_count"),
        *(
            F.sum(F.col(name).cast("double")).alias(f"{kind}_sum")
            for kind, name in SCORE_COLUMNS.items()
        ),
        *(F.count(name).alias(f"{kind}_count") for kind, name in SCORE_COLUMNS.items()),
    ]


def mean(kind: str) -> Column:
    """Compute the mean score from one row aggregated with :func:`sum_count_aggs`."""
    return F.try_divide(f"{kind}_sum", f"{kind}_count")


def pooled_mean(kind: str, window: WindowSpec | None = None) -> Column:
    """Compute the pooled mean score over a group or window of :func:`sum_count_aggs` rows."""
    sums = [F.sum(f"{kind}_sum"), F.sum(f"{kind}_count")]
    return F.try_divide(
        *(sums if window is None else [agg.over(window) for agg in sums])
    )
