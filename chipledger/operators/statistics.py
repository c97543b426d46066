"""Per-processor score means, standard deviations and ranks. Null model ids form one group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chipledger.operators.group_sums import MAX_WINDOW_ROWS
from chipledger.operators.joins import lookup
from chipledger.operators.numbering import number_rows
from chipledger.schemas import SCORE_COLUMNS

MODEL_KEY = "cpu_model_id"
SINGLE, MULTI = SCORE_COLUMNS.values()

# Sort keys for ranking runs on each score, nulls first.
SINGLE_ORDER = (SINGLE, "cpu_result_id", MULTI)
MULTI_ORDER = (MULTI, "cpu_result_id", SINGLE)

# Sums of 64-bit scores neither overflow nor lose precision in this type.
EXACT_DECIMAL_TYPE = "decimal(38,0)"


def mean_stddev_aggs() -> list[Column]:
    """Return aggregates for row count and each score's mean and population standard deviation."""
    return [
        F.count("*").alias("data_count"),
        *(F.avg(score).alias(f"mean_{score}") for score in SCORE_COLUMNS.values()),
        *(
            F.stddev_pop(score).alias(f"stddev_{score}")
            for score in SCORE_COLUMNS.values()
        ),
    ]


def min_max_aggs() -> list[Column]:
    """Return aggregates for max single-core and min multi-core score, upload range and max run id."""
    return [
        F.max(SINGLE).alias(f"max_{SINGLE}"),
        F.min(MULTI).alias(f"min_{MULTI}"),
        F.min("uploaded").alias("min_uploaded"),
        *high_watermark_aggs(),
    ]


def high_watermark_aggs() -> list[Column]:
    """Return aggregates for the latest upload and the highest run id, computed independently."""
    return [
        F.max("uploaded").alias("max_uploaded"),
        F.max("cpu_result_id").alias("max_result_id"),
    ]


def score_stats(results: DataFrame) -> DataFrame:
    """Return unrounded summary statistics of each processor's scores and upload times."""
    return results.groupBy(MODEL_KEY).agg(*mean_stddev_aggs(), *min_max_aggs())


def aggregate_with_trimmed_means(results: DataFrame, *aggs: Column) -> DataFrame:
    """Compute ``aggs``, ``kept_count`` and ``trimmed_mean_*`` per processor in one aggregation.

    A run that sorts first or last on either score is excluded from both means. To avoid sorting
    each group, the aggregation tracks the sums and the four extreme runs, which are then
    deduplicated and subtracted.
    """
    # A unique row id distinguishes duplicate runs; how ids are assigned does not affect the result.
    with_row_id = results.withColumn("tag", F.monotonically_increasing_id())
    bounds = [
        agg_fn(F.struct(*sort_cols, "tag"))
        for sort_cols in (SINGLE_ORDER, MULTI_ORDER)
        for agg_fn in (F.min, F.max)
    ]
    run_fields = "tag", SINGLE, MULTI
    extremes = [
        F.struct(*(bound[name].alias(name) for name in run_fields)) for bound in bounds
    ]
    totals = {
        f"total_{score}": F.struct(
            F.sum(F.col(score).cast(EXACT_DECIMAL_TYPE)).alias("sum"),
            F.count(score).alias("count"),
        )
        for score in SCORE_COLUMNS.values()
    }

    def trimmed_mean(score: str) -> Column:
        total = F.col(f"total_{score}")
        dropped = F.array_compact(F.col("dropped")[score])
        trimmed_sum = F.aggregate(dropped, total["sum"], lambda acc, x: acc - x)
        return F.try_divide(
            trimmed_sum.cast("double"), total["count"] - F.array_size(dropped)
        )

    return (
        with_row_id.groupBy(MODEL_KEY)
        .agg(
            *aggs,
            F.count("*").alias("kept_count"),
            F.array_distinct(F.array(extremes)).alias("dropped"),
            *(total.alias(name) for name, total in totals.items()),
        )
        .withColumns(
            {
                "kept_count": F.col("kept_count") - F.array_size("dropped"),
                **{
                    f"trimmed_mean_{score}": trimmed_mean(score)
                    for score in SCORE_COLUMNS.values()
                },
            }
        )
        .drop("dropped", *totals)
    )


def compute_trimmed_means(results: DataFrame) -> DataFrame:
    """Return mean scores per non-null model id, excluding the min and max runs on either score."""
    with_model_id = results.where(F.col(MODEL_KEY).isNotNull())
    return aggregate_with_trimmed_means(with_model_id, F.count("*").alias("data_count"))


def rank_scores(
    results: DataFrame, max_window_rows: int = MAX_WINDOW_ROWS
) -> DataFrame:
    """Rank each processor's runs in ascending order on both scores.

    Processors whose runs fit in one task use one shuffle and two windows. Hot keys with more than
    ``max_window_rows`` runs use range partitioning instead; the ranks are the same either way.
    """
    runs = results.select(MODEL_KEY, "cpu_result_id", SINGLE, MULTI)
    group_sizes = runs.groupBy(MODEL_KEY).agg(F.count("*").alias("group_size"))
    hot_keys = group_sizes.where(F.col("group_size") > max_window_rows).select(
        MODEL_KEY
    )
    if hot_keys.isEmpty():
        ranked = _rank_in_windows(runs)
    else:
        regular_runs = lookup(runs, hot_keys, MODEL_KEY, "left_anti", match_nulls=True)
        skewed_runs = lookup(runs, hot_keys, MODEL_KEY, "left_semi", match_nulls=True)
        ranked = _rank_in_windows(regular_runs).unionByName(
            _rank_in_ranges(skewed_runs)
        )
    return ranked.select(
        MODEL_KEY, "single_rank", "multi_rank", "group_size", *runs.columns[1:]
    )


def _rank_in_windows(runs: DataFrame) -> DataFrame:
    model_window = Window.partitionBy(MODEL_KEY)
    single_window = model_window.orderBy(*SINGLE_ORDER)
    full_window = single_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    multi_window = model_window.orderBy(*MULTI_ORDER, "single_rank")
    return runs.select(
        "*",
        F.row_number().over(single_window).cast("long").alias("single_rank"),
        F.count("*").over(full_window).alias("group_size"),
    ).withColumn("multi_rank", F.row_number().over(multi_window).cast("long"))


def _rank_in_ranges(runs: DataFrame) -> DataFrame:
    """Assign global row numbers in each sort order, then subtract each processor's offset."""
    by_single = number_rows(runs, [MODEL_KEY, *SINGLE_ORDER], "single_rank")
    numbered = number_rows(
        by_single, [MODEL_KEY, *MULTI_ORDER, "single_rank"], "multi_rank"
    )
    offsets = numbered.groupBy(MODEL_KEY).agg(
        (F.min("single_rank") - 1).alias("before"), F.count("*").alias("group_size")
    )
    ranks = {
        f"{kind}_rank": F.col(f"{kind}_rank") - F.col("before")
        for kind in SCORE_COLUMNS
    }
    return (
        lookup(numbered, offsets, MODEL_KEY, match_nulls=True)
        .withColumns(ranks)
        .drop("before")
    )
