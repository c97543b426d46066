"""Exact statistics that require a processor's full score distribution.

They are computed from a histogram with one row per distinct score. Scores are integers in a
limited range, so a processor with billions of runs has only thousands of histogram rows, and a
window over them is cheap. Cardinality is checked at runtime: with too many distinct scores, each
statistic falls back to a slower but still exact method that keeps every group distributed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chipledger.operators.group_sums import fits_in_window, with_group_sums
from chipledger.operators.joins import lookup
from chipledger.operators.statistics import EXACT_DECIMAL_TYPE, MODEL_KEY, SINGLE
from chipledger.schemas import SCORE_COLUMNS
from chipledger.sources.scratch import materialize

_GROUP_KEYS = [MODEL_KEY, "score_kind"]


def compute_exact_quantiles(
    results: DataFrame, fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Compute exact score quantiles for each processor.

    The output has ``<kind>_count``, and ``<name>_<score column>`` for each named fraction. Uses the
    nearest-rank method without interpolation: of ``n`` non-null scores in ascending order, the
    quantile is the one at rank ``ceil(fraction * n)``.
    """
    score_columns = [
        F.col(column).alias(kind) for kind, column in SCORE_COLUMNS.items()
    ]
    scores = results.unpivot(MODEL_KEY, score_columns, "score_kind", "score")
    histogram = scores.groupBy(*_GROUP_KEYS, "score").agg(
        F.count("score").alias("runs")
    )
    if not fits_in_window(scores, "score"):
        for low_bits in (48, 32, 16):
            histogram = _coarsen_histogram(
                materialize(histogram), fractions.values(), low_bits
            )

    def max_for_kind(kind: str, value: Column) -> Column:
        return F.max(F.when(F.col("score_kind") == kind, value))

    return (
        # Repartition once so the window and the following aggregation share a shuffle.
        _with_cumulative_counts(histogram.repartition(MODEL_KEY))
        .groupBy(MODEL_KEY)
        .agg(
            *(
                max_for_kind(kind, F.col("total")).alias(f"{kind}_count")
                for kind in SCORE_COLUMNS
            ),
            *(
                max_for_kind(
                    kind, F.when(_contains_quantile(fraction), F.col("score"))
                ).alias(f"{name}_{column}")
                for name, fraction in fractions.items()
                for kind, column in SCORE_COLUMNS.items()
            ),
        )
    )


def compute_exact_medians(results: DataFrame) -> DataFrame:
    """Compute each processor's lower medians, e.g. 20 for the scores 10, 20, 30 and 40."""
    return compute_exact_quantiles(results, {"median": Fraction(1, 2)})


def find_score_outliers(results: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return one row per run and score more than ``iqr_multiplier`` IQRs below Q1 or above Q3."""
    runs = results.where(F.col(MODEL_KEY).isNotNull()).select(
        MODEL_KEY, "cpu_result_id", *SCORE_COLUMNS.values()
    )
    quartiles = compute_exact_quantiles(
        runs, {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    )
    score_structs = [
        F.struct(
            F.lit(kind).alias("score_kind"),
            F.col(column).alias("score"),
            F.col(f"q1_{column}").alias("q1"),
            F.col(f"q3_{column}").alias("q3"),
        )
        for kind, column in SCORE_COLUMNS.items()
    ]
    score = F.col("score")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3.cast(EXACT_DECIMAL_TYPE) - q1)
    is_low = (score < q1) & (score < q1 - margin)
    is_high = (score > q3) & (score > q3 + margin)
    return (
        lookup(runs, quartiles, MODEL_KEY, "inner")
        .select(MODEL_KEY, "cpu_result_id", F.inline(F.array(score_structs)))
        .withColumn("side", F.when(is_low, "low").when(is_high, "high"))
        .where(F.col("side").isNotNull())
    )


def compute_sigma_clipped_means(
    results: DataFrame, sigmas: float = 3, max_passes: int = 10
) -> DataFrame:
    """Compute the sigma-clipped single-core mean and standard deviation for each processor.

    Each pass removes scores strictly more than ``sigmas`` population standard deviations from the
    mean of the remaining scores. The ``rounds`` column counts the passes that removed any. When
    window functions are used, all passes share one shuffle.
    """
    scores = results.select(MODEL_KEY, SINGLE).dropna()
    add_sums = partial(
        with_group_sums, key=MODEL_KEY, by_window=fits_in_window(scores, SINGLE)
    )
    score = F.col(SINGLE).cast("double")
    weight, count, total, scaled_sq_dev_sum = map(
        F.col, ("kept", "count", "total", "gaps")
    )
    # Scaling the deviation from the mean by the count gives an integer, which is exact as a double.
    scaled_sq_dev = F.pow(count * score - total, 2)
    # The tolerance prevents rounding error in large sums from clipping a score exactly at the limit.
    is_outlier = (weight > 0) & (
        count * scaled_sq_dev > scaled_sq_dev_sum * (sigmas**2 * (1 + 1e-13))
    )
    mean_terms = {"count": weight, "total": weight * score}
    variance_terms = {"gaps": weight * scaled_sq_dev}

    histogram = scores.groupBy(MODEL_KEY, SINGLE).agg(
        F.count("*").alias("runs"),
        F.count("*").alias("kept"),
        F.lit(0).alias("removed_in"),
    )
    for pass_number in range(1, max_passes + 1):
        with_stats = add_sums(add_sums(histogram, mean_terms), variance_terms)
        histogram = with_stats.withColumns(
            {
                "kept": F.when(is_outlier, 0).otherwise(weight),
                "removed_in": F.when(is_outlier, pass_number).otherwise(
                    F.col("removed_in")
                ),
            }
        ).select(histogram.columns)

    retained_count = F.sum(weight)
    return (
        add_sums(histogram, mean_terms)
        .groupBy(MODEL_KEY)
        .agg(
            F.sum("runs").alias("score_count"),
            retained_count.alias("kept_count"),
            F.max("removed_in").alias("rounds"),
            F.try_divide(F.sum(weight * score), retained_count).alias("clipped_mean"),
            F.sqrt(
                F.try_divide(F.sum(weight * scaled_sq_dev), F.pow(retained_count, 3))
            ).alias("clipped_stddev"),
        )
    )


def _with_cumulative_counts(histogram: DataFrame) -> DataFrame:
    """Add the cumulative run count in score order (``reached``) and the group's ``total``."""
    group_window = Window.partitionBy(_GROUP_KEYS).orderBy("score")
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_count = F.sum("runs")
    return histogram.withColumns(
        {
            "reached": run_count.over(cumulative_window),
            "total": run_count.over(full_window),
        }
    )


def _contains_quantile(fraction: Fraction) -> Column:
    """Return whether a row from :func:`_with_cumulative_counts` contains the quantile's rank."""
    numerator, denominator = fraction.as_integer_ratio()
    rank_sql = f"(total * {numerator} + {denominator - 1}) div {denominator}"
    return F.expr(f"{rank_sql} BETWEEN reached - runs + 1 AND reached")


def _coarsen_histogram(
    histogram: DataFrame, fractions: Iterable[Fraction], low_bits: int
) -> DataFrame:
    """Merge scores that differ only in their low bits into one bin, unless it contains a quantile.

    Quantile ranks are preserved. Processing 16 bits at a time, most significant first, limits each
    window partition to 65,536 rows per quantile and step.
    """
    bin_start = F.shiftleft(F.shiftright("score", low_bits), low_bits)
    bins = histogram.groupBy(*_GROUP_KEYS, bin_start.alias("score")).agg(
        F.sum("runs").alias("runs")
    )
    quantile_bins = (
        _with_cumulative_counts(bins)
        .withColumn(
            "needed",
            F.array_contains(F.array(*map(_contains_quantile, fractions)), True),
        )
        .where("needed")
        .select(*_GROUP_KEYS, F.col("score").alias("block"), "needed")
    )
    return (
        lookup(
            histogram.withColumn("block", bin_start),
            quantile_bins,
            [*_GROUP_KEYS, "block"],
        )
        .groupBy(*_GROUP_KEYS, F.expr("if(needed, score, block) AS score"))
        .agg(F.sum("runs").alias("runs"))
    )
