"""Build the per-processor score report and format it as a sheet of strings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, TimestampNTZType

from chipledger.functions.dates import (
    TimestampLike,
    timestamp_literal,
    format_timestamp,
    format_timestamp_with_offset,
)
from chipledger.operators.details import get_model_codenames
from chipledger.operators.distributions import compute_exact_medians
from chipledger.operators.sketches import PERCENTILE_ACCURACY
from chipledger.operators.statistics import (
    MODEL_KEY,
    aggregate_with_trimmed_means,
    min_max_aggs,
    mean_stddev_aggs,
)
from chipledger.schemas import SCORE_COLUMNS

# Report columns in published order, mapped to their display headers.
LABELS = {
    "cpu_codename": "Generation",
    "cpu_model": "Processor name",
    "median_single_core_score": "Single core (Median)",
    "median_multi_core_score": "Multi core (Median)",
    "benchmark_single_core_score": "Single core (Ranking)",
    "benchmark_multi_core_score": "Multi core (Ranking)",
    "mean_single_core_score": "Single core (Mean)",
    "mean_multi_core_score": "Multi core (Mean)",
    "trimmed_mean_single_core_score": "Single core (Mean excl. max/min)",
    "trimmed_mean_multi_core_score": "Multi core (Mean excl. max/min)",
    "max_single_core_score": "Max for single core",
    "min_multi_core_score": "Min for Multi core",
    "stddev_single_core_score": "Std for Single core",
    "stddev_multi_core_score": "Std for Multi core",
    "max_uploaded": "The latest upload",
    "min_uploaded": "The earliest upload",
    "data_count": "Data count",
}
TIMESTAMP_LABEL = "Last Update"
TIMESTAMP_UTC_OFFSET = "+08:00"


def score_report(
    results: DataFrame,
    model_names: DataFrame,
    benchmarks: DataFrame,
    details: DataFrame,
    *,
    exact: bool = False,
) -> DataFrame:
    """Return one row per stored name of each model id with results, sorted by codename descending.

    The results are scanned once and shuffled after partial aggregation, so the joins see one row
    per processor. Scores are rounded to whole numbers, half away from zero. Runs with a null model
    id form one row, which has no codename and no trimmed means.

    Args:
        exact: Compute exact medians, at the cost of a second scan. Otherwise medians are
            approximate, with a rank error of at most 0.1%.
    """
    aggs = [*mean_stddev_aggs(), *min_max_aggs()]
    if exact:
        stats = aggregate_with_trimmed_means(results, *aggs)
        medians = compute_exact_medians(results).withColumnRenamed(
            MODEL_KEY, "median_of"
        )
        stats = stats.join(medians, F.col(MODEL_KEY).eqNullSafe(F.col("median_of")))
    else:
        medians = [
            F.percentile_approx(score, 0.5, PERCENTILE_ACCURACY).alias(
                f"median_{score}"
            )
            for score in SCORE_COLUMNS.values()
        ]
        stats = aggregate_with_trimmed_means(results, *aggs, *medians)

    benchmark_scores = benchmarks.select(
        "cpu_model",
        *(F.col(score).alias(f"benchmark_{score}") for score in SCORE_COLUMNS.values()),
    )
    return (
        stats.join(get_model_codenames(details), MODEL_KEY, "left")
        .join(model_names.distinct(), MODEL_KEY, "left")
        .join(benchmark_scores, "cpu_model", "left")
        .select(
            MODEL_KEY, *(_format_report_column(name).alias(name) for name in LABELS)
        )
        # Sorting samples its input first; an exchange keeps it from merging the sketches twice.
        .hint("rebalance", MODEL_KEY)
        .orderBy(F.desc_nulls_last("cpu_codename"), "cpu_model", MODEL_KEY)
    )


def format_as_sheet(report: DataFrame, labels: Mapping[str, str] = LABELS) -> DataFrame:
    """Format the columns in ``labels`` as strings under their headers; nulls become empty cells."""
    cells = [
        F.coalesce(_format_cell(report.schema[name]), F.lit("")).alias(label)
        for name, label in labels.items()
    ]
    return report.select(cells)


def build_timestamp_sheet(
    spark: SparkSession, as_of: TimestampLike, utc_offset: str = TIMESTAMP_UTC_OFFSET
) -> DataFrame:
    """Build a single-cell sheet with the report timestamp in the readers' time zone."""
    timestamp = format_timestamp_with_offset(timestamp_literal(as_of), utc_offset)
    return spark.range(1, numPartitions=1).select(timestamp.alias(TIMESTAMP_LABEL))


def _format_report_column(name: str) -> Column:
    value = F.col(name)
    if not name.endswith("_score"):
        return value
    if name.startswith("stddev_"):
        # Floating-point error can put an exact .5 slightly lower, where it would round down.
        value = F.round(value, 6)
    if name.startswith("trimmed_mean_"):
        value = F.when(F.col(MODEL_KEY).isNotNull(), value)
    return F.round(value.cast("double"))


def _format_cell(field: StructField) -> Column:
    value = F.col(field.name)
    if field.dataType == TimestampNTZType():
        return format_timestamp(value)
    if field.dataType == DoubleType():
        # Casting a double directly to string uses scientific notation from 1e7 upwards.
        value = value.cast("decimal(38,1)")
    return value.cast("string")


def diff_sheets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two sheet versions: row counts, run counts and ``change_kind`` per ``cpu_model``.

    Row order is ignored. So are the medians, which are approximate and can vary on the same data.
    """
    compare_cols = [name for name in LABELS if not name.startswith("median_")]
    is_before = F.col("is_first")
    row_counts = (
        before.select(*compare_cols, F.lit(True).alias("is_first"))
        .union(after.select(*compare_cols, F.lit(False)))
        .groupBy(compare_cols)
        .agg(
            F.count_if(is_before).alias("before"), F.count_if(~is_before).alias("after")
        )
    )
    change_kind = (
        F.when(F.sum("before") == 0, "added")
        .when(F.sum("after") == 0, "removed")
        .when(F.bool_and(F.col("before") == F.col("after")), "unchanged")
        .otherwise("changed")
    )
    run_count = F.col("data_count").cast("long")
    versions = ("before", "after")
    return row_counts.groupBy("cpu_model").agg(
        *(F.sum(version).alias(f"rows_{version}") for version in versions),
        *(
            F.sum(run_count * F.col(version)).alias(f"runs_{version}")
            for version in versions
        ),
        change_kind.alias("change_kind"),
    )
