"""A per-processor summary that is updated incrementally, without rescanning earlier runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chipledger.operators.statistics import MODEL_KEY, high_watermark_aggs
from chipledger.schemas import LONG, SCORE_COLUMNS, TEXT, TIME, struct

# Per score: the count, the sum, and the sum of squared deviations from the mean.
_MOMENTS_SCHEMA = struct(n=LONG, total=DoubleType(), scatter=DoubleType())
SUMMARY_SCHEMA = struct(
    cpu_model_id=LONG,
    data_count=LONG,
    single=_MOMENTS_SCHEMA,
    multi=_MOMENTS_SCHEMA,
    max_uploaded=TIME,
    max_result_id=LONG,
    change_kind=TEXT,
)


def merge_into_summary(
    summary: DataFrame, results: DataFrame, key: str = MODEL_KEY
) -> DataFrame:
    """Merge ``results`` into the summary, recording how each row changed in ``change_kind``."""
    batch_summary = results.groupBy(key).agg(
        F.count("*").alias("data_count"),
        *(
            _aggregate_moments(F.col(column)).alias(kind)
            for kind, column in SCORE_COLUMNS.items()
        ),
        *high_watermark_aggs(),
    )

    def old_and_new(name: str) -> tuple[Column, Column]:
        return F.col(f"old.{name}"), F.col(f"new.{name}")

    old_id, new_id = old_and_new(key)
    old_count, new_count = old_and_new("data_count")
    change_kind = F.when(old_count.isNull(), "inserted").when(
        new_count.isNull(), "unchanged"
    )
    return (
        summary.alias("old")
        .join(batch_summary.alias("new"), old_id.eqNullSafe(new_id), "full")
        .select(
            F.coalesce(old_id, new_id).alias(key),
            _null_safe_sum(old_count, new_count).alias("data_count"),
            *(_merge_moments(*old_and_new(kind)).alias(kind) for kind in SCORE_COLUMNS),
            *(
                F.greatest(*old_and_new(name)).alias(name)
                for name in ("max_uploaded", "max_result_id")
            ),
            change_kind.otherwise("updated").alias("change_kind"),
        )
    )


def finalize_summary(summary: DataFrame, key: str = MODEL_KEY) -> DataFrame:
    """Convert the summary's running moments to means and population standard deviations."""
    moments = {column: F.col(kind) for kind, column in SCORE_COLUMNS.items()}
    return summary.select(
        key,
        "data_count",
        *(
            F.try_divide(m.total, m.n).alias(f"mean_{name}")
            for name, m in moments.items()
        ),
        *(
            F.sqrt(F.try_divide(m.scatter, m.n)).alias(f"stddev_{name}")
            for name, m in moments.items()
        ),
        "max_uploaded",
        "max_result_id",
        "change_kind",
    )


def _aggregate_moments(score: Column) -> Column:
    return F.struct(
        F.count(score).alias("n"),
        F.sum(score.cast("double")).alias("total"),
        (F.var_pop(score) * F.count(score)).alias("scatter"),
    )


def _merge_moments(old: Column, new: Column) -> Column:
    """Merge moments with the Chan-Golub-LeVeque update, numerically stable for large means."""
    count = _null_safe_sum(old.n, new.n)
    delta = F.try_divide(new.total, new.n) - F.try_divide(old.total, old.n)
    correction = F.try_divide(delta * delta * old.n * new.n, count)
    return F.struct(
        count.alias("n"),
        _null_safe_sum(old.total, new.total).alias("total"),
        _null_safe_sum(old.scatter, new.scatter, correction).alias("scatter"),
    )


def _null_safe_sum(*terms: Column) -> Column:
    return sum(F.zeroifnull(term) for term in terms)
