"""High watermarks for incremental loads: each processor's cutoff and each search's last page.

Watermarks are tracked per processor. Spark's streaming watermark is global, and would drop the
runs of processors that are rarely benchmarked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.extraction.search import SEARCH_KEYS
from chipledger.functions.dates import TimestampLike, default_lookback
from chipledger.operators.joins import lookup
from chipledger.operators.numbering import number_rows

# Default lookback window for a processor with no dated result.
LOOKBACK_DAYS = 30
# Generic names that cover many different chips and are not worth searching.
CATCH_ALL_NAMES = ("ARM",)
MODELS_PER_COMMIT = 250


def compute_model_watermarks(
    model_names: DataFrame,
    results: DataFrame,
    as_of: TimestampLike,
    *,
    excluded: Sequence[str] = CATCH_ALL_NAMES,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the watermark from which to collect runs for each registered model id and name.

    This is the latest upload time. If there is none, it falls back to ``lookback_days`` before
    ``as_of`` and ``is_default`` is set.
    """
    name = F.col("cpu_model")
    latest_upload = F.col("latest")
    uploads = results.groupBy("cpu_model_id").agg(F.max("uploaded").alias("latest"))
    return (
        model_names.where(name.isNotNull() & ~name.isin(*excluded))
        .distinct()
        .join(uploads, "cpu_model_id", "left")
        .select(
            "cpu_model_id",
            "cpu_model",
            default_lookback(latest_upload, as_of, lookback_days).alias(
                "last_uploaded"
            ),
            latest_upload.isNull().alias("is_default"),
        )
    )


def build_worklist(
    watermarks: DataFrame, offset: int = 0, models_per_commit: int = MODELS_PER_COMMIT
) -> DataFrame:
    """List the processors to search in id order, starting at the zero-based ``offset``.

    ``flush_group`` is the commit batch number. Positions and batches do not depend on the offset.
    """
    columns = ["cpu_model_id", "cpu_model", "last_uploaded"]
    return (
        number_rows(watermarks.select(columns), columns[:2], "list_position", start=0)
        .where(F.col("list_position") >= offset)
        .select("list_position", *columns)
        .withColumn("flush_group", F.expr(f"list_position div {models_per_commit:d}"))
    )


def compute_search_cutoffs(watermarks: DataFrame) -> DataFrame:
    """Return the ``cutoff`` per ``search_term``: the earliest watermark among the name's ids."""
    search_term = F.col("cpu_model").alias("search_term")
    return watermarks.groupBy(search_term).agg(F.min("last_uploaded").alias("cutoff"))


def flag_rejected_entries(entries: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add the search's ``cutoff`` and a rejection ``reason`` (null if accepted) to each entry.

    The cutoff is joined on the search term, not on the run's processor; search terms without a
    watermark are dropped. A run is rejected if it is older than the cutoff (``too_old``) or its
    date cannot be parsed (``bad_date``). Pages list runs newest first, so the first page with a
    rejected run is the stop page, and the remaining runs on later pages are ``after_stop``.

    ``entries`` is read twice, so it should be materialized.
    """
    entry_dates = entries.select(*SEARCH_KEYS, "page", "date_text", "uploaded")
    stop_pages = (
        lookup(entry_dates, compute_search_cutoffs(watermarks), "search_term", "inner")
        .groupBy(*SEARCH_KEYS, "cutoff")
        .agg(
            F.min(F.when(_rejection_reason().isNotNull(), F.col("page"))).alias(
                "stop_page"
            )
        )
    )
    after_stop = F.when(F.col("page") > F.col("stop_page"), "after_stop")
    joined = lookup(entries, stop_pages, SEARCH_KEYS, "inner")
    return joined.withColumn(
        "reason", F.coalesce(_rejection_reason(), after_stop)
    ).drop("stop_page")


def filter_by_watermark(entries: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return the entries accepted for an incremental load; see :func:`flag_rejected_entries`."""
    return (
        flag_rejected_entries(entries, watermarks)
        .where(F.col("reason").isNull())
        .drop("reason")
    )


def find_missed_late_results(
    entries: DataFrame, watermarks: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the listed runs that are not stored and that every search rejects, with the reason.

    Each run's details come from its first entry by page and position.
    """
    entry_details = F.struct("search_term", "cpu_model", "uploaded", "cutoff", "reason")
    always_rejected = (
        flag_rejected_entries(entries, watermarks)
        .where(F.col("cpu_result_id").isNotNull())
        .groupBy("cpu_result_id")
        .agg(
            F.min_by(entry_details, F.struct("page_id", "pos")).alias("first"),
            F.bool_and(F.col("reason").isNotNull()).alias("always_cut"),
        )
        .where("always_cut")
        .select("cpu_result_id", "first.*")
    )
    min_listed_id = entries.select(F.min("cpu_result_id")).scalar()
    stored_ids = results.select("cpu_result_id").where(
        F.col("cpu_result_id") >= min_listed_id
    )
    return always_rejected.join(stored_ids.distinct(), "cpu_result_id", "left_anti")


def _rejection_reason() -> Column:
    uploaded = F.col("uploaded")
    is_unparseable = F.col("date_text").isNotNull() & uploaded.isNull()
    return F.when(is_unparseable, "bad_date").when(
        uploaded < F.col("cutoff"), "too_old"
    )
