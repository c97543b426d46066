"""Validate ranking crawls, merge their two sections, and build the history of published scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chipledger.extraction.ranking import (
    MULTI_CORE,
    SINGLE_CORE,
    ranking_rows,
    has_invalid_scores,
)
from chipledger.operators.joins import lookup
from chipledger.operators.numbering import number_rows
from chipledger.schemas import SCORE_COLUMNS


def validate_crawls(parsed_pages: DataFrame) -> DataFrame:
    """Return ``pages``, ``broken_pages``, ``ranking_rows`` and ``is_sound`` per ranking crawl.

    A crawl with an invalid page or without rows is incomplete and must not overwrite stored scores.
    ``parsed_pages`` is read twice, so it should be materialized.
    """
    page_counts = parsed_pages.groupBy("crawl_id").agg(
        F.count("*").alias("pages"),
        F.count_if(has_invalid_scores()).alias("broken_pages"),
    )
    row_counts = (
        ranking_rows(parsed_pages)
        .groupBy("crawl_id")
        .agg(F.count("*").alias("ranking_rows"))
    )
    return (
        page_counts.join(row_counts, "crawl_id", "left")
        .fillna({"ranking_rows": 0})
        .withColumn(
            "is_sound", (F.col("broken_pages") == 0) & (F.col("ranking_rows") > 0)
        )
    )


def merge_sections(rankings: DataFrame) -> DataFrame:
    """Return one row per crawl and name with both scores, keeping each section's last duplicate.

    Frequency and cores come from the single-core row whenever there is one, even if they are null.
    """

    def last_row_in(section: str) -> Column:
        sort_key = F.when(F.col("section") == section, F.struct("page_id", "pos"))
        return F.max_by(F.struct("frequency", "cores", "score"), sort_key)

    specs = F.coalesce("single", "multi")
    return (
        rankings.groupBy("crawl_id", "cpu_model")
        .agg(
            last_row_in(SINGLE_CORE).alias("single"),
            last_row_in(MULTI_CORE).alias("multi"),
        )
        .select(
            "crawl_id",
            "cpu_model",
            specs.frequency.alias("frequency"),
            specs.cores.alias("cores"),
            *(
                F.col(kind).score.alias(column)
                for kind, column in SCORE_COLUMNS.items()
            ),
        )
    )


def ranking_history(parsed_pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each name's scores across consecutive valid crawls.

    Each interval runs from ``from_crawl_id`` (inclusive) to ``until_crawl_id`` (exclusive), which
    is null when ``is_current`` is true. ``parsed_pages`` should be materialized.
    """
    step = F.col("step")
    valid_crawls = validate_crawls(parsed_pages).where("is_sound").select("crawl_id")
    crawls = number_rows(valid_crawls, ["crawl_id"], "step")
    next_crawls = crawls.select(
        (step - 1).alias("step"), F.col("crawl_id").alias("until_crawl_id")
    )

    group_cols = ["cpu_model", *SCORE_COLUMNS.values()]
    # Gaps and islands: step minus row number is constant across consecutive crawls.
    island_id = step - F.row_number().over(Window.partitionBy(group_cols).orderBy(step))
    intervals = (
        lookup(merge_sections(ranking_rows(parsed_pages)), crawls, "crawl_id", "inner")
        .withColumn("stretch", island_id)
        .groupBy(*group_cols, "stretch")
        .agg(F.min("crawl_id").alias("from_crawl_id"), F.max(step).alias("step"))
    )
    return lookup(intervals, next_crawls, "step").select(
        "cpu_model",
        "from_crawl_id",
        "until_crawl_id",
        F.col("until_crawl_id").isNull().alias("is_current"),
        *SCORE_COLUMNS.values(),
    )
