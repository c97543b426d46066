"""Exact corpus token statistics, computed from a single histogram of document lengths."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chipledger.llm.arrays import RaggedArray
from chipledger.llm.batches import Columns, map_texts
from chipledger.llm.corpus import select_ids_and_texts
from chipledger.llm.tokenizer import Encoder
from chipledger.llm.workspace import Workspace

# Lengths are below 2**31, so there are at most 2**15 blocks, of at most 2**16 lengths each.
_BLOCK_BITS = 16


def length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Count documents by token length, with cumulative sums in descending length order.

    Every row is counted, including duplicates and regardless of id. Null or empty text has zero
    tokens. Other columns are ignored, and empty input returns no rows.

    Returns:
        The output of :func:`with_suffix_sums`, with one row per distinct length.
    """

    def count_tokens(batch: pa.RecordBatch, _texts: RaggedArray) -> Columns:
        return [[len(encoder.encode(text)) for text in batch["text"].to_pylist()]]

    lengths = map_texts(
        select_ids_and_texts(docs).select("text"), count_tokens, "n_tokens long"
    )
    with Workspace(docs.sparkSession) as workspace:
        counts = workspace.keep(
            lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
        )
    return with_suffix_sums(counts)


def with_suffix_sums(counts: DataFrame) -> DataFrame:
    """Add cumulative statistics to a histogram of ``n_tokens`` and ``n_docs``.

    ``longer_docs`` and ``longer_tokens`` count the documents above each length and their tokens.
    ``truncated_tokens`` is the corpus size with that length as the context limit. ``quantile`` is
    the fraction of documents at or below it. Every row carries ``total_docs`` and ``total_tokens``.
    """
    bucketed = counts.select(
        "n_tokens",
        "n_docs",
        (F.col("n_tokens") * F.col("n_docs")).alias("tokens"),
        F.shiftright("n_tokens", _BLOCK_BITS).alias("block"),
    )
    block_window = Window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_window = (
        Window.partitionBy("block")
        .orderBy(F.desc("n_tokens"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {"docs": F.sum("n_docs"), "tokens": F.sum("tokens")}
    block_totals = bucketed.groupBy("block").agg(
        *(
            F.sum(expr).over(block_window).alias(f"later_{name}")
            for name, expr in sums.items()
        ),
        *(
            F.sum(expr).over(Window.partitionBy()).alias(f"total_{n}")
            for n, expr in sums.items()
        ),
    )
    suffix_sums = {
        name: F.zeroifnull(expr.over(row_window)) + F.zeroifnull(f"later_{name}")
        for name, expr in sums.items()
    }
    truncated = (
        F.col("total_tokens")
        - suffix_sums["tokens"]
        + F.col("n_tokens") * suffix_sums["docs"]
    )
    return bucketed.join(F.broadcast(block_totals), "block").select(
        "n_tokens",
        "n_docs",
        suffix_sums["docs"].alias("longer_docs"),
        suffix_sums["tokens"].alias("longer_tokens"),
        truncated.alias("truncated_tokens"),
        ((F.col("total_docs") - suffix_sums["docs"]) / F.col("total_docs")).alias(
            "quantile"
        ),
        "total_docs",
        "total_tokens",
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share``, return the smallest ``n_tokens`` covering that fraction of documents."""
    decimal_probs = F.array(
        *(F.lit(Decimal(str(p))).cast("decimal(13, 12)") for p in probabilities)
    )
    cumulative_docs = F.col("total_docs") - F.col("longer_docs")
    return (
        histogram.withColumn("share", F.explode(decimal_probs))
        .where(cumulative_docs >= F.col("share") * F.col("total_docs"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the truncated documents and remaining tokens for each ``context_limit``.

    The counts are ``cut_docs`` and ``truncated_tokens``. Limits need not appear in the histogram.
    """
    limit = F.col("context_limit")
    exceeds_limit = F.col("n_tokens") > limit
    truncated_docs = F.zeroifnull(
        F.max(F.when(exceeds_limit, F.col("longer_docs") + F.col("n_docs")))
    )
    tail_tokens = F.col("longer_tokens") + F.col("n_tokens") * F.col("n_docs")
    untruncated_tokens = F.max("total_tokens") - F.zeroifnull(
        F.max(F.when(exceeds_limit, tail_tokens))
    )
    truncated = untruncated_tokens + limit * truncated_docs
    return (
        histogram.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(truncated_docs.alias("cut_docs"), truncated.alias("truncated_tokens"))
    )
