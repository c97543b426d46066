"""Shared helpers for operators that process document DataFrames."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.llm.workspace import broadcast_if_small
from chipledger.operators.sizes import spread_if_small
from chipledger.sources.storage import PathArgument

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: PathArgument, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``labels`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``.

    Rows with a null id are dropped. For duplicate ids, the row with the lexicographically greatest
    text is kept, with the other columns as tie-breakers. If there are no duplicates, only the ids
    are shuffled.
    """
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        docs_with_id.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1")
    )
    if not duplicate_ids.count():
        return docs_with_id
    row = F.struct("*")
    max_row = F.max_by(row, F.struct("text", row.cast("string"))).alias("row")
    return docs_with_id.groupBy("doc_id").agg(max_row).select("row.*")


def valid_text() -> Column:
    """Return ``text``, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a small table that has too few input files to use all cores."""
    has_enough_files = (
        len(docs.inputFiles()) >= docs.sparkSession.sparkContext.defaultParallelism
    )
    return docs if has_enough_files else spread_if_small(docs, "doc_id")


def select_ids_and_texts(
    docs: DataFrame, *extra_cols: Column, text: Column | None = None
) -> DataFrame:
    """Select ``doc_id`` as a long and :func:`valid_text` (or ``text``); repartition small input."""
    text = valid_text() if text is None else text.alias("text")
    return repartition_if_small(docs).select(
        F.col("doc_id").cast("long"), text, *extra_cols
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` references it multiple times."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge (``doc_id``, ``start``, ``end``) rows into a ``removed_spans`` array per document.

    Overlapping and adjacent spans are merged and returned in order. With starts and ends sorted
    independently, a merged span ends exactly where the next start exceeds the current end.
    """
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return (
        # Partial aggregation does not shrink lists, and each list is bounded by its document's size.
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list("start")).alias("starts"),
            F.sort_array(F.collect_list("end")).alias("ends"),
        )
        .select("doc_id", merged_starts.alias("start"), merged_ends.alias("end"))
        .select("doc_id", F.arrays_zip("start", "end").alias("removed_spans"))
    )


def attach_spans(docs: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Left-join the saved ``removed_spans`` onto the documents, defaulting to an empty array."""
    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    spans = broadcast_if_small(merged_spans, "removed_spans")
    joined = docs.drop("removed_spans").join(spans, "doc_id", "left")
    return joined.withColumn("removed_spans", F.coalesce("removed_spans", empty_spans))


def remove_spans(text: Column) -> Column:
    """Remove the byte ranges in ``removed_spans`` from ``text`` and return the rest as binary."""
    spans = F.col("removed_spans")

    def extract_retained_segments(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.octet_length(data)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # Casts between string and binary preserve bytes, even if a span splits a multi-byte character.
    return F.array_join(let(text.cast("binary"), extract_retained_segments), "").cast(
        "binary"
    )
