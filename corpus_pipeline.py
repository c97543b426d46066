"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the ``documents`` columns and ignore any extra ones. Every stage returns an
empty table for empty input. Other edge cases follow the rules of :mod:`chipledger.llm`: from the
second stage on, rows with a null id are dropped and the rest are deduplicated by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.llm.corpus import DOCUMENT_COLUMNS, deduplicate_by_id, read_table
from chipledger.llm.decontamination import find_contamination
from chipledger.llm.language_id import (
    identify_languages,
    is_held_out,
    fit_language_models,
)
from chipledger.llm.line_dedup import dedup_lines
from chipledger.llm.minhash import MinHashConfig, near_duplicates
from chipledger.llm.packing import pack_documents
from chipledger.llm.tokenizer import load_encoder
from chipledger.llm.workspace import Workspace, broadcast_if_small

# A text's language is unknown if both its score and its fit are below these thresholds. The fit
# threshold corresponds to a mean phrase length of 2.5 bytes, which a mix of two known languages exceeds.
MIN_LANGUAGE_SCORE = 0.1
MIN_LANGUAGE_FIT = 0.6


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter to documents in known languages and set ``lang`` to the dominant language.

    Texts that are null or contain no letters are dropped. If no language model can be fitted from
    the labels, the remaining documents cannot be classified and are returned unchanged.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    language_models = fit_language_models(docs.where(~is_held_out()))
    if not language_models:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    is_known_language = (F.col("score") >= MIN_LANGUAGE_SCORE) | (
        F.col("fit") >= MIN_LANGUAGE_FIT
    )
    classified_df = identify_languages(docs, language_models).where(is_known_language)
    return classified_df.withColumn("lang", F.col("lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line, drop blank documents and recompute ``n_chars``."""
    deduplicated_df = dedup_lines(docs.select(*DOCUMENT_COLUMNS)).where(
        F.col("text").rlike(r"\S")
    )
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are always kept."""
    clusters_df = near_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.8))
    return _exclude_rejected(docs, clusters_df.where(~F.col("kept")))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    contamination_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return _exclude_rejected(docs, contamination_df.where("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences. Return one row per chunk with its token ids."""
    chunks_df = pack_documents(docs, load_encoder(spark), capacity=2048, end_id=1)
    return chunks_df.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next.

    Stage outputs are written under ``spark.checkpoint.dir``. Only the final one is retained.
    """
    with Workspace(spark) as workspace:
        source_df = docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES:
            previous_df, docs = docs, workspace.save(stage(spark, docs, sf_dir))
            if previous_df is not source_df:
                workspace.discard(previous_df)
        return workspace.keep(docs)


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    deduplicated_df = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    return deduplicated_df.join(
        broadcast_if_small(rejected_df.select("doc_id")), "doc_id", "left_anti"
    )
