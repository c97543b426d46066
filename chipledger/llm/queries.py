"""Queries that apply each corpus operator to the full ``documents`` table in a data directory.

The SQL constants are the equivalent DuckDB queries, for operators that can be expressed in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.llm import importance
from chipledger.llm.corpus import read_table
from chipledger.llm.decontamination import find_contamination
from chipledger.llm.language_id import (
    identify_languages,
    is_held_out,
    fit_language_models,
)
from chipledger.llm.line_dedup import dedup_lines
from chipledger.llm.minhash import MinHashConfig, near_duplicates
from chipledger.llm.packing import pack_documents
from chipledger.llm.sentence_dedup import dedup_sentence_spans
from chipledger.llm.suffix_dedup import remove_repeated_bytes
from chipledger.llm.token_counts import length_histogram
from chipledger.llm.tokenizer import load_encoder


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document stats."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the placement of each piece."""
    pieces = pack_documents(
        _read_texts(spark, data_dir), load_encoder(spark), capacity=2048, end_id=1
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a Jaccard similarity threshold of 0.8 on word bigrams."""
    return near_duplicates(
        _read_texts(spark, data_dir), MinHashConfig(shingle_words=2, threshold=0.8)
    )


MINHASH_NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(CASE WHEN len(words) < 2 THEN words
        ELSE list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]) END
    ) AS shingle
    FROM worded
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 80 * (a.n_shingles + b.n_shingles - n_shared)
), reached AS (
    SELECT doc_id, doc_id AS node FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = node
)
SELECT doc_id, n_shingles, min(node) AS component_id, doc_id = min(node) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document counts by token length, with cumulative corpus totals up to each length."""
    return length_histogram(_read_texts(spark, data_dir), load_encoder(spark))


def cross_parsing_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models fitted on a labeled 80% training split."""
    docs = read_table(spark, data_dir, "documents")
    models = fit_language_models(docs.where(~is_held_out()))
    predictions = identify_languages(docs.select("doc_id", "text"), models)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    return _with_removed_bytes(dedup_lines(_read_texts_with_size(spark, data_dir)))


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate sentence spans, keeping the first occurrence of each."""
    return _with_removed_bytes(
        dedup_sentence_spans(_read_texts_with_size(spark, data_dir))
    )


def template_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ``benchmark`` items contained in each document."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents weighted by their similarity to the high-quality examples in ``labels``.

    The sample size is the estimated number of documents that are neither low-quality nor toxic.
    """
    docs = _read_texts(spark, data_dir)
    target, negative_examples, odds = importance.labelled_examples(
        docs, read_table(spark, data_dir, "labels")
    )
    return importance.resample(
        docs, importance.fit_log_ratios(target, docs, negative_examples), odds
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_texts_with_size(spark: SparkSession, data_dir: str) -> DataFrame:
    num_bytes = F.zeroifnull(F.octet_length(F.make_valid_utf8("text")))
    return _read_texts(spark, data_dir).withColumn("n_bytes", num_bytes.cast("long"))


def _with_removed_bytes(deduplicated: DataFrame) -> DataFrame:
    removed_bytes = (F.col("n_bytes") - F.octet_length("text")).alias("n_removed")
    return deduplicated.select(
        "doc_id", "n_bytes", removed_bytes, "removed_spans", "text"
    )
