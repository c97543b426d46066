"""Select documents that resemble a target distribution using importance resampling.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). Unigrams and
bigrams are hashed into buckets. One bag-of-n-grams model is fitted to the target texts and one to
the whole raw corpus; a document's weight is its likelihood ratio. Taking the top ``k`` log weights
after adding Gumbel noise draws a weighted sample of size ``k`` without replacement.

A single raw model misses sparse defects: the clean words of a long text outweigh a few toxic ones.
Raw text can therefore be modelled as a mixture of the corpus model and one model per *fault* type,
such as toxicity. A document gets a low weight if any component fits it better than the target does.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix64
from chipledger.llm.batches import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    map_texts,
)
from chipledger.llm.corpus import select_ids_and_texts
from chipledger.llm.words import classify, hash_words, word_ranges
from chipledger.llm.workspace import Workspace
from chipledger.operators.numbering import number_rows

_UNIFORM_BITS = 52


class TrainingExamples(NamedTuple):
    """Target examples, examples of each fault, and each fault's prior odds against the target."""

    target: DataFrame
    faults: list[DataFrame]
    fault_odds: list[float]


def fit_log_ratios(
    target: DataFrame,
    raw: DataFrame,
    faults: Sequence[DataFrame] = (),
    *,
    bucket_bits: int = 18,
    pseudo_count: float = 4,
    min_lift: float = 8,
) -> np.ndarray:
    """Compute per-bucket log probability ratios of ``target`` to the raw and fault models.

    The result has one row for ``raw``, followed by one per DataFrame in ``faults``. The full text
    of every input row is used. Case and punctuation runs are included as features because they are
    strong quality signals. An empty target falls back to the raw model, and an empty fault
    DataFrame to the target model, so the corresponding rows are all zeros.

    Args:
        bucket_bits: Use ``2**bucket_bits`` hash buckets, which bounds the model size.
        pseudo_count: Additive smoothing applied to both a bucket's target count and its expected
            count under the raw model, so a small target does not over-penalise unseen words.
        min_lift: Each fault model is the target model, boosted in buckets whose lift in the fault
            examples exceeds this threshold. Noise from the other buckets would mask that signal.
    """
    if not 1 <= bucket_bits <= 24 or pseudo_count <= 0 or min_lift < 1:
        raise ValueError(
            "need 1 <= bucket_bits <= 24, a positive pseudo_count and min_lift >= 1"
        )
    target_counts, raw_counts = (
        _count_features(df, bucket_bits) for df in (target, raw)
    )
    raw_model = (raw_counts + 1) / (raw_counts.sum() + len(raw_counts))
    target_lifts = _normalise_lifts(
        _compute_lifts(target_counts, raw_model, pseudo_count), raw_model
    )
    target_model = raw_model * target_lifts

    log_ratios = [np.log(target_lifts)]
    for fault_docs in faults:
        lifts = _compute_lifts(
            _count_features(fault_docs, bucket_bits), target_model, 1
        )
        log_ratios.append(
            -np.log(
                _normalise_lifts(np.where(lifts > min_lift, lifts, 1), target_model)
            )
        )
    return np.array(log_ratios)


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    fault_odds: Sequence[float] = (),
    *,
    share: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Score every row with the models from :func:`fit_log_ratios` and sample by Gumbel top-k.

    The noise is derived from a hash of ``seed``, ``doc_id`` and ``text``, so sampling is
    deterministic across reruns and task retries. Null or empty text has log weight 0. Rows are
    scored independently, so null and duplicate ids are preserved; duplicate rows tie and get
    consecutive ranks. Other columns are ignored, and empty input returns no rows.

    Args:
        fault_odds: For each fault, the ratio of documents with that fault to fault-free documents.
        share: Fraction of rows to select, rounded to the nearest row. By default, the sample size
            is the number of rows with ``fault_risk`` below 0.5, or all rows if there are no faults.

    Returns:
        One row per input row: ``doc_id``, ``n_features``, ``log_weight``, ``fault_risk`` (the
        probability of a fault), ``sample_key`` (log weight plus noise), ``rank`` (1 for the largest
        key) and ``selected``.
    """
    log_ratios = np.atleast_2d(log_ratios)
    if share is not None and not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    if len(fault_odds) != len(log_ratios) - 1 or min(fault_odds, default=1) <= 0:
        raise ValueError("need positive odds for each fault of log_ratios")
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    bucket_bits = log_ratios.shape[1].bit_length() - 1
    log_odds = np.log([1, *fault_odds])[:, None]

    def score_batch(batch: pa.RecordBatch, texts: RaggedArray) -> Columns:
        buckets, offsets = features = _hash_features(texts, bucket_bits)
        # Posterior log odds of each mixture component against the target.
        posterior = log_odds - [
            RaggedArray(ratios.take(buckets), offsets).sums()
            for ratios in broadcast_ratios.value
        ]
        log_weights = np.logaddexp.reduce(log_odds) - np.logaddexp.reduce(posterior)
        risks = 1 - np.exp(-np.logaddexp.reduce(posterior[1:], initial=0))
        return (
            batch["doc_id"],
            features.lengths,
            log_weights,
            risks,
            log_weights + batch["noise"].to_numpy(),
        )

    uniform_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _UNIFORM_BITS
    )
    noise = -F.log(-F.log((uniform_hash + 0.5) / 2**_UNIFORM_BITS))
    schema = "doc_id long, n_features long, log_weight double, fault_risk double, sample_key double"
    size_expr = (
        F.count_if(F.col("fault_risk") < 0.5) if share is None else share * F.count("*")
    )
    with Workspace(docs.sparkSession) as work:
        scored = work.save(
            map_texts(
                select_ids_and_texts(docs, noise.alias("noise")), score_batch, schema
            )
        )
        sample_size = math.floor(scored.agg(size_expr).first()[0] + 0.5)
        ranked = number_rows(scored, [F.desc("sample_key"), "doc_id"], "rank")
    return ranked.withColumn("selected", F.col("rank") <= sample_size)


def labelled_examples(
    docs: DataFrame, labels: DataFrame, *, max_docs: int = 200_000
) -> TrainingExamples:
    """Split labelled documents into target (good, non-toxic), low-quality and good-but-toxic sets.

    Labels containing nulls are dropped, the rest are deduplicated, and faults with no labels are
    omitted. At most ``max_docs`` ids per class are sampled by hash, which bounds the broadcast
    join; no text is shuffled. Odds are computed from all labels, before sampling.
    """
    valid_labels = labels.select("doc_id", "quality", "toxic").dropna().distinct()
    is_good = F.col("quality") == 1
    is_non_toxic = F.col("toxic") == 0
    is_target = is_good & is_non_toxic
    fault_conditions = [~is_good, is_good & ~is_non_toxic]
    target_count, *fault_counts = valid_labels.agg(
        *map(F.count_if, [is_target, *fault_conditions])
    ).first()

    def sample_docs(condition: Column) -> DataFrame:
        ids = (
            valid_labels.where(condition)
            .select("doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
        )
        return docs.join(F.broadcast(ids.limit(max_docs)), "doc_id", "left_semi")

    return TrainingExamples(
        sample_docs(is_target),
        [
            sample_docs(condition)
            for condition, count in zip(fault_conditions, fault_counts)
            if count
        ],
        [count / max(target_count, 1) for count in fault_counts if count],
    )


def _compute_lifts(
    counts: np.ndarray, model: np.ndarray, pseudo_count: float
) -> np.ndarray:
    """Return the smoothed ratio of observed to expected counts for each bucket."""
    return (counts + pseudo_count) / (counts.sum() * model + pseudo_count)


def _normalise_lifts(lifts: np.ndarray, model: np.ndarray) -> np.ndarray:
    """Scale the lifts so that ``model * lifts`` sums to 1."""
    return lifts / np.average(lifts, weights=model)


def _hash_features(texts: RaggedArray, bucket_bits: int) -> RaggedArray:
    """Return two buckets per word of each text: its unigram and its bigram with the prior word."""
    words = hash_words(texts, *word_ranges(classify(texts), signs=True))
    prev_hashes = np.roll(words.values, 1)
    prev_hashes[words.offsets[:-1][words.lengths > 0]] = 0
    hashes = np.column_stack(
        [words.values, mix64(prev_hashes * GOLDEN_GAMMA + words.values)]
    ).ravel()
    return RaggedArray((hashes >> (64 - bucket_bits)).view(np.int64), 2 * words.offsets)


def _count_features(docs: DataFrame, bucket_bits: int) -> np.ndarray:
    count_partition = functools.partial(_count_partition, bucket_bits)
    partial_counts = map_batches(
        select_ids_and_texts(docs).select("text"),
        count_partition,
        "bucket int, features long",
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("features").alias("features"))
        .toArrow()
    )
    counts = np.zeros(1 << bucket_bits)
    counts[totals["bucket"].to_numpy()] = totals["features"].to_numpy()
    return counts


def _count_partition(bucket_bits: int, batches: Batches) -> Iterator[Columns]:
    counts = np.zeros(1 << bucket_bits, np.int64)
    for chunk in split_batches(batches, "text"):
        features = _hash_features(RaggedArray.of_bytes(chunk["text"]), bucket_bits)
        counts += np.bincount(features.values, minlength=len(counts))
    buckets = np.flatnonzero(counts)
    yield buckets, counts[buckets]
