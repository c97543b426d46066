"""Deduplicate passages across a corpus using sliding spans of sentences.

A long passage may start or end mid-sentence, so long sliding *windows* of words are compared too.
Each window's *anchor* is its minimizer: the n-gram of half its length with the smallest hash.
Consecutive windows with the same anchor form a *segment*. Identical windows have identical anchors,
so segments are compared whole and expanded into windows only when distinct segments share an anchor.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.llm.arrays import (
    RaggedArray,
    flag_key_changes,
    hash_ranges,
    mix64,
    concat_ranges,
)
from chipledger.llm.batches import Columns, map_texts
from chipledger.llm.corpus import (
    attach_spans,
    select_ids_and_texts,
    merge_spans,
    deduplicate_by_id,
    valid_text,
    remove_spans,
)
from chipledger.llm.words import SPACE, ClassifiedText, classify, word_ranges
from chipledger.llm.workspace import Workspace, broadcast_if_small

# A terminator ends a sentence if whitespace follows before the next word; a hard break always does.
_SENTENCE_TERMINATORS = ".!?"
_HARD_BREAKS = "\n。！？"
_SPAN_KEYS = ["digest_a", "digest_b"]
_HASHED_SPAN_SCHEMA = (
    "doc_id long, start int, end int, digest_a long, digest_b long, seen boolean"
)
# Different sentences can share a prefix or suffix of fewer words than this by chance.
_FRAGMENT_WORDS = 5
_RUN_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SpanConfig:
    """Length thresholds for the spans to deduplicate. Sentences match on their lowercased words.

    Consecutive sentences qualify if they reach both ``sentences`` sentences and ``min_words`` words
    (a few short sentences can repeat by chance), or if they reach ``enough_words`` words. The spans
    are the shortest qualifying range starting at each sentence and the shortest ending at each, so
    they cover a duplicate passage from its first sentence to its last. Spans can cross line
    boundaries, but not document boundaries.

    Every window of ``passage_words`` words is also a span, regardless of sentence boundaries. If it
    only partly overlaps a sentence, by fewer than five words, that sentence is left intact.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 40
    passage_words: int = 50

    def __post_init__(self) -> None:
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                f"need a sentence and 1 <= min_words <= enough_words: {self}"
            )
        if self.passage_words < 2 * _FRAGMENT_WORDS:
            raise ValueError(f"need passage_words >= {2 * _FRAGMENT_WORDS}: {self}")

    def hash_spans(self, rows: pa.RecordBatch, texts: RaggedArray) -> Columns:
        """Return each span's document id, byte range, 128-bit digest and in-chunk duplicate flag."""
        classified = classify(texts)
        word_starts, word_ends = word_ranges(classified)
        first_word, starts = _sentences(classified, word_starts)
        doc_idx = texts.rows_at(starts)
        ends = np.minimum(
            np.append(starts, len(texts.values))[1:], texts.offsets[doc_idx + 1]
        )
        word_offsets = np.append(first_word, len(word_starts))
        word_hashes = hash_ranges(classified.lowered.values, word_starts, word_ends)
        sentence_hashes = hash_ranges(word_hashes, word_offsets[:-1], word_offsets[1:])

        first, stop = self._runs(word_offsets, doc_idx)
        doc_idx = doc_idx[first]
        digests = [
            hash_ranges(sentence_hashes, first, stop, seed).view(np.int64)
            for seed in (0, 1)
        ]

        doc_ids = rows["doc_id"].to_numpy()[doc_idx]
        doc_starts = texts.offsets[doc_idx]
        is_duplicate = _flag_duplicates(doc_ids, digests)
        return (
            doc_ids,
            starts[first] - doc_starts,
            ends[stop - 1] - doc_starts,
            *digests,
            is_duplicate,
        )

    def _runs(
        self, word_offsets: np.ndarray, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the spans as sorted, half-open ranges of sentence indices."""
        indices = np.arange(len(word_offsets))
        thresholds = (self.min_words, self.enough_words)
        stop_bounds = [
            np.searchsorted(word_offsets, word_offsets + size) for size in thresholds
        ]
        start_bounds = [
            np.searchsorted(word_offsets, word_offsets - size, "right") - 1
            for size in thresholds
        ]
        first = np.append(
            indices, np.clip(indices - self.sentences, *reversed(start_bounds))
        )
        stop = np.append(np.clip(indices + self.sentences, *stop_bounds), indices)
        in_bounds = (first >= 0) & (stop <= len(doc_idx))
        packed_ranges = np.sort(first[in_bounds] * len(indices) + stop[in_bounds])
        first, stop = np.divmod(
            packed_ranges[flag_key_changes(packed_ranges)], len(indices)
        )
        in_one_document = doc_idx[first] == doc_idx[stop - 1]
        return first[in_one_document], stop[in_one_document]


def dedup_sentence_spans(
    docs: DataFrame, config: SpanConfig | None = None
) -> DataFrame:
    """Remove the text covered by any span that duplicates an earlier one.

    Occurrences are ordered by ``doc_id``, then position. Spans are matched against the original
    input, so the first of several identical texts is kept. A sentence is removed with its trailing
    whitespace. A text too short for one span is unchanged, and a null text becomes empty. Null ids,
    duplicate ids and extra columns are handled as described in :mod:`chipledger.llm`; an empty input
    returns no rows.

    Spans are deduplicated within each chunk of a task to limit skew: even a span shared by a third
    of all documents reaches the join only once per chunk.

    Returns:
        The documents, with deduplicated ``text`` and the removed byte ranges in ``removed_spans``.
    """
    docs = deduplicate_by_id(docs)
    config = config or SpanConfig()
    texts = select_ids_and_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        passages = _repeated_passages(texts, config.passage_words, workspace)
        hashed_spans = workspace.save(
            map_texts(texts, config.hash_spans, _HASHED_SPAN_SCHEMA)
        )
        removed_spans = workspace.keep(
            merge_spans(_find_duplicate_spans(hashed_spans, workspace).union(passages))
        )
    return attach_spans(docs, removed_spans).withColumn(
        "text", remove_spans(valid_text()).cast("string")
    )


def _repeated_passages(texts: DataFrame, size: int, workspace: Workspace) -> DataFrame:
    """Return byte ranges covering every window of ``size`` words that duplicates an earlier one."""
    schema = f"{_HASHED_SPAN_SCHEMA}, word int"
    hash_segments = functools.partial(_hash_segments, size)
    segments = workspace.save(
        map_texts(texts, hash_segments, f"{schema}, windows int, anchor long")
    )
    first_in_chunk = segments.where(~F.col("seen"))
    digests_differ = F.min("digest_a") != F.max("digest_a")
    shared_anchors = workspace.save(
        first_in_chunk.groupBy("anchor")
        .agg(digests_differ.alias("differ"))
        .where("differ")
    )
    segments_to_expand = workspace.save(
        first_in_chunk.join(broadcast_if_small(shared_anchors), "anchor")
        .groupBy(_SPAN_KEYS)
        .agg(F.min(F.struct("doc_id", "word", "windows")).alias("first"))
        .groupBy("first.doc_id")
        .agg(F.collect_list("first").alias("stretches"))
    )
    candidate_docs = texts.join(
        broadcast_if_small(segments_to_expand, "stretches"), "doc_id"
    )
    windows = workspace.save(
        map_texts(candidate_docs, functools.partial(_hash_windows, size), schema)
    )
    duplicates = workspace.save(
        _find_duplicate_spans(segments, workspace).union(
            _find_duplicate_spans(windows, workspace)
        )
    )
    workspace.discard(segments, windows)
    return duplicates


def _find_duplicate_spans(hashed_spans: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the byte ranges of duplicate spans, excluding the first occurrence of each."""
    first_in_chunk = hashed_spans.where(~F.col("seen"))
    duplicate_keys = workspace.save(
        first_in_chunk.groupBy(_SPAN_KEYS)
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = first_in_chunk.join(duplicate_keys, _SPAN_KEYS).where("doc_id > first")
    return (
        duplicates.select(hashed_spans.columns)
        .union(hashed_spans.where("seen"))
        .select("doc_id", "start", "end")
    )


class _TokenizedChunk:
    """Word hashes for a chunk of documents, with the byte offsets where its texts can be split."""

    def __init__(self, rows: pa.RecordBatch, texts: RaggedArray) -> None:
        classified = classify(texts)
        starts, ends = word_ranges(classified)
        self.hashes = RaggedArray(
            hash_ranges(classified.lowered.values, starts, ends),
            np.searchsorted(starts, texts.offsets),
        )
        first_word, first_byte = _sentences(classified, starts)
        self._cuts = np.append(starts, len(texts.values))
        self._cuts[first_word] = first_byte
        self._sentences = np.append(first_word, len(starts))
        self._doc_ids = rows["doc_id"].to_numpy()
        self._offsets = texts.offsets

    def hash_runs(self, first: np.ndarray, stop: np.ndarray) -> Columns:
        """Hash sorted word ranges like :meth:`SpanConfig.hash_spans`, adding each first word's index."""
        digests = np.empty((2, len(first)), np.int64)
        for batch_start in range(0, len(first), _RUN_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _RUN_BATCH_SIZE)
            for seed in (0, 1):
                digests[seed, batch] = hash_ranges(
                    self.hashes.values, first[batch], stop[batch], seed
                )
        next_boundary = self._sentences[np.searchsorted(self._sentences, first)]
        prev_boundary = self._sentences[
            np.searchsorted(self._sentences, stop, "right") - 1
        ]
        start = self._cuts[
            np.where(next_boundary - first < _FRAGMENT_WORDS, next_boundary, first)
        ]
        end = self._cuts[
            np.where(stop - prev_boundary < _FRAGMENT_WORDS, prev_boundary, stop)
        ]
        doc_idx = self.hashes.rows_at(first)
        doc_ids = self._doc_ids[doc_idx]
        doc_starts = self._offsets[doc_idx]
        end = np.minimum(end, self._offsets[doc_idx + 1])
        word_idx = first - self.hashes.offsets[doc_idx]
        return (
            doc_ids,
            start - doc_starts,
            end - doc_starts,
            *digests,
            _flag_duplicates(doc_ids, list(digests)),
            word_idx,
        )


def _hash_segments(size: int, rows: pa.RecordBatch, texts: RaggedArray) -> Columns:
    chunk = _TokenizedChunk(rows, texts)
    anchor_size = size // 2
    prefix_sums = np.cumsum(np.append(np.uint64(0), chunk.hashes.values))
    anchors = mix64(prefix_sums[anchor_size:] - prefix_sums[:-anchor_size])
    # Pack the position into the low bits so that the sliding minimum picks the leftmost anchor on ties.
    sliding_min = anchors >> 32 << 32 | np.arange(len(anchors), dtype=np.uint64)
    width = 1
    while step := min(width, size - anchor_size + 1 - width):
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width = width + step
    window_starts = concat_ranges(
        chunk.hashes.offsets[:-1], np.maximum(chunk.hashes.lengths - size + 1, 0)
    )
    anchor_idx = sliding_min[window_starts].astype(np.uint32)
    segment_starts = np.flatnonzero(flag_key_changes(anchor_idx))
    first = window_starts[segment_starts]
    window_counts = np.diff(segment_starts, append=len(window_starts))
    span_columns = chunk.hash_runs(first, first + window_counts - 1 + size)
    return (
        *span_columns,
        window_counts,
        anchors[anchor_idx[segment_starts]].view(np.int64),
    )


def _hash_windows(size: int, rows: pa.RecordBatch, texts: RaggedArray) -> Columns:
    chunk = _TokenizedChunk(rows, texts)
    segments = rows["stretches"]
    word_idx, window_counts = (
        segments.flatten().field(name).to_numpy() for name in ("word", "windows")
    )
    doc_word_offsets = np.repeat(
        chunk.hashes.offsets[:-1], segments.value_lengths().to_numpy()
    )
    window_starts = np.sort(concat_ranges(doc_word_offsets + word_idx, window_counts))
    return chunk.hash_runs(window_starts, window_starts + size)


def _flag_duplicates(doc_ids: np.ndarray, digests: list[np.ndarray]) -> np.ndarray:
    """Flag all but the first occurrence of each span. A document's spans must be in position order."""
    order = np.lexsort([doc_ids, *digests])
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~flag_key_changes(*(digest[order] for digest in digests))
    return is_duplicate


def _sentences(
    classified: ClassifiedText, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the starting byte offset of each sentence."""
    texts, char_classes = classified
    spaces = np.append(np.flatnonzero(char_classes == SPACE), len(char_classes))
    terminator_ends = _find_delimiter_ends(texts.values, _SENTENCE_TERMINATORS)
    next_word = np.append(word_starts, len(char_classes))[
        np.searchsorted(word_starts, terminator_ends)
    ]
    # Split after the last space before the next word, so quotation marks stay with their own sentence.
    last_space = spaces[np.searchsorted(spaces, next_word) - 1]
    soft_breaks = (
        last_space[(last_space >= terminator_ends) & (last_space < next_word)] + 1
    )
    boundaries = np.unique(
        np.concatenate(
            [
                texts.offsets,
                soft_breaks,
                _find_delimiter_ends(texts.values, _HARD_BREAKS),
            ]
        )
    )
    first_word = np.searchsorted(word_starts, boundaries)
    non_empty = np.flatnonzero(np.diff(first_word))
    return first_word[non_empty], boundaries[non_empty]


def _find_delimiter_ends(data: np.ndarray, delimiters: str) -> np.ndarray:
    """Return the byte offset just past each occurrence of any delimiter."""
    ends = []
    for delimiter in delimiters:
        encoded = delimiter.encode()
        positions = np.flatnonzero(data == encoded[0])
        for offset, byte in enumerate(encoded[1:], 1):
            positions = positions[data[positions + offset] == byte]
        ends.append(positions + len(encoded))
    return np.concatenate(ends)
