"""Exact substring deduplication over a corpus, using sharded suffix arrays.

A *window* is the substring of ``min_bytes`` bytes at some position in a document. Merging every
pair of shard suffix arrays would be quadratic in the corpus size, so each window is keyed by an
*anchor* (a minimizer): the minimum hash of the shorter substrings inside it. Equal windows have
equal anchors, and adjacent windows usually share one.

1. **Filter.** Count anchors across the corpus. A window whose anchor occurs once cannot be a
   duplicate and is left out of the shards. Matches are always made on bytes, never on hashes.
2. **Sort.** Pack the remaining segments into shards. Each shard's suffix array and LCP array
   identify its equal windows, of which all but the earliest are duplicates.
3. **Merge.** Split the rest of each suffix array by anchor into sorted *pieces*. All pieces of an
   anchor are shuffled to one task and merged by binary search, earliest first. A window that is
   already present is a duplicate.

To handle skew, even a passage in a third of all documents is emitted only once per shard. Its
anchors are hot keys (``crowded``), so their windows are partitioned by a hash of the full window,
which bounds the number of distinct windows a task receives for one anchor.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    flag_key_changes,
    covered,
    hash_ranges,
    merge_ranges,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
    iter_chunk_bounds,
)
from chipledger.llm.batches import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    columns_to_numpy,
)
from chipledger.llm.corpus import (
    attach_spans,
    select_ids_and_texts,
    merge_spans,
    deduplicate_by_id,
    remove_spans,
)
from chipledger.llm.suffix_array import MAX_BYTES, compute_lcp_array, suffix_array
from chipledger.llm.workspace import Workspace, aggregate_for_skew_join

_SPAN_SCHEMA = "doc_id long, start int, end int"
# Approximate number of window bytes that a task compares at a time.
_MERGE_BYTES = 16 << 20
_TAG_DTYPE = np.dtype(">u4")


class Shard(NamedTuple):
    """Concatenated document segments, with the source document id and byte offset of each."""

    stretches: RaggedArray
    doc_ids: np.ndarray
    starts: np.ndarray

    def whole_windows(self, width: int) -> np.ndarray:
        """Return a mask of the positions whose window fits within a single segment."""
        offsets = self.stretches.offsets
        return covered(offsets[-1], offsets[:-1], offsets[1:] - width + 1)

    def places(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        """Convert shard ranges to ``doc_id`` and document-relative ``start`` and ``end``."""
        segment_idx = self.stretches.rows_at(starts)
        shift = self.starts[segment_idx] - self.stretches.offsets[segment_idx]
        return [
            self.doc_ids[segment_idx],
            *((pos + shift).astype(np.int32) for pos in (starts, ends)),
        ]


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    min_bytes: int = 100,
    shard_bytes: int = 1 << 18,
    crowd: int = 8192,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Occurrences may
    overlap but never cross documents, and all are matched against the original input. The first of
    several identical texts is therefore kept, as is any text shorter than ``min_bytes``. Null text
    is treated as empty. Very long texts are split across shards. Null ids, duplicate ids and other
    columns follow the rules of :mod:`chipledger.llm`; empty input returns no rows.

    Args:
        shard_bytes: Bytes of text per suffix array. Does not affect the result.
        crowd: Occurrence count above which an anchor is a hot key. Does not affect the result.

    Returns:
        Per document: ``doc_id``, ``n_bytes``, ``removed_spans`` (the maximal removed byte ranges)
        and ``kept``, the remaining bytes. ``kept`` is binary because a span may split a character.
    """
    if not 1 <= min_bytes <= shard_bytes // 2 or shard_bytes > MAX_BYTES:
        raise ValueError(
            f"need 1 <= min_bytes <= shard_bytes / 2 and shard_bytes <= {MAX_BYTES}"
        )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    texts = select_ids_and_texts(deduplicate_by_id(docs), text=text_bytes)
    with Workspace(docs.sparkSession) as workspace:
        list_anchors = functools.partial(_list_anchors, min_bytes, shard_bytes)
        anchors = workspace.save(
            map_batches(
                texts, list_anchors, f"anchor long, copies long, {_SPAN_SCHEMA}"
            )
        )
        candidates = workspace.save(_find_candidate_ranges(anchors, crowd))
        workspace.discard(anchors)

        pieces = map_batches(
            # Materialize the join to free its shuffle files before the pieces are shuffled.
            workspace.save(texts.join(candidates, "doc_id")),
            functools.partial(_sort_shards, min_bytes, shard_bytes),
            f"anchor long, {_SPAN_SCHEMA}, text binary, ranking binary",
        )
        duplicates = map_batches(
            pieces.repartition("anchor").sortWithinPartitions(
                "anchor", "doc_id", "start"
            ),
            functools.partial(_merge_pieces, min_bytes),
            _SPAN_SCHEMA,
        )
        spans = workspace.keep(merge_spans(duplicates))
    return attach_spans(texts, spans).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "removed_spans",
        remove_spans(F.col("text")).alias("kept"),
    )


def _find_candidate_ranges(anchors: DataFrame, crowd: int) -> DataFrame:
    """Collect each document's ``suspects``: ranges of window starts whose anchor is not unique."""
    totals = aggregate_for_skew_join(
        anchors, "anchor", F.sum("copies").alias("total")
    ).where("total > 1")
    candidate = F.struct("start", "end", (F.col("total") > crowd).alias("crowded"))
    return (
        anchors.join(totals, "anchor")
        .select("doc_id", candidate.alias("suspect"))
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("suspect").alias("suspects"))
    )


def _list_anchors(width: int, shard_bytes: int, batches: Batches) -> Iterator[Columns]:
    """Yield one row per range of windows sharing an anchor, with the anchor's count in it."""
    for batch in batches:
        texts = RaggedArray.of_bytes(batch["text"])
        eligible_idx = np.flatnonzero(texts.lengths >= width)
        starts = texts.offsets[eligible_idx]
        ends = texts.offsets[eligible_idx + 1]
        for shard, _ in _build_shards(batch, starts, ends, width, shard_bytes):
            anchors, anchor_at_start = _compute_anchors(shard.stretches.values, width)
            run_starts, run_ends = runs(
                shard.whole_windows(width), np.flatnonzero(flag_key_changes(anchors))
            )
            # If an anchor is unchanged after its substring exits the window, it occurred again.
            exits = np.flatnonzero(anchor_at_start)
            counts = (
                1
                + np.searchsorted(exits, run_ends - 1)
                - np.searchsorted(exits, run_starts)
            )
            yield anchors[run_starts], counts, *shard.places(run_starts, run_ends)


def _build_shards(
    batch: pa.RecordBatch,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
    shard_bytes: int,
) -> Iterator[tuple[Shard, np.ndarray]]:
    """Pack text ranges into shards in corpus order; yield each with its segments' batch offsets.

    Oversized ranges are split with an overlap, so that every window fits within one segment.
    """
    texts = RaggedArray.of_bytes(batch["text"])
    step = shard_bytes - width + 1
    n_segments = -(-(ends - starts - width + 1) // step)
    starts = np.repeat(starts, n_segments) + step * concat_ranges(0, n_segments)
    ends = np.minimum(np.repeat(ends, n_segments), starts + shard_bytes)
    doc_idx = texts.rows_at(starts)
    doc_ids = batch["doc_id"].to_numpy()[doc_idx]
    order = np.lexsort([starts, doc_ids])
    for chunk_start, chunk_end in iter_chunk_bounds(
        lengths_to_offsets((ends - starts)[order]), shard_bytes
    ):
        indices = order[chunk_start:chunk_end]
        data = np.concatenate(
            [texts.values[a:b] for a, b in zip(starts[indices], ends[indices])]
        )
        segments = RaggedArray(
            data, lengths_to_offsets(ends[indices] - starts[indices])
        )
        doc_offsets = starts[indices] - texts.offsets[doc_idx[indices]]
        yield Shard(segments, doc_ids[indices], doc_offsets), starts[indices]


def _compute_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor, and whether the window starts with the anchor's substring."""
    hashes = np.concatenate([data, np.zeros(width - 1, np.uint8)]).astype(np.uint64)
    ngram_size = 1
    while 4 * ngram_size <= width:
        factor = np.uint64(pow(int(GOLDEN_GAMMA), ngram_size, 1 << 64))
        hashes = hashes[:-ngram_size] * factor + hashes[ngram_size:]
        ngram_size *= 2
    min_hashes = hashes = mix64(hashes).view(np.int64)
    n_covered = 1
    while step := min(n_covered, width - ngram_size + 1 - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered += step
    return min_hashes, min_hashes == hashes[: len(min_hashes)]


def _sort_shards(width: int, shard_bytes: int, batches: Batches) -> Iterator[Columns]:
    for batch in split_batches(batches, "text", 16 * shard_bytes):
        texts = RaggedArray.of_bytes(batch["text"])
        starts, ends, is_hot = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["suspects"].flatten().flatten()
        )
        base = np.repeat(
            texts.offsets[:-1], batch["suspects"].value_lengths().to_numpy()
        )
        starts, ends = base + starts, base + ends
        hot_mask = covered(len(texts.values), starts[is_hot], ends[is_hot])
        run_starts, run_ends = runs(
            covered(len(texts.values), starts, ends), texts.offsets
        )
        for shard, batch_offsets in _build_shards(
            batch, run_starts, run_ends + width - 1, width, shard_bytes
        ):
            shard_hot_mask = hot_mask[
                concat_ranges(batch_offsets, shard.stretches.lengths)
            ]
            yield from _sort_shard(shard, shard_hot_mask, width)


def _sort_shard(shard: Shard, hot_mask: np.ndarray, width: int) -> Iterator[Columns]:
    """Yield a shard's local duplicates as empty pieces, then the rest of its suffix array."""
    data = shard.stretches.values
    is_valid = shard.whole_windows(width)
    suffixes = suffix_array(data)
    group_ids = np.cumsum(compute_lcp_array(data, suffixes) < width)
    valid_idx = np.flatnonzero(is_valid[suffixes])
    earliest = np.minimum.reduceat(
        suffixes[valid_idx], np.flatnonzero(flag_key_changes(group_ids[valid_idx]))
    )
    is_earliest = np.zeros(len(data), bool)
    is_earliest[earliest] = True

    starts, ends = runs(is_valid & ~is_earliest, shard.stretches.offsets)
    duplicates = shard.places(starts, ends + width - 1)
    empty_values = [b""] * len(starts)
    yield duplicates[0], *duplicates, empty_values, empty_values

    anchors, anchor_at_start = _compute_anchors(data, width)
    hot_starts = np.flatnonzero(hot_mask & is_earliest)
    anchors[hot_starts] = hash_ranges(data, hot_starts, hot_starts + width).view(
        np.int64
    )
    boundaries = np.flatnonzero(flag_key_changes(anchors) | np.roll(anchor_at_start, 1))
    starts, ends = runs(is_earliest, boundaries)
    # A stable sort by piece preserves suffix array order within each piece.
    start_flags = np.zeros(len(data), np.int32)
    start_flags[starts] = 1
    piece_ids = np.cumsum(start_flags)[earliest].astype(np.min_scalar_type(len(starts)))
    ranking = earliest[np.argsort(piece_ids, kind="stable")] - np.repeat(
        starts, ends - starts
    )
    yield (
        anchors[starts],
        *shard.places(starts, ends + width - 1),
        RaggedArray.of_ranges(data, starts, ends + width - 1).to_binary(),
        RaggedArray(
            ranking.astype(np.min_scalar_type(width)), lengths_to_offsets(ends - starts)
        ).to_binary(),
    )


def _merge_pieces(width: int, batches: Batches) -> Iterator[Columns]:
    """Yield duplicate spans from pieces that are sorted by anchor, then by corpus position."""
    window_dtype = np.dtype((np.void, width))
    last_anchor = None
    seen = np.empty(0, window_dtype)
    for batch in split_batches(batches, "text", _MERGE_BYTES // width):
        anchors, doc_ids, starts, ends = columns_to_numpy(
            batch, "anchor", "doc_id", "start", "end"
        )
        pieces = Shard(RaggedArray.of_bytes(batch["text"]), doc_ids, starts)
        is_local_dup = pieces.stretches.lengths == 0
        yield doc_ids[is_local_dup], starts[is_local_dup], ends[is_local_dup]
        if is_local_dup.all():
            continue

        data = pieces.stretches.values
        anchors = anchors[~is_local_dup]
        counts = pieces.stretches.lengths[~is_local_dup] - width + 1
        ranking = RaggedArray.of_bytes(batch["ranking"]).values.view(
            np.min_scalar_type(width)
        )
        positions = (
            np.repeat(pieces.stretches.offsets[:-1][~is_local_dup], counts) + ranking
        )
        windows = np.ndarray(len(data) - width + 1, window_dtype, data, strides=(1,))
        is_new_anchor = flag_key_changes(anchors)
        first_run = np.maximum.accumulate(np.arange(len(anchors)) * is_new_anchor)
        run = np.repeat(np.arange(len(anchors)), counts)
        unique_pos, run = _merge_runs(windows, positions, run, first_run)

        # An anchor's pieces may span batches, so carry its seen windows forward.
        n_continued = (
            np.searchsorted(run, 0, "right") if anchors[0] == last_anchor else 0
        )
        insert_idx, found = _binary_search(seen, windows[unique_pos[:n_continued]])
        if n_continued and first_run[-1] == 0:
            seen = np.insert(seen, insert_idx[~found], windows[unique_pos[~found]])
        else:
            seen = windows[unique_pos[run == first_run[-1]]]
        last_anchor = anchors[-1]

        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[positions] = True
        is_duplicate[np.delete(unique_pos, np.flatnonzero(found))] = False
        dup_starts, dup_ends = runs(is_duplicate, pieces.stretches.offsets)
        yield pieces.places(*merge_ranges(dup_starts, dup_ends + width - 1))


def _merge_runs(
    windows: np.ndarray, at: np.ndarray, run: np.ndarray, first_run: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each anchor's sorted runs pairwise, dropping windows already in the earlier run.

    ``at`` and ``run`` hold each window's position and run; ``first_run`` maps each run to the first
    run of its anchor. Returns ``at`` and ``run`` for the sorted, deduplicated windows. Prefixing
    each window with its pair id lets a single binary search cover all pairs.
    """
    key_dtype = np.dtype([("pair", _TAG_DTYPE), ("window", windows.dtype)])
    run_rank = np.arange(len(first_run)) - first_run
    step = 1
    while step <= run_rank.max():
        is_later = (run_rank[run] & step) > 0
        pair_ids = run - step * is_later
        is_paired = np.zeros(len(first_run), bool)
        is_paired[pair_ids[is_later]] = True
        later = np.flatnonzero(is_later)
        earlier = np.flatnonzero(is_paired[run])

        keys = np.empty(len(earlier) + len(later), key_dtype)
        indices = np.concatenate([earlier, later])
        keys["pair"], keys["window"] = pair_ids[indices], windows[at[indices]]
        insert_idx, found = _binary_search(keys[: len(earlier)], keys[len(earlier) :])

        unmatched = later[~found]
        base_runs = pair_ids[~is_later]
        offset_in_run = insert_idx[~found] - np.searchsorted(
            pair_ids[earlier], pair_ids[unmatched]
        )
        target_idx = np.searchsorted(base_runs, pair_ids[unmatched]) + offset_in_run
        at = np.insert(at[~is_later], target_idx, at[unmatched])
        run = np.insert(base_runs, target_idx, pair_ids[unmatched])
        step *= 2
    return at, run


def _binary_search(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ``wanted`` key's insertion index and whether it exists, comparing bytewise."""
    bytes_dtype = f"S{wanted.itemsize}"
    sorted_keys = sorted_keys.view(bytes_dtype)
    wanted = wanted.view(bytes_dtype)
    insert_idx = np.searchsorted(sorted_keys, wanted)
    if not len(sorted_keys):
        return insert_idx, np.zeros(len(wanted), bool)
    return insert_idx, sorted_keys.take(insert_idx, mode="clip") == wanted
