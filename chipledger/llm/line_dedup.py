"""Remove exact and near-duplicate lines across a corpus.

1. Normalise each line to its lower-case words. Count exact duplicates and collapse them to one row.
2. Compute a 64-bit SimHash of each line's word set. With the bits split into ``b`` blocks, hashes
   within Hamming distance ``d`` agree on at least ``b - d`` blocks, so joining on every combination
   of that many blocks finds all such pairs (Manku et al., 2007). Their connected components are the
   candidate clusters.
3. Within each cluster, link lines whose edit similarity meets the threshold.
4. A few edits can change a SimHash arbitrarily, so use :mod:`chipledger.llm.edit_join` to find
   every similar pair that is still unconnected.
5. Keep only the first line occurrence in each connected component.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chipledger.llm.arrays import (
    RaggedArray,
    flag_key_changes,
    hash_ranges,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from chipledger.llm.batches import Batches, Columns, map_batches, map_texts
from chipledger.llm.components import connected_components, add_root_self_loops
from chipledger.llm.corpus import (
    attach_spans,
    select_ids_and_texts,
    let,
    merge_spans,
    deduplicate_by_id,
    valid_text,
    remove_spans,
)
from chipledger.llm.edit_distance import within_edits
from chipledger.llm.edit_join import link_similar
from chipledger.llm.linking import BLOCK_ROWS, SimilarityPredicate, link_within_groups
from chipledger.llm.words import DIGIT, classify, normalise_text, word_ranges
from chipledger.llm.workspace import (
    Workspace,
    broadcast_if_small,
    aggregate_for_skew_join,
)
from chipledger.session import preferring

_LINE_KEYS = ["digest", "simhash"]
_SPAN_COLUMNS = ["doc_id", "start", "end"]
# Above this many unrelated lines per bucket, comparing them costs more than shuffling extra keys.
_LINES_PER_BUCKET = 64
_HASHES_PER_SHARD = 1 << 16
_MOST_SHARD_BYTES = 16 << 20
# Line text is written twice, and the default compression level is much slower.
_FAST_COMPRESSION_OPTIONS = {"parquet.compression.codec.zstd.level": "1"}
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)


def dedup_lines(
    docs: DataFrame,
    *,
    max_bits: int = 3,
    min_similarity: float = 0.9,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Remove every line that is a direct or transitive near-duplicate of an earlier line.

    Lines are ordered by ``doc_id``, then position, so duplicates within a document are removed too.
    Text is split on line feeds. Lines without a letter or digit are always kept. Null text becomes
    empty, as does text whose lines are all removed. Null ids, duplicate ids and other columns
    follow the rules in :mod:`chipledger.llm`; empty input returns no rows.

    Args:
        max_bits: Maximum SimHash Hamming distance for linking lines into the candidate clusters
            that are compared first. Does not affect the result.
        min_similarity: Minimum ``1 - edit distance / longer length`` to link two normalised lines.
        block_rows: See :func:`~chipledger.llm.linking.link_within_groups`. Does not affect the
            result.

    Returns:
        The documents, with duplicate lines removed from ``text`` and the removed byte ranges in
        ``removed_spans``. The ranges assume a line feed after every line.
    """
    if not 0 <= max_bits < 16 or not 0 < min_similarity <= 1:
        raise ValueError("need 0 <= max_bits < 16 and 0 < min_similarity <= 1")
    docs = deduplicate_by_id(docs)
    texts = select_ids_and_texts(docs)
    position = F.struct(*_SPAN_COLUMNS)
    with preferring(docs.sparkSession, _FAST_COMPRESSION_OPTIONS), Workspace(
        docs.sparkSession
    ) as work:
        schema = "doc_id long, start int, end int, digest long, simhash long"
        hashed = map_texts(texts, _hash_lines, f"{schema}, text string, length int")
        occurrences = work.save(
            hashed.withColumn("id", F.monotonically_increasing_id())
        )
        lines = work.save(
            occurrences.groupBy(_LINE_KEYS).agg(
                F.min(position).alias("first"),
                F.count("*").alias("weight"),
                F.min_by("id", position).alias("id"),
            )
        )
        repeated = occurrences.join(
            lines.where("weight > 1").select(*_LINE_KEYS, "first"), _LINE_KEYS
        )
        exact_duplicates = work.save(
            repeated.where(position != F.col("first")).select("id", *_SPAN_COLUMNS)
        )

        hamming_matcher = functools.partial(_build_hamming_matcher, max_bits)
        bucketed = _assign_buckets(
            _filter_candidate_lines(lines, max_bits, work), max_bits
        )
        candidate_edges = link_within_groups(
            bucketed, hamming_matcher, work, block_rows
        )
        clusters = _join_component_roots(
            lines, connected_components(candidate_edges, work), work
        )
        members = work.save(_with_line_text(clusters, texts, work))
        text_matcher = functools.partial(_build_text_matcher, min_similarity)
        initial_components = connected_components(
            link_within_groups(members, text_matcher, work, block_rows), work
        )

        normalised = _first_occurrences(
            occurrences, exact_duplicates, initial_components, work
        )
        components = connected_components(
            initial_components.union(link_similar(normalised, min_similarity, work)),
            work,
        )

        # Remove exact duplicates and every line that is not the first in its component.
        component_lines = work.save(
            _join_component_roots(lines, components, work).select("root", "first")
        )
        canonical = aggregate_for_skew_join(
            component_lines, "root", F.min("first").alias("keeper")
        )
        near_duplicates = (
            component_lines.join(canonical, "root")
            .where("first <> keeper")
            .select("first.*")
        )
        duplicates = exact_duplicates.select(near_duplicates.columns).union(
            near_duplicates
        )
        spans = work.keep(merge_spans(duplicates.withColumn("end", F.col("end") + 1)))

    terminated = remove_spans(F.concat(valid_text(), F.lit("\n")))
    deduplicated_text = let(
        terminated, lambda data: F.substring(data, 1, F.octet_length(data) - 1)
    )
    return attach_spans(docs, spans).withColumn(
        "text", deduplicated_text.cast("string")
    )


def simhashes(features: RaggedArray) -> np.ndarray:
    """Compute each row's SimHash: the bits set in more than half of its 64-bit hashes."""
    # Count eight bit positions at once, using each byte of an integer as a counter of up to 255.
    chunk_counts = -(-features.lengths // 255)
    chunk_starts = np.repeat(features.offsets[:-1], chunk_counts) + 255 * concat_ranges(
        0, chunk_counts
    )
    bit_counts = np.zeros((len(chunk_starts) + 1, 64), np.int32)
    for bit in range(8):
        sums = np.add.reduceat(
            (features.values >> bit) & _LOW_BIT_OF_EACH_BYTE, chunk_starts
        )
        bit_counts[1:, bit::8] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.diff(
        np.cumsum(bit_counts, axis=0, dtype=np.int32)[lengths_to_offsets(chunk_counts)],
        axis=0,
    )
    majority = bit_counts > features.lengths[:, None] // 2
    return np.packbits(majority, bitorder="little").view("<u8")


def pigeonhole_masks(max_bits: int, line_count: int) -> list[int]:
    """Return bit masks such that hashes within Hamming distance ``max_bits`` match on at least one.

    Larger inputs get more and wider masks to limit collisions between unrelated lines. This does
    not change which pairs are found.
    """
    required_bits = math.log2(max(1, line_count / _LINES_PER_BUCKET))
    block_count = max_bits + 1
    while 64 * (block_count - max_bits) / block_count < required_bits:
        block_count += 1
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, block_count))
        for first_bit in range(block_count)
    ]
    return [sum(subset) for subset in combinations(blocks, block_count - max_bits)]


def _hash_lines(rows: pa.RecordBatch, texts: RaggedArray) -> Columns:
    characters = classify(texts)
    word_starts, word_ends = word_ranges(characters)
    starts, ends = runs(texts.values != ord("\n"), texts.offsets)
    first_words = np.searchsorted(word_starts, starts)
    has_words = np.diff(first_words, append=len(word_starts)) > 0
    starts, ends = starts[has_words], ends[has_words]
    words = RaggedArray(
        hash_ranges(characters.lowered.values, word_starts, word_ends),
        np.append(first_words[has_words], len(word_starts)),
    )
    hashes = hash_ranges(words.values, words.offsets[:-1], words.offsets[1:])
    # Gaps between these lines contain no words, so they add nothing to the preceding line's text.
    by_line = RaggedArray(
        characters.lowered.values, np.append(starts, len(texts.values))
    )
    normalised_bytes = normalise_text(characters._replace(lowered=by_line), DIGIT)
    normalised = normalised_bytes.to_binary().cast(pa.string())
    doc_indices = texts.rows_at(starts)
    return (
        rows["doc_id"].take(doc_indices),
        starts - texts.offsets[doc_indices],
        ends - texts.offsets[doc_indices],
        hashes.view(np.int64),
        simhashes(words.distinct()).view(np.int64),
        normalised,
        pc.utf8_length(normalised),
    )


def _filter_candidate_lines(
    lines: DataFrame, max_bits: int, work: Workspace
) -> DataFrame:
    """Return the lines whose SimHash may be within ``max_bits`` of another line's.

    Most lines have no such neighbour. This prefilter shuffles only packed arrays of hashes, which
    is much cheaper than shuffling rows.
    """
    line_count = lines.count()
    masks = np.array(pigeonhole_masks(max_bits, line_count), np.uint64)
    pack = functools.partial(_pack_hashes, masks, 1 + line_count // _HASHES_PER_SHARD)
    packed = map_batches(
        lines.select("simhash"), pack, "mask long, shard long, hashes binary"
    )
    partitioned = packed.repartition("mask", "shard").sortWithinPartitions(
        "mask", "shard"
    )
    filtered = map_batches(
        partitioned, functools.partial(_filter_shards, max_bits), "simhash long"
    )
    candidate_hashes = broadcast_if_small(work.save(filtered.distinct()))
    return work.save(
        lines.select("id", "weight", "simhash").join(
            candidate_hashes, "simhash", "semi"
        )
    )


def _pack_hashes(masks: np.ndarray, shards: int, batches: Batches) -> Iterator[Columns]:
    """Partition the hashes into shards once per mask, keeping each bucket in a single shard."""
    for batch in batches:
        hashes = batch["simhash"].to_numpy().view(np.uint64)
        for mask in masks:
            shard = (mix64(hashes & mask) % shards).view(np.int64)
            order = np.argsort(shard)
            starts = np.flatnonzero(flag_key_changes(shard[order]))
            packed = RaggedArray(
                hashes[order], np.append(starts, len(order))
            ).to_binary()
            yield np.full(len(starts), mask).view(np.int64), shard[
                order[starts]
            ], packed


def _filter_shards(max_bits: int, batches: Batches) -> Iterator[Columns]:
    """Drop hashes with no near neighbour. Shards too large to buffer pass through unfiltered."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for (mask, _), shard_rows in groupby(rows, lambda row: row[:2]):
        buffer, is_complete = bytearray(), True
        for *_, packed in shard_rows:
            if len(buffer) > _MOST_SHARD_BYTES:
                yield [np.frombuffer(buffer, np.int64)]
                buffer, is_complete = bytearray(), False
            buffer += packed
        hashes = np.frombuffer(buffer, np.int64)
        yield [_close_in_bucket(hashes, mask, max_bits) if is_complete else hashes]


def _close_in_bucket(hashes: np.ndarray, mask: int, max_bits: int) -> np.ndarray:
    """Return a superset of the hashes that have a near neighbour in their bucket.

    Oversized buckets pass through unfiltered.
    """
    _, bucket, sizes = np.unique(hashes & mask, return_inverse=True, return_counts=True)
    order = np.argsort(sizes[bucket] << 32 | bucket)
    hashes = hashes[order].view(np.uint64)
    sizes = sizes[bucket[order]]
    is_candidate = sizes > BLOCK_ROWS
    end = np.count_nonzero(~is_candidate)
    for step in range(1, sizes[:end].max(initial=0)):
        start = np.searchsorted(sizes, step, "right")
        left = slice(start, end - step)
        right = slice(start + step, end)
        is_match = np.bitwise_count(hashes[left] ^ hashes[right]) <= max_bits
        is_candidate[left] |= is_match
        is_candidate[right] |= is_match
    return hashes[is_candidate].view(np.int64)


def _assign_buckets(lines: DataFrame, max_bits: int) -> DataFrame:
    masks = np.array(pigeonhole_masks(max_bits, lines.count()), np.uint64).view(
        np.int64
    )
    return lines.withColumn("mask", F.explode(F.lit(masks))).select(
        F.xxhash64("mask", F.col("simhash").bitwiseAND(F.col("mask"))).alias("group"),
        "id",
        "weight",
        F.unhex(F.lpad(F.hex("simhash"), 16, "0")).alias("payload"),
    )


def _build_hamming_matcher(
    max_bits: int, payloads: RaggedArray, _tile: np.ndarray
) -> SimilarityPredicate:
    hashes = payloads.values.copy().view(np.uint64)
    return (
        lambda left, right: np.bitwise_count(hashes[left] ^ hashes[right]) <= max_bits
    )


def _join_component_roots(
    lines: DataFrame, components: DataFrame, work: Workspace
) -> DataFrame:
    """Return the lines that belong to a component, each with its ``root``."""
    return lines.join(
        broadcast_if_small(work.save(add_root_self_loops(components))), "id"
    )


def _with_line_text(
    clusters: DataFrame, texts: DataFrame, work: Workspace
) -> DataFrame:
    """Extract each clustered line's text from the document where it first occurs."""
    member = F.struct(F.col("root").alias("group"), "id", "weight", "first")
    members_by_doc = clusters.groupBy("first.doc_id").agg(
        F.collect_list(member).alias("members")
    )

    def add_payload(text_bytes: Column, line: Column) -> Column:
        start = line["first"]["start"]
        end = line["first"]["end"]
        return line.withField(
            "payload", F.substring(text_bytes, start + 1, end - start)
        )

    text_bytes = F.col("text").cast("binary")
    members = let(
        text_bytes,
        lambda data: F.transform("members", lambda line: add_payload(data, line)),
    )
    joined = texts.join(
        broadcast_if_small(work.save(members_by_doc), "members"), "doc_id"
    )
    return joined.select(F.inline(members))


def _first_occurrences(
    occurrences: DataFrame,
    exact_duplicates: DataFrame,
    components: DataFrame,
    work: Workspace,
) -> DataFrame:
    """Return each distinct line's normalised text, using its component root, if any, as the id."""
    lookup = exact_duplicates.select("id", F.lit(True).alias("copy"))
    lookup = work.save(lookup.unionByName(components, allowMissingColumns=True))
    return (
        occurrences.join(broadcast_if_small(lookup), "id", "left")
        .where(F.col("copy").isNull())
        .select(F.coalesce("root", "id").alias("id"), "text", "length")
    )


def _build_text_matcher(
    min_similarity: float, payloads: RaggedArray, _tile: np.ndarray
) -> SimilarityPredicate:
    lines = (
        normalise_text(classify(payloads), DIGIT)
        .to_binary()
        .cast(pa.string())
        .to_pylist()
    )

    def is_similar(left: str, right: str) -> bool:
        # The epsilon stops floating-point error from rejecting a pair exactly at the threshold.
        max_edits = math.floor((1 - min_similarity) * max(len(left), len(right)) + 1e-9)
        return within_edits(left, right, max_edits)

    return lambda left, right: np.array(
        [is_similar(lines[a], lines[b]) for a, b in zip(left, right)]
    )
