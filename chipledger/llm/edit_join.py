"""Exact edit-similarity self-join that links all lines meeting a similarity threshold.

``k`` edits affect at most ``k`` disjoint *segments* of a line. So of any ``k + n`` segments, ``n``
occur unchanged, at nearly the same position, in every line within ``k`` edits (Li et al.,
"Pass-Join", 2011). These segments are too short to be selective. However, a segment with two edits
leaves one more unchanged, so ``n`` unchanged segments are also followed by one with at most one
edit (Qin and Xiao, "Pigeonring", 2018). One half of that next segment is intact, and together with
the unchanged segment it forms a selective *seed*.

Lines are stored once, partitioned by length into blocks of bounded size. Each task indexes the
seeds of a block's lines (*hosts*), then probes the index with every possible seed of those lines
and of slightly shorter lines from other blocks (*guests*). A line is read by every block that could
contain a match. Once lines of similar length span several blocks, run time is therefore quadratic
in the input size, although memory and disk usage are not.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, combinations, compress, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chipledger.llm.arrays import (
    RaggedArray,
    flag_key_changes,
    lengths_to_offsets,
    concat_ranges,
    iter_chunk_bounds,
)
from chipledger.llm.batches import (
    CHUNK_BYTES,
    Batches,
    Columns,
    split_batches,
    map_batches,
    columns_to_numpy,
)
from chipledger.llm.edit_distance import (
    strip_common_affixes,
    batch_levenshtein,
    within_edits,
)
from chipledger.llm.workspace import Workspace
from chipledger.session import preferring

BLOCK_SIZE = 16 << 20
# Indexing uses about five bytes per character, which leaves most of a core's memory to Spark.
_MEMORY_PER_CHARACTER = 24
_BLOCKS_PER_JOB = 256
# Per-line overhead in a block, in addition to the line's characters.
_LINE_SIZE = 32
# Per-pair overhead for candidates awaiting verification.
_PAIR_SIZE = 96
_LOOKUP_BYTES = 1 << 19
# Positions hashed per chunk, sized so that the hashes fit in the CPU cache.
_PLACES_AT_ONCE = 1 << 16
_ENTRIES_AT_ONCE = 1 << 17
# A line hitting more index entries than this per 1,000 characters may have many near-duplicates.
_CROWD = 1 << 15
# Re-sorting does not help when candidates stay unconnected, so back off until the scan work
# reaches up to this multiple of the sort cost.
_MAX_PATIENCE = 8
# Minimum number of pairs for which batch verification is faster.
_PAIRS_AT_ONCE = 64
# Each pair in a batch needs one word per distinct character, however short its strings are.
_MAX_PAIRS = 1024
# After this many failed comparisons, a host's remaining pairs are deferred to batch verification.
_MISSES = 16
_CHARACTER_CLASSES = 32
# Odd constants that hash a seed's characters, gap and zone into one key.
_HALF, _HEAD, _GAP, _ZONE = np.array(
    [0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32
)
# All 32-bit masks with exactly three bits set.
_BLOOM_MASKS = (1 << np.array(list(combinations(range(32), 3)), np.uint32)).sum(
    axis=1, dtype=np.uint32
)
_LEADING_BYTES = bytes(range(0xC0, 0x100))

# (id, text)
_Line = tuple[int, str]
# (offset of the half segment from the start of the seed's head, gap term added to the key)
_Seed = tuple[int, int]


def link_similar(
    lines_df: DataFrame,
    min_similarity: float,
    workspace: Workspace,
    block_size: int | None = None,
) -> DataFrame:
    """Return edges ``id > root`` with the same connected components as all similar line pairs.

    Args:
        lines_df: ``id``, a non-empty ``text`` and its ``length`` in characters. Lines already known
            to be connected may share an id, in which case they are not compared.
        block_size: Approximate maximum number of characters a task indexes at a time. The default
            is derived from executor memory. Does not affect the result.
    """
    spark = lines_df.sparkSession
    edges_df = lines_df.select("id", F.col("id").alias("root")).limit(0)
    length_counts = sorted(lines_df.groupBy("length").count().collect())
    if not length_counts:
        return edges_df
    lengths, counts = np.array(length_counts, np.int64).T
    sizes = counts * (lengths + _LINE_SIZE)
    offsets = lengths_to_offsets(sizes)
    block_size = block_size or _block_size(spark, int(offsets[-1]))
    layout = pa.table({"length": lengths, "before": offsets[:-1], "size": sizes})
    position = F.col("before") + F.pmod(F.xxhash64("text"), F.col("size"))
    block_starts = np.arange(0, offsets[-1], block_size)
    partitioned_df = workspace.save(
        lines_df.join(F.broadcast(spark.createDataFrame(layout)), "length")
        .select(
            "id",
            "text",
            "length",
            F.floor(position / block_size).cast("int").alias("home"),
        )
        .repartitionById(len(block_starts), "home"),
        "home",
    )

    min_lengths = lengths[np.searchsorted(offsets, block_starts, "right") - 1]
    min_guest_lengths = min_lengths - _edit_limits(min_lengths, min_similarity)
    first_partitions = (
        offsets[np.searchsorted(lengths, min_guest_lengths)] // block_size
    )

    def read_block_with_guests(block: int) -> DataFrame:
        partition_col = F.col("home")
        return (
            partitioned_df.where(
                partition_col.between(int(first_partitions[block]), block)
            )
            .where(F.col("length") >= int(min_guest_lengths[block]))
            .select(
                F.lit(block).alias("block"),
                (partition_col != block).alias("guest"),
                "id",
                "text",
            )
            .coalesce(1)
        )

    task = functools.partial(_link_blocks, min_similarity)
    slowest_first = range(len(block_starts))[::-1]
    # Without this setting, Spark runs a union of single partitions as one task.
    with preferring(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        for start in range(0, len(block_starts), _BLOCKS_PER_JOB):
            block_dfs = map(
                read_block_with_guests, slowest_first[start : start + _BLOCKS_PER_JOB]
            )
            union_df = functools.reduce(DataFrame.union, block_dfs)
            sorted_df = union_df.sortWithinPartitions("block", "guest")
            edges_df = edges_df.union(
                workspace.save(map_batches(sorted_df, task, "id long, root long"))
            )
    workspace.discard(partitioned_df)
    return edges_df


def _block_size(spark: SparkSession, total: int) -> int:
    """Choose a block size based on the memory available per core.

    Larger blocks have proportionally fewer guests, so the size grows with memory, but only while
    the ``total`` input size still gives each core a block.
    """
    sc = spark.sparkContext
    cores = int(spark.conf.get("spark.executor.cores", None) or sc.defaultParallelism)
    memory_bytes = sc._jsc.sc().executorMemory() << 20
    max_size = min(
        max(memory_bytes // cores // _MEMORY_PER_CHARACTER, 2 * BLOCK_SIZE),
        6 * BLOCK_SIZE,
    )
    return min(max_size, max(total // sc.defaultParallelism + 1, BLOCK_SIZE))


def _edit_limits(lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    # The epsilon prevents rounding errors from dropping a pair exactly on the threshold.
    return np.floor((1 - min_similarity) * lengths + 1e-9).astype(np.int64)


def _link_blocks(min_similarity: float, batches: Batches) -> Iterator[Columns]:
    def iter_slices() -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in filter(len, batches):
            block_ids, is_guest = columns_to_numpy(batch, "block", "guest")
            for start, end in pairwise(
                [*np.flatnonzero(flag_key_changes(block_ids, is_guest)), len(batch)]
            ):
                yield block_ids[start], is_guest[start], batch.slice(start, end - start)

    for _, block_slices in groupby(iter_slices(), lambda part: part[0]):
        host_batches, guest_batches = [], iter(())
        for _, is_guest, rows in block_slices:
            if is_guest:
                guest_batches = chain([rows], (part[2] for part in block_slices))
                break
            host_batches.append(rows)
        if host_batches:
            yield _link_block(host_batches, guest_batches, min_similarity)


def _link_block(
    host_batches: list[pa.RecordBatch], guest_batches: Batches, min_similarity: float
) -> Columns:
    # Replace the list contents in place so that the original batches can be freed.
    host_batches[:] = [pa.concat_batches(host_batches)]
    hosts = _LineBatch(host_batches[0], min_similarity)
    union_find = _UnionFind()
    indexes = [
        _SeedIndex(hosts, rows, segmentation, union_find)
        for segmentation, rows in _cuts(hosts)
    ]
    for batches in (host_batches, guest_batches):
        for chunk in split_batches(batches, "text", _LOOKUP_BYTES):
            lines = _LineBatch(chunk, min_similarity)
            for index in indexes:
                index.link(lines, batches is host_batches)
    for index in indexes:
        index.settle()
    return union_find.links()


class _UnionFind:
    """Disjoint-set forest that tracks the connected components of line ids."""

    def __init__(self) -> None:
        self._parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        path = []
        while node in self._parents:
            path.append(node)
            node = self._parents[node]
        for visited in path:
            self._parents[visited] = node
        return node

    def join(self, left: int, right: int) -> None:
        if left != right:
            self._parents[max(left, right)] = min(left, right)

    def links(self) -> Columns:
        nodes = list(self._parents)
        return nodes, [self.root(node) for node in nodes]


class _LineBatch:
    """A batch of lines, each with its maximum allowed edit distance to a shorter line."""

    def __init__(self, rows: pa.RecordBatch, min_similarity: float) -> None:
        self.ids = rows["id"].to_numpy()
        self.texts = rows["text"]
        self.lengths = pc.utf8_length(self.texts).to_numpy().astype(np.int64)
        self.limits = _edit_limits(self.lengths, min_similarity)
        self._tallies = np.zeros((len(rows), _CHARACTER_CLASSES), np.int32)
        self._tallied = np.zeros(len(rows), bool)

    def line(self, row: int) -> _Line:
        return self.ids.item(row), self.texts[row].as_py()

    def codes(self, rows: np.ndarray, padding: int = 0) -> RaggedArray:
        """Encode each character as its last UTF-8 byte and append ``padding`` zeros per line.

        The encoding is lossy: it can hide differences but never introduces them.
        """
        texts = self.texts.take(rows)
        if padding:
            zeros, separator = pa.array(["\0" * padding, ""], texts.type)
            texts = pc.binary_join_element_wise(texts, zeros, separator)
        data = RaggedArray.of_bytes(texts).values
        offsets = lengths_to_offsets(self.lengths[rows] + padding)
        if len(data) > offsets[-1]:
            # Turn the middle bytes of multi-byte characters into leading bytes so both are removed.
            if data.max() >= 0xE0:
                data = np.where(np.append(data[1:] & 0xC0 == 0x80, False), 0xFF, data)
            data = np.frombuffer(
                data.tobytes().translate(None, _LEADING_BYTES), np.uint8
            )
        return RaggedArray(data, offsets)

    def in_chunks(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        for start, end in iter_chunk_bounds(
            lengths_to_offsets(self.lengths[rows]), CHUNK_BYTES
        ):
            yield rows[start:end]

    def tallies(self, rows: np.ndarray) -> np.ndarray:
        """Return the character-class histogram of each row."""
        if len(uncached := rows[~self._tallied[rows]]):
            for chunk in self.in_chunks(np.unique(uncached)):
                codes = self.codes(chunk)
                bins = np.repeat(
                    np.arange(len(chunk)) * _CHARACTER_CLASSES, codes.lengths
                )
                bins += codes.values & (_CHARACTER_CLASSES - 1)
                histogram = np.bincount(bins, minlength=len(chunk) * _CHARACTER_CLASSES)
                self._tallies[chunk], self._tallied[chunk] = (
                    histogram.reshape(len(chunk), -1),
                    True,
                )
        return self._tallies.take(rows, axis=0)


class _CandidatePair(NamedTuple):
    """A probe line, its host, the edit limit, and both texts with common affixes stripped."""

    line: _Line
    host: _Line
    limit: int
    longer: str
    shorter: str


class _Segmentation(NamedTuple):
    """A scheme for splitting lines into segments of ``width`` characters.

    A seed consists of one segment (its *head*) and half of the next. Every line is padded with a
    segment of zeros, which gives its last segment a successor without changing any distance. A
    single-character segment has no halves and is its own seed.
    """

    width: int

    @property
    def half(self) -> int:
        """The length of a half segment, excluding the middle character if the width is odd."""
        return max(self.width // 2, 1)

    @property
    def seeds(self) -> list[_Seed]:
        """The seed patterns for a segment."""
        width = self.width
        return [(width, 0), (2 * width - self.half, _GAP)] if width > 1 else [(0, 0)]

    @property
    def moved_seeds(self) -> list[_Seed]:
        """The seed patterns after an insertion or deletion in the gap."""
        return [
            (offset + shift, gap) for offset, gap in self.seeds[1:] for shift in (-1, 1)
        ]

    def fours(self, codes: np.ndarray) -> np.ndarray:
        """Return the 4-gram at each position, zero-padded as far as a seed can extend."""
        padded = np.append(codes, np.zeros(2 * self.width + 3, np.uint8))
        return np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,))

    def hash_halves(self, four_grams: np.ndarray) -> np.ndarray:
        hashes = four_grams.copy()
        if self.half < 4:
            hashes &= (1 << 8 * self.half) - 1
        hashes *= _HALF
        hashes ^= hashes >> 20
        return hashes

    def hash_heads(self, half_hashes: np.ndarray) -> np.ndarray:
        """Combine half-segment hashes into the hash of the segment starting at each position."""
        hashes = half_hashes[: -self.width] * _HEAD
        for offset in range(self.half, self.width, self.half):
            hashes += half_hashes[min(offset, self.width - self.half) :][: len(hashes)]
            hashes *= _HEAD
        return hashes


def _cuts(lines: _LineBatch) -> Iterator[tuple[_Segmentation, np.ndarray]]:
    """Group rows by length range, using the widest segments that still outnumber the allowed edits.

    Lengths in a range differ by at most 3x, because the longest line determines the zone size.
    """
    unassigned = np.ones(len(lines.lengths), bool)
    for width in range(9, 0, -1):
        too_few_segments = lines.lengths // width <= lines.limits
        length_cutoff = (
            lines.lengths[too_few_segments].max(initial=0) if width > 1 else 0
        )
        while (eligible := unassigned & (lines.lengths > length_cutoff)).any():
            rows = np.flatnonzero(
                eligible & (lines.lengths <= 3 * lines.lengths[eligible].min())
            )
            unassigned[rows] = False
            yield _Segmentation(width), rows


def _get_bloom_masks(hashes: np.ndarray) -> np.ndarray:
    return _BLOOM_MASKS.take(hashes & 0xFFF)


class _BloomFilter:
    """A blocked Bloom filter: one hash selects a word, and another selects three bits in it."""

    def __init__(self, num_words: int) -> None:
        self._shift = 32 - min(max(num_words.bit_length(), 1), 24)
        self._unmarked = np.full(1 << 32 - self._shift, ~np.uint32(0))

    def add(self, keys: np.ndarray, masks: np.ndarray) -> None:
        word_idx = (keys >> self._shift).astype(np.intp)
        # Only one of several writes to the same word takes effect, so retry the others.
        while len(word_idx):
            self._unmarked[word_idx] = self._unmarked.take(word_idx) & ~masks
            lost_writes = np.flatnonzero(self._unmarked.take(word_idx) & masks != 0)
            word_idx = word_idx.take(lost_writes)
            masks = masks.take(lost_writes)

    def unmarked(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the bits not yet added to each key's word."""
        return self._unmarked.take(keys >> self._shift, mode="wrap")

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key may have been added with its own bit mask."""
        return self.unmarked(keys) & _get_bloom_masks(keys) == 0


class _SeedIndex:
    """A hash index of the seeds of one segmentation, keyed by content and position bucket (*zone*).

    A *position* is twice the offset from the line's midpoint. ``k`` edits shift it by at most ``k``.

    Memory reads dominate the run time, so three Bloom filters prefilter lookups. In the first, a
    head selects the word and its halves select the bits, so one read tests every seed starting at a
    position. The second holds full keys. The third holds keys with multiple entries; without it, an
    indexed line would look up all of its own seeds only to match itself.
    """

    def __init__(
        self,
        hosts: _LineBatch,
        rows: np.ndarray,
        segmentation: _Segmentation,
        union_find: _UnionFind,
    ) -> None:
        self._hosts = hosts
        self._cut = segmentation
        self._forest = union_find
        lengths = hosts.lengths[rows]
        limits = hosts.limits[rows]
        self._shortest = (lengths - limits).min()
        self._longest = lengths.max()
        self._shortest_host = lengths.min()
        self._zone = 6 * int(limits.max()) + 1
        self._needed = np.maximum(hosts.lengths // segmentation.width - hosts.limits, 1)

        # Each host gets one id per segment of the longest host, plus a sentinel id for repeats.
        self._rows, self._numbers = rows, int(self._longest) // segmentation.width + 1
        self._heads = _BloomFilter(int(lengths.sum()) // segmentation.width)
        self._entries = self._merge_repeats(self._sorted_entries())
        num_entries = len(self._entries)
        self._keys = _BloomFilter(num_entries // 4)
        self._repeated = _BloomFilter(num_entries // 32)
        self._shift = 32 - min((num_entries // 2 + 1).bit_length(), 24)
        self._starts = np.zeros((1 << 32 - self._shift) + 1, np.int32)
        for start in range(0, num_entries, _ENTRIES_AT_ONCE):
            keys = (self._entries[start : start + _ENTRIES_AT_ONCE + 1] >> 32).astype(
                np.uint32
            )
            keys, duplicate_keys = keys[:_ENTRIES_AT_ONCE], keys.compress(
                ~flag_key_changes(keys)
            )
            np.add.at(self._starts[1:], keys >> self._shift, np.int32(1))
            self._keys.add(keys, _get_bloom_masks(keys))
            self._repeated.add(duplicate_keys, _get_bloom_masks(duplicate_keys))
        np.cumsum(self._starts, dtype=np.int32, out=self._starts)
        self._runs, self._met, self._patience = None, 0, 0
        self._misses = Counter()
        self._waiting = []
        self._waiting_size = 0

    def link(self, lines: _LineBatch, are_hosts: bool) -> None:
        """Link each line to the similar indexed lines that are at least as long."""
        rows = np.flatnonzero(
            (lines.lengths >= self._shortest) & (lines.lengths <= self._longest)
        )
        if not len(rows):
            return
        is_indexed = are_hosts & (lines.lengths[rows] >= self._shortest_host)
        keys, positions, bounds = self._marked_seeds(
            lines.codes(rows, self._cut.width), is_indexed
        )
        slots = (keys >> self._shift).astype(np.intp)
        key_tags = keys.astype(np.uint16)
        starts = self._starts.take(slots)
        stops = self._starts[1:].take(slots)
        probe_rows = np.repeat(rows, np.diff(bounds))

        sizes = stops - starts
        hit_counts = RaggedArray(sizes, bounds).sums(np.int64)
        for i in np.flatnonzero(
            hit_counts > _CROWD * (1 + lines.lengths[rows] // 1000)
        ):
            seed_idx = bounds[i] + np.flatnonzero(sizes[bounds[i] : bounds[i + 1]])
            self._link_in_crowd(
                lines,
                rows[i],
                starts[seed_idx],
                stops[seed_idx],
                positions[seed_idx],
                key_tags[seed_idx],
            )
            sizes[seed_idx] = hit_counts[i] = 0
        for start, end in iter_chunk_bounds(
            lengths_to_offsets(hit_counts), _ENTRIES_AT_ONCE
        ):
            seed_idx = slice(bounds[start], bounds[end])
            lookups, host_rows, is_repeat = self._matches(
                starts[seed_idx],
                sizes[seed_idx],
                positions[seed_idx],
                key_tags[seed_idx],
            )
            matched = probe_rows[seed_idx][lookups] << 32 | host_rows
            pairs, match_counts = np.unique(matched, return_counts=True)
            match_counts[np.searchsorted(pairs, matched[is_repeat])] = self._numbers
            self._put_off(
                lines,
                *self._possible(lines, pairs >> 32, pairs & 0xFFFFFFFF, match_counts),
            )

    def settle(self) -> None:
        """Verify the candidate pairs deferred by :meth:`link`.

        One pair per line is verified first, then the rest in evenly sized batches. Among
        near-duplicates, the first few pairs connect the rest, which can then be skipped.
        """
        first_pairs = {pair[1][0]: pair for pair in self._waiting}
        self._measure(list(first_pairs.values()))
        remaining = [
            pair for pair in self._waiting if first_pairs[pair[1][0]] is not pair
        ]
        num_batches = 1 + len(remaining) // (4 * _MAX_PAIRS)
        for i in range(num_batches):
            self._measure(remaining[i::num_batches])
        self._waiting.clear()
        self._waiting_size = 0

    def _marked_seeds(
        self, codes: RaggedArray, is_indexed: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the keys, positions and per-line offsets of seeds that may match another line.

        Keys are deduplicated within a line, so each row of positions holds a key's first and last
        occurrence. A seed that extends past the end of its line can only add a candidate.
        """
        segmentation, candidates = self._cut, []
        line_idx = np.arange(len(is_indexed), dtype=np.int32).repeat(codes.lengths)
        midpoints = (
            codes.offsets[:-1] + codes.offsets[1:] - segmentation.width
        ).astype(np.int32)
        segment_counts = is_indexed * (codes.lengths // segmentation.width - 1)
        is_unindexed_start = np.ones(len(line_idx), bool)
        is_unindexed_start[
            codes.offsets[:-1].repeat(segment_counts)
            + segmentation.width * concat_ranges(0, segment_counts)
        ] = False
        for seed, keys, hits in self._seeds_by_head(codes):
            if seed in segmentation.seeds and is_indexed.any():
                selected = np.flatnonzero(
                    is_unindexed_start.take(hits) | self._repeated.passes(keys)
                )
                keys = keys.take(selected)
                hits = hits.take(selected)
            passed = np.flatnonzero(self._keys.passes(keys))
            candidates.append(
                keys.take(passed).astype(np.int64) << 32 | hits.take(passed)
            )
        candidates = np.sort(np.concatenate(candidates))
        keys = (candidates >> 32).astype(np.uint32)
        hits = candidates & 0xFFFFFFFF
        is_group_start = flag_key_changes(keys, line_idx.take(hits))
        first_idx = np.flatnonzero(is_group_start)
        last_idx = np.flatnonzero(np.roll(is_group_start, -1))
        by_line = np.sort(hits.take(first_idx) << 32 | np.arange(len(first_idx)))
        first_hits = by_line >> 32
        order = by_line & 0xFFFFFFFF
        bounds = np.searchsorted(first_hits, codes.offsets)
        positions = 2 * np.column_stack(
            [first_hits, hits.take(last_idx.take(order))]
        ).astype(np.int32)
        positions -= midpoints.repeat(np.diff(bounds))[:, None]
        return keys.take(first_idx.take(order)), positions, bounds

    def _seeds_by_head(
        self, codes: RaggedArray
    ) -> Iterator[tuple[_Seed, np.ndarray, np.ndarray]]:
        """Yield each seed pattern with the keys and offsets that pass the first Bloom filter."""
        segmentation = self._cut
        four_grams = self._cut.fours(codes.values)
        zones = self._zones(codes.lengths)
        hits_by_seed = {
            seed: [] for seed in segmentation.seeds + segmentation.moved_seeds
        }
        for start in range(0, len(zones), _PLACES_AT_ONCE):
            size = min(_PLACES_AT_ONCE, len(zones) - start)
            half_hashes = segmentation.hash_halves(
                four_grams[start : start + size + 2 * segmentation.width]
            )
            head_hashes = segmentation.hash_heads(half_hashes)[:size]
            head_hashes += zones[start : start + size]
            masks = _get_bloom_masks(half_hashes)
            unset_bits = self._heads.unmarked(head_hashes)
            for (offset, gap), parts in hits_by_seed.items():
                hits = np.flatnonzero(unset_bits & masks[offset : offset + size] == 0)
                parts.append(
                    (
                        head_hashes.take(hits) + half_hashes[offset:].take(hits) + gap,
                        hits + start,
                    )
                )
        for seed, parts in hits_by_seed.items():
            yield seed, *map(np.concatenate, zip(*parts))

    def _zones(self, padded_lengths: np.ndarray) -> np.ndarray:
        """Return :meth:`_zone_of` for every position, computed once per line and zone."""
        max_zone = (self._longest + 2 * self._cut.width) // self._zone + 1
        boundaries = np.arange(-max_zone, max_zone + 1, dtype=np.int32) * self._zone
        lengths = padded_lengths[:, None]
        starts = np.clip((boundaries + lengths - self._cut.width + 1) // 2, 0, lengths)
        return np.tile(self._zone_of(boundaries[:-1]), len(lengths)).repeat(
            np.diff(starts).ravel()
        )

    def _sorted_entries(self) -> np.ndarray:
        """Build the sorted index entries, one for each seed and each zone it can shift into.

        An entry packs the seed's key and its segment id. Also populates the first Bloom filter.
        """
        hosts = self._hosts
        rows = self._rows
        segmentation = self._cut
        segment_counts = hosts.lengths[rows] // segmentation.width
        entries = np.empty(2 * len(segmentation.seeds) * segment_counts.sum(), "<u8")
        num_entries = 0
        entry_segment_ids, keys = entries.view("<u4").reshape(-1, 2).T
        for start, end in iter_chunk_bounds(
            lengths_to_offsets(hosts.lengths[rows]), 2 * _PLACES_AT_ONCE
        ):
            chunk = rows[start:end]
            counts = segment_counts[start:end]
            codes = hosts.codes(chunk, segmentation.width)
            segment_ids = concat_ranges(0, counts)
            half_hashes = segmentation.hash_halves(segmentation.fours(codes.values))
            starts = (
                codes.offsets[:-1].repeat(counts) + segmentation.width * segment_ids
            )
            head_hashes = segmentation.hash_heads(half_hashes).take(starts)
            tail_hashes = [
                half_hashes[offset:].take(starts) for offset, _ in segmentation.seeds
            ]
            masks = _get_bloom_masks(tail_hashes[0]) | _get_bloom_masks(tail_hashes[-1])
            positions = (
                2 * segmentation.width * segment_ids
                - hosts.lengths[chunk].repeat(counts)
            ).astype(np.int32)
            max_shift = hosts.limits[chunk].astype(np.int32).repeat(counts)
            low = self._zone_of(positions - max_shift)
            high = self._zone_of(positions + max_shift)
            segment_ids += (np.arange(start, end) * self._numbers).repeat(counts)
            for zone, selected in (
                (low, slice(None)),
                (high, np.flatnonzero(low != high)),
            ):
                head_keys = (head_hashes + zone)[selected]
                self._heads.add(head_keys, masks[selected])
                for tail, (_, gap) in zip(tail_hashes, segmentation.seeds):
                    dest = slice(num_entries, num_entries + len(head_keys))
                    entry_segment_ids[dest], keys[dest] = (
                        segment_ids[selected],
                        head_keys + tail[selected] + gap,
                    )
                    num_entries = dest.stop
        entries[:num_entries].sort()
        return entries[:num_entries]

    def _merge_repeats(self, entries: np.ndarray) -> np.ndarray:
        """If a host has a key more than twice, collapse all but its first entry into a sentinel."""
        num_entries = 0
        for start in range(0, len(entries), _ENTRIES_AT_ONCE):
            chunk = entries[start : start + _ENTRIES_AT_ONCE]
            idx = np.flatnonzero(chunk[2:] - chunk[:-2] < self._numbers)
            idx = idx[self._pieces(chunk[idx])[0] == self._pieces(chunk[idx + 2])[0]]
            chunk[idx + 1] += (
                self._numbers - 1 - self._pieces(chunk[idx + 1])[1]
            ).view(np.uint64)
            chunk = np.delete(chunk, idx + 2)
            entries[num_entries : num_entries + len(chunk)] = chunk
            num_entries += len(chunk)
        return entries[:num_entries]

    def _pieces(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode each entry into its host row and its segment index within that host."""
        segment_ids = entries.view(np.int64) & 0xFFFFFFFF
        line_idx = segment_ids // self._numbers
        return self._rows.take(line_idx), segment_ids - line_idx * self._numbers

    def _owners(self, at: np.ndarray | slice) -> np.ndarray:
        return self._pieces(self._entries[at])[0]

    def _zone_of(self, positions: np.ndarray) -> np.ndarray:
        return (positions // self._zone).view(np.uint32) * _ZONE

    def _matches(
        self,
        starts: np.ndarray,
        sizes: np.ndarray,
        positions: np.ndarray,
        key_tags: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan the given ranges for entries that match on content and position.

        Returns each match's lookup index, its host row, and whether it is a repeat sentinel.
        Sentinels match any position and satisfy the shared-seed threshold on their own.
        """
        lookups = np.repeat(np.arange(len(starts)), sizes)
        entries = self._entries.take(concat_ranges(starts, sizes))
        tag_matches = np.flatnonzero(
            (entries >> 32).astype(np.uint16) == key_tags.take(lookups)
        )
        lookups, (host_rows, segment_idx) = lookups.take(tag_matches), self._pieces(
            entries.take(tag_matches)
        )
        host_positions = 2 * self._cut.width * segment_idx - self._hosts.lengths.take(
            host_rows
        )
        low, high = positions.take(lookups, axis=0).T
        shifts = np.maximum(low - host_positions, host_positions - high)
        is_repeat = segment_idx == self._numbers - 1
        in_range = np.flatnonzero(
            is_repeat | (shifts <= self._hosts.limits.take(host_rows))
        )
        return (
            lookups.take(in_range),
            host_rows.take(in_range),
            is_repeat.take(in_range),
        )

    def _sort_into_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Sort each slot's entries into runs by component; return host roots and run offsets."""
        roots = np.array([self._forest.root(node) for node in self._hosts.ids.tolist()])
        components = np.unique(roots, return_inverse=True)[1]
        run_offsets = []
        for start in range(0, len(self._entries), _ENTRIES_AT_ONCE):
            chunk = slice(start, start + _ENTRIES_AT_ONCE)
            slots = (self._entries[chunk] >> 32 + self._shift).view(np.int64)
            keys = slots << 32 | components.take(self._owners(chunk))
            order = np.argsort(keys, kind="stable")
            self._entries[chunk] = self._entries[chunk].take(order)
            run_offsets.append(
                np.flatnonzero(flag_key_changes(keys.take(order))).astype(np.int32)
                + start
            )
        return roots, np.concatenate(
            [*run_offsets, np.array([len(self._entries)], np.int32)]
        )

    def _link_in_crowd(
        self,
        lines: _LineBatch,
        row: int,
        starts: np.ndarray,
        stops: np.ndarray,
        positions: np.ndarray,
        key_tags: np.ndarray,
    ) -> None:
        """Link a line that hits many index entries.

        Compares it with the likeliest hosts first, then skips runs already in its component.
        """
        if self._runs is None or self._met > self._patience * len(self._entries):
            self._runs, self._met = self._sort_into_runs(), 0
            self._patience = min(self._patience + 1, _MAX_PATIENCE)
        roots, run_offsets = self._runs
        first_runs = np.searchsorted(run_offsets, starts, "right") - 1
        run_counts = np.searchsorted(run_offsets, stops) - first_runs
        self._met += run_counts.sum()
        largest_slots = np.argsort(starts - stops)[:3]
        likely_hosts = self._owners((starts[largest_slots] + stops[largest_slots]) // 2)
        self._compare(lines, row, likely_hosts, self._needed[likely_hosts])
        line_root = self._forest.root(lines.ids.item(row))
        connected_roots = [
            line_root,
            *(
                r
                for r in roots[likely_hosts].tolist()
                if self._forest.root(r) == line_root
            ),
        ]

        match_counts = np.zeros(len(roots), np.int64)
        for start, end in iter_chunk_bounds(
            lengths_to_offsets(run_counts), _ENTRIES_AT_ONCE
        ):
            runs = concat_ranges(first_runs[start:end], run_counts[start:end])
            run_starts = run_offsets.take(runs)
            host_rows = self._owners(run_starts)
            length_diff = self._hosts.lengths.take(host_rows) - lines.lengths[row]
            length_ok = (length_diff >= 0) & (
                length_diff <= self._hosts.limits.take(host_rows)
            )
            selected = np.flatnonzero(
                length_ok | (run_offsets[1:].take(runs) - run_starts > 1)
            )
            selected = selected[~np.isin(roots[host_rows[selected]], connected_roots)]
            lookups = np.repeat(np.arange(start, end), run_counts[start:end])[selected]
            runs = runs[selected]
            scan_starts = np.maximum(run_offsets[runs], starts[lookups])
            sizes = np.minimum(run_offsets[runs + 1], stops[lookups]) - scan_starts
            self._met += sizes.sum()
            for chunk in (
                slice(*bounds)
                for bounds in iter_chunk_bounds(
                    lengths_to_offsets(sizes), _ENTRIES_AT_ONCE
                )
            ):
                idx = lookups[chunk]
                _, host_rows, is_repeat = self._matches(
                    scan_starts[chunk], sizes[chunk], positions[idx], key_tags[idx]
                )
                np.add.at(match_counts, host_rows, 1)
                match_counts[host_rows[is_repeat]] = self._numbers
        host_rows = np.flatnonzero(match_counts)
        self._compare(lines, row, host_rows, match_counts[host_rows])

    def _possible(
        self,
        lines: _LineBatch,
        probe_rows: np.ndarray,
        host_rows: np.ndarray,
        match_counts: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune candidate pairs using cheap bounds on shared seeds, length and character counts."""
        hosts = self._hosts
        eligible = (match_counts >= self._needed[host_rows]) & (
            lines.lengths[probe_rows] <= hosts.lengths[host_rows]
        )
        probe_rows = probe_rows[eligible]
        host_rows = host_rows[eligible]
        ids_differ = lines.ids[probe_rows] != hosts.ids[host_rows]
        probe_rows = probe_rows[ids_differ]
        host_rows = host_rows[ids_differ]
        min_edits = np.maximum(
            hosts.tallies(host_rows) - lines.tallies(probe_rows), 0
        ).sum(axis=1)
        within_limit = min_edits <= hosts.limits[host_rows]
        return probe_rows[within_limit], host_rows[within_limit]

    def _compare(
        self,
        lines: _LineBatch,
        row: int,
        host_rows: np.ndarray,
        match_counts: np.ndarray,
    ) -> None:
        """Link one line to its similar hosts immediately, deferring pairs unlikely to match."""
        hosts, line = self._hosts, lines.line(row)
        _, host_rows = self._possible(
            lines, np.full(len(host_rows), row), host_rows, match_counts
        )
        if len(host_rows) >= 4 * _PAIRS_AT_ONCE:
            self._measure([(host_row, line) for host_row in host_rows.tolist()])
            return
        missed, deferred = False, []
        for host_row in host_rows.tolist():
            # A line that fails to match one host rarely matches that host's near-duplicates.
            if missed or self._misses[host_row] >= _MISSES:
                deferred.append(host_row)
            elif missed := not self._join(
                line, hosts.line(host_row), hosts.limits[host_row]
            ):
                self._misses[host_row] += 1
        self._put_off(lines, np.full(len(deferred), row), np.array(deferred, int))

    def _put_off(
        self, lines: _LineBatch, probe_rows: np.ndarray, host_rows: np.ndarray
    ) -> None:
        """Buffer pairs for batch verification, flushing when the buffer exceeds its size limit."""
        lines_by_row = {row: lines.line(row) for row in set(probe_rows.tolist())}
        for pair in self._apart(
            zip(host_rows.tolist(), map(lines_by_row.get, probe_rows.tolist()))
        ):
            self._waiting.append(pair)
            self._waiting_size += len(pair[1][1]) + _PAIR_SIZE
            if self._waiting_size > 2 * BLOCK_SIZE:
                self.settle()

    def _apart(self, pairs: Iterable[tuple[int, _Line]]) -> Iterator[tuple[int, _Line]]:
        find_root = self._forest.root
        ids = self._hosts.ids
        return (
            (host_row, line)
            for host_row, line in pairs
            if find_root(line[0]) != find_root(ids.item(host_row))
        )

    def _measure(self, pairs: list[tuple[int, _Line]]) -> None:
        """Verify ``(host row, line)`` pairs and link those within the host's edit limit."""
        hosts = self._hosts
        find_root = self._forest.root
        union = self._forest.join
        get_host_line = functools.cache(hosts.line)
        trimmed = []
        for host_row, line in self._apart(pairs):
            host = get_host_line(host_row)
            pair = _CandidatePair(
                line,
                host,
                hosts.limits.item(host_row),
                *strip_common_affixes(host[1], line[1]),
            )
            if len(pair.longer) <= pair.limit:
                union(find_root(line[0]), find_root(host[0]))
            else:
                trimmed.append(pair)
        trimmed.sort(key=lambda pair: len(pair.longer))
        sizes = np.array([len(pair.longer) for pair in trimmed], int)
        sizes = np.maximum(sizes, 2 * CHUNK_BYTES // _MAX_PAIRS)
        for start, end in iter_chunk_bounds(lengths_to_offsets(sizes), 2 * CHUNK_BYTES):
            unconnected = [
                p
                for p in trimmed[start:end]
                if find_root(p.line[0]) != find_root(p.host[0])
            ]
            # The number of steps shared by the batch grows with its largest edit limit.
            max_limit = max((pair.limit for pair in unconnected), default=0)
            if len(unconnected) < max(_PAIRS_AT_ONCE, max_limit // 2):
                for pair in unconnected:
                    self._join(pair.line, pair.host, pair.limit)
                continue
            _, _, limits, longer, shorter = map(list, zip(*unconnected))
            for pair in compress(
                unconnected, batch_levenshtein(longer, shorter, max_limit) <= limits
            ):
                union(find_root(pair.line[0]), find_root(pair.host[0]))

    def _join(self, line: _Line, other: _Line, limit: int) -> bool:
        """Link two lines if they are within ``limit`` edits; return whether they are connected."""
        left = self._forest.root(line[0])
        right = self._forest.root(other[0])
        if connected := left == right or within_edits(line[1], other[1], int(limit)):
            self._forest.join(left, right)
        return connected
