"""Suffix array and longest common prefix (LCP) array construction for one shard of bytes."""

from __future__ import annotations

import numpy as np

from chipledger.llm.arrays import flag_key_changes, sliding_uint64

# Pack the rank, sort key and position into one 64-bit integer so a plain sort orders by all three.
_POSITION_BITS = 21
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_INITIAL_DEPTH = 5
MAX_BYTES = 1 << (_POSITION_BITS - 1)

_WORDS_PER_STEP = 1 << 16


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using Larsson-Sadakane prefix doubling.

    Suffixes that share their first ``depth`` bytes form a group, whose rank is its start index in the
    array. Sorting a group by the ranks of the suffixes ``depth`` bytes ahead doubles the depth.
    Singleton groups are final and are skipped, so later passes process only the remaining ties.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int32)
    unsorted = np.arange(size)
    prefixes = sliding_uint64(data)[:size].byteswap() >> (64 - 8 * _INITIAL_DEPTH)
    packed = prefixes.view(np.int64) << _POSITION_BITS | unsorted
    depth = _INITIAL_DEPTH
    while len(unsorted):
        packed.sort()
        suffixes = packed & _POSITION_MASK
        is_group_start = flag_key_changes(packed >> _POSITION_BITS)
        group_ranks = np.maximum.accumulate(unsorted * is_group_start)
        order[unsorted] = suffixes
        ranks[suffixes] = group_ranks

        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        unsorted = unsorted[tied]
        suffixes = suffixes[tied]
        keys = ranks.take(suffixes + depth, mode="clip") + np.int64(size)
        # Suffixes that end within the current depth sort before the rest of their group, shortest first.
        exhausted = np.flatnonzero(suffixes >= size - depth)
        keys[exhausted] = size - 1 - suffixes[exhausted]
        packed = (
            group_ranks[tied] << _POSITION_BITS | keys
        ) << _POSITION_BITS | suffixes
        depth *= 2
    return order


def compute_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor (Kasai et al., 2001).

    In text order, the end position of the common prefix never decreases. It is unchanged wherever a
    suffix and its predecessor just continue the previous pair's match (a reducible LCP value), so
    bytes are compared only at irreducible positions, and a running maximum forward-fills the rest.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[order[1:]] = order[:-1]
    is_reducible = np.zeros(size, bool)
    same_byte = data[:-1] == data.take(predecessors[:-1], mode="clip")
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & same_byte
    irreducible = np.flatnonzero(~is_reducible)
    ends = np.zeros(size, np.int64)
    ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(ends)[order] - order


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix pair, increasing the stride as fewer pairs remain active."""
    words = np.ascontiguousarray(sliding_uint64(data))
    max_lengths = len(data) - np.maximum(left, right)
    lengths = _count_trailing_zero_bytes(words[left] ^ words[right])
    active = np.flatnonzero((lengths == 8) & (max_lengths > 8))
    while len(active):
        stride = max(1, min(_WORDS_PER_STEP // len(active), lengths[active[0]] // 8))
        offsets = lengths[active, None] + 8 * np.arange(stride)
        differences = words.take(left[active, None] + offsets, mode="clip")
        differences ^= words.take(right[active, None] + offsets, mode="clip")
        word_idx = (differences != 0).argmax(axis=1)
        first_diff = differences[np.arange(len(active)), word_idx]
        lengths[active] += np.where(
            first_diff == 0,
            8 * stride,
            8 * word_idx + _count_trailing_zero_bytes(first_diff),
        )
        active = active[(first_diff == 0) & (lengths[active] < max_lengths[active])]
    return np.minimum(lengths, max_lengths)


def _count_trailing_zero_bytes(values: np.ndarray) -> np.ndarray:
    """Count the trailing (least significant) zero bytes of each integer."""
    return (np.bitwise_count(~values & (values - 1)) >> 3).astype(np.int64)
