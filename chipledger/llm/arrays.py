"""Vectorized NumPy helpers for processing a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class RaggedArray(NamedTuple):
    """Variable-length rows in a flat buffer: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build a ragged byte array from a string or binary column without nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_ranges(
        cls, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> RaggedArray:
        """Build a ragged array by copying each range of ``values`` into a row."""
        return cls(
            values[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each row by a boolean mask."""
        return RaggedArray(
            self.values[mask],
            lengths_to_offsets(RaggedArray(mask, self.offsets).sums(np.int64)),
        )

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each row, or zero for empty rows."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(non_empty), dtype or self.values.dtype)
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums

    def distinct(self) -> RaggedArray:
        """Return a copy with each row's values sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = flag_key_changes(values)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return RaggedArray(values, self.offsets).where(is_first)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing each row's raw bytes."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flag_key_changes(*keys: np.ndarray) -> np.ndarray:
    """Flag the first position and each position where any key differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def runs(
    labels: np.ndarray, breaks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of equal non-zero labels, split at ``breaks``."""
    is_boundary = np.append(flag_key_changes(labels), True)
    if breaks is not None:
        is_boundary[breaks] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(labels[boundaries[:-1]])
    return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions inside any of the ranges."""
    starts, ends = merge_ranges(starts, ends)
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ranges and merge those that overlap. Adjacent ranges are not merged."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def iter_chunk_bounds(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield row index ranges containing at most ``limit`` values, or a single oversized row."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, end
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read each window ``data[i:i + 8]`` as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_ranges(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit content hash for each of the given ranges of ``values``."""
    starts, sizes = starts * values.itemsize, (ends - starts) * values.itemsize
    word_counts = np.maximum((sizes + 7) >> 3, 1)
    word_offsets = lengths_to_offsets(word_counts)
    last_indices = word_offsets[1:] - 1
    range_ids = np.repeat(np.arange(len(word_counts)), word_counts)
    byte_offsets = (np.arange(word_offsets[-1]) - word_offsets.take(range_ids)) << 3
    words = sliding_uint64(values.view(np.uint8))[starts.take(range_ids) + byte_offsets]
    words[last_indices] &= _LOW_BYTE_MASKS.take(sizes - byte_offsets.take(last_indices))
    # Mix each word with its offset before summing so the hash is order-sensitive.
    words += (byte_offsets.view(np.uint64) + np.uint64((seed << 40) + 1)) * GOLDEN_GAMMA
    sums = np.diff(np.cumsum(mix64(words)).take(last_indices), prepend=np.uint64(0))
    return mix64(sums + sizes.astype(np.uint64))
