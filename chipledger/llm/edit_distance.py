"""Levenshtein distance and edit-distance threshold checks for lines of text."""

from __future__ import annotations

import numpy as np

_ANCHOR_LENGTH = 12
_PIECE_LENGTH = 5
_COLUMN_BATCH_SIZE = 64


def within_edits(left: str, right: str, limit: int) -> bool:
    """Return whether the Levenshtein distance is at most ``limit``. Cheap bounds resolve most pairs."""
    if abs(len(left) - len(right)) > limit:
        return False
    if _fails_partition_filter(left, right, limit):
        return False
    left, right = strip_common_affixes(left, right)
    return (
        _upper_bound(left, right) <= limit or levenshtein(left, right, limit) <= limit
    )


def levenshtein(left: str, right: str, limit: int | None = None) -> int:
    """Compute the exact edit distance with Myers' algorithm, storing DP columns as bit vectors.

    If ``limit`` is set, only the band of rows reachable within that many edits is computed. For
    larger distances, the result exceeds the limit but may not be exact.
    """
    limit = len(left) + len(right) if limit is None else limit
    length_diff = len(right) - len(left)
    if not left or not right or abs(length_diff) > limit:
        return abs(length_diff)
    upper_width = (limit + length_diff) // 2
    lower_width = (limit - length_diff) // 2
    batch_size = max(_COLUMN_BATCH_SIZE, limit // 4)
    char_masks: dict[str, int] = {}
    top = bottom = top_distance = v_pos = v_neg = 0
    for start in range(0, len(right), batch_size):
        end = min(start + batch_size, len(right))
        if shift := max(0, start - upper_width) - top:
            top_distance += _sum_vertical_deltas(v_pos, v_neg, shift)
            top = top + shift
            v_pos = v_pos >> shift
            v_neg = v_neg >> shift
            char_masks = {
                key: shifted
                for key, mask in char_masks.items()
                if (shifted := mask >> shift)
            }
        for position, character in enumerate(
            left[bottom : end + lower_width], bottom - top
        ):
            char_masks[character] = char_masks.get(character, 0) | 1 << position
        retained_rows = bottom - top
        bottom = min(end + lower_width, len(left))
        band_mask = (1 << bottom - top) - 1
        v_pos |= band_mask >> retained_rows << retained_rows
        for character in right[start:end]:
            match_mask = char_masks.get(character, 0) | v_neg
            diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
            h_pos = (v_neg | band_mask ^ (diag_zero | v_pos)) << 1 | 1
            h_neg = (diag_zero & v_pos) << 1
            v_pos = (h_neg | band_mask ^ (diag_zero | h_pos)) & band_mask
            v_neg = diag_zero & h_pos & band_mask
        top_distance += end - start
        # Values never decrease along the diagonal ending in the last DP cell, so early exit is safe.
        distance = top_distance + _sum_vertical_deltas(
            v_pos, v_neg, max(0, end - length_diff - top)
        )
        if distance > limit:
            break
    return distance


def batch_levenshtein(
    sources: str | list[str], targets: list[str], limit: int | None = None
) -> np.ndarray:
    """Compute :func:`levenshtein` for a batch of pairs, processing 64 DP rows at a time.

    ``sources`` is either a single line to compare with all ``targets``, or one line per target.
    """
    sources = [sources] * len(targets) if isinstance(sources, str) else sources
    height = max(map(len, sources))
    # Padding both sides with the same suffix preserves distances and equalises DP matrix heights.
    targets = [
        target + " " * (height - len(source))
        for source, target in zip(sources, targets)
    ]
    lengths = np.array([len(target) for target in targets])
    limit = height + int(lengths.max()) if limit is None else limit
    length_diffs = np.clip(lengths - height, -limit, limit)
    upper_width = (limit + length_diffs.max()) // 2
    lower_width = (limit - length_diffs.min()) // 2

    rows, columns, num_codes = _encode_characters(
        [source.ljust(height) for source in sources], targets
    )
    char_masks = np.zeros(num_codes, np.uint64)
    pos_carries = np.ones(columns.shape, np.uint64)
    neg_carries = np.zeros(columns.shape, np.uint64)
    for start in range(0, height, 64):
        block = rows[start : start + 64]
        for position, characters in enumerate(block):
            char_masks[characters] |= np.uint64(1 << position)
        v_neg = np.zeros(len(targets), np.uint64)
        v_pos, last_row = ~v_neg, len(block) - 1
        band = slice(max(0, start - lower_width), start + 64 + upper_width)
        for characters, pos_carry, neg_carry in zip(
            columns[band], pos_carries[band], neg_carries[band]
        ):
            match_mask = char_masks.take(characters) | v_neg | neg_carry
            diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask
            h_pos = v_neg | ~(diag_zero | v_pos)
            h_neg = diag_zero & v_pos
            h_pos_shifted = h_pos << 1 | pos_carry
            h_neg_shifted = h_neg << 1 | neg_carry
            pos_carry[:], neg_carry[:] = h_pos >> last_row & 1, h_neg >> last_row & 1
            v_pos = h_neg_shifted | ~(diag_zero | h_pos_shifted)
            v_neg = diag_zero & h_pos_shifted
        char_masks[block] = 0
    in_bounds = np.arange(len(columns))[:, None] < lengths
    return height + (pos_carries - neg_carries).view(np.int64).sum(
        axis=0, where=in_bounds
    )


def _encode_characters(
    sources: list[str], targets: list[str]
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return both sides as integer arrays with one column per pair, plus the code space size.

    Codes are disjoint across pairs. Characters absent from all ``sources`` share one code per pair.
    """
    code_points = [
        np.array(side).view(np.uint32).reshape(len(side), -1).T
        for side in (sources, targets)
    ]
    in_sources = np.zeros(max(side.max() for side in code_points) + 1, bool)
    in_sources[code_points[0]] = True
    codes = np.cumsum(in_sources, dtype=np.int32) * in_sources * len(sources)
    rows, columns = (
        codes.take(side) + np.arange(len(sources), dtype=np.int32)
        for side in code_points
    )
    return rows, columns, int(codes.max()) + len(sources)


def _sum_vertical_deltas(v_pos: int, v_neg: int, num_rows: int) -> int:
    """Sum the +1 (``v_pos``) and -1 (``v_neg``) deltas over a DP column's first ``num_rows`` rows."""
    mask = (1 << num_rows) - 1
    return (v_pos & mask).bit_count() - (v_neg & mask).bit_count()


def _fails_partition_filter(left: str, right: str, limit: int) -> bool:
    """Return whether over ``limit`` disjoint segments of ``left`` have no nearby match in ``right``.

    Each unmatched segment requires at least one edit.
    """
    length_diff = len(right) - len(left)
    lookback = (limit - length_diff) // 2
    lookahead = (limit + length_diff) // 2 + _PIECE_LENGTH
    for start in range(0, len(left), _PIECE_LENGTH):
        limit -= (
            right.find(
                left[start : start + _PIECE_LENGTH],
                max(0, start - lookback),
                start + lookahead,
            )
            < 0
        )
        if limit < 0:
            return True
    return False


def strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix from both lines. This preserves their edit distance."""
    prefix_length = _common_prefix_length(left, right)
    left = left[prefix_length:]
    right = right[prefix_length:]
    suffix_length = _common_prefix_length(left[::-1], right[::-1])
    return left[: len(left) - suffix_length], right[: len(right) - suffix_length]


def _common_prefix_length(left: str, right: str) -> int:
    low = 0
    high = min(len(left), len(right)) if left[:1] == right[:1] else 0
    while low < high:
        middle = (low + high + 1) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _upper_bound(left: str, right: str) -> int:
    """Compute an edit-distance upper bound by recursively splitting at a shared anchor near the middle."""
    if len(left) >= 4 * _ANCHOR_LENGTH:
        for start in (len(left) // 2, len(left) // 3, 2 * len(left) // 3):
            match_start = right.find(
                left[start : start + _ANCHOR_LENGTH], max(0, start - len(left) // 8)
            )
            if match_start >= 0:
                pairs = (left[:start], right[:match_start]), (
                    left[start:],
                    right[match_start:],
                )
                return sum(_upper_bound(*strip_common_affixes(*pair)) for pair in pairs)
    return max(len(left), len(right))
