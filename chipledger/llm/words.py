"""Vectorized word splitting and hashing for batches of UTF-8 text, without per-text decoding."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np

from chipledger.llm.arrays import RaggedArray, hash_ranges, runs

SPACE, SIGN, DIGIT, MARK, LETTER = range(5)

# UTF-8 lead bytes of U+3000 to U+9FFF: kana and ideographs, which are written without spaces.
_UNSPACED_FIRST_BYTES = 0xE3, 0xE9


class ClassifiedText(NamedTuple):
    """Lowercased texts and the character class of each byte."""

    lowered: RaggedArray
    kinds: np.ndarray


def classify(texts: RaggedArray) -> ClassifiedText:
    """Classify valid UTF-8, lowercasing only where that preserves a character's byte length."""
    data = bytearray(texts.values)
    lowered, kinds = (
        np.frombuffer(data.translate(table), np.uint8) for table in _ASCII_TABLES
    )
    non_ascii = np.flatnonzero(texts.values >= 0x80)
    if len(non_ascii):
        code_points = np.frombuffer(
            texts.values[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lower_table, kind_table = _build_lookup_tables(
            np.flatnonzero(np.bincount(code_points)).tolist(), "<u4"
        )
        encoded = lower_table[code_points].tobytes().decode("utf-32-le").encode()
        lowered[non_ascii] = np.frombuffer(encoded, np.uint8)
        kinds[non_ascii] = np.repeat(
            kind_table[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
    return ClassifiedText(RaggedArray(lowered, texts.offsets), kinds)


def word_ranges(
    classified: ClassifiedText, *, signs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of alphanumeric runs, plus symbol runs if ``signs`` is set.

    Each kana or ideograph starts a new word.
    """
    texts, kinds = classified
    labels = np.minimum(kinds, DIGIT) if signs else kinds >= DIGIT
    low, high = _UNSPACED_FIRST_BYTES
    cjk_starts = np.flatnonzero((texts.values >= low) & (texts.values <= high))
    return runs(labels, np.concatenate([texts.offsets, cjk_starts]))


def hash_words(texts: RaggedArray, starts: np.ndarray, ends: np.ndarray) -> RaggedArray:
    """Return the word hashes of each text."""
    return RaggedArray(
        hash_ranges(texts.values, starts, ends), np.searchsorted(starts, texts.offsets)
    )


def normalise_text(classified: ClassifiedText, min_kind: int) -> RaggedArray:
    """Join each text's lowercased runs of class ``min_kind`` or higher with single spaces."""
    texts, kinds = classified
    is_content = kinds >= min_kind
    starts, ends = runs(is_content, texts.offsets)
    needs_separator = np.ones(len(starts) + 1, bool)
    needs_separator[np.searchsorted(starts, texts.offsets)] = False
    keep_mask = is_content.copy()
    keep_mask[ends[needs_separator[1:]]] = True
    return RaggedArray(
        np.where(is_content, texts.values, ord(" ")), texts.offsets
    ).where(keep_mask)


def _build_lookup_tables(
    code_points: list[int], dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and character class tables for ``code_points``, indexed by code point."""
    size = max(256, code_points[-1] + 1)
    lower_table = np.zeros(size, dtype)
    kind_table = np.zeros(size, np.uint8)
    for code_point in code_points:
        character = chr(code_point)
        lower = character.lower()
        same_length = len(lower) == 1 and len(lower.encode()) == len(character.encode())
        lower_table[code_point] = ord(lower) if same_length else code_point
        kind = {"L": LETTER, "M": MARK, "N": DIGIT}.get(
            unicodedata.category(character)[0], SIGN
        )
        kind_table[code_point] = SPACE if character.isspace() else kind
    return lower_table, kind_table


_ASCII_TABLES = _build_lookup_tables(list(range(0x80)), "u1")
