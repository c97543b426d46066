"""Encode text as token ids using a ``tokenizers`` definition file."""

from __future__ import annotations

import functools
import json
import os
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from chipledger.llm.arrays import RaggedArray, lengths_to_offsets

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenizer's split pattern, and the bytes that it maps to themselves.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Encoder(NamedTuple):
    """Broadcast tokenizer whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``."""

    general: Broadcast[Tokenizer]
    fast: Broadcast[tiktoken.Encoding | None]
    token_bytes: Broadcast[np.ndarray | None]

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of one text, without truncation or padding."""
        if self.fast.value is None:
            return self._encode_generally(text)
        try:
            return self.fast.value.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive whitespace characters.
            return self._encode_generally(text)

    def encode_all(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of a batch of UTF-8 texts, encoding each distinct word only once.

        Byte-level BPE always starts a new token at a space that follows non-whitespace, so words
        split at those boundaries have the same ids regardless of context.
        """
        if self.token_bytes.value is None or not len(texts.values):
            return self._encode_each(texts)
        starts = np.zeros(len(texts.values) + 1, bool)
        starts[_word_starts(texts.values)] = starts[texts.offsets] = True
        starts = np.flatnonzero(starts)
        words = RaggedArray(texts.values, starts).to_binary().dictionary_encode()

        # Encode distinct words in long chunks, splitting only where adjacent words could merge.
        distinct = RaggedArray.of_bytes(words.dictionary)
        chunk_offsets = distinct.offsets[
            ~np.isin(distinct.offsets, _word_starts(distinct.values))
        ]
        ids = self._encode_each(RaggedArray(distinct.values, chunk_offsets)).values
        bounds = np.searchsorted(
            lengths_to_offsets(self.token_bytes.value[ids]), distinct.offsets
        )
        word_idx = words.indices.to_numpy()
        encoded = RaggedArray.of_ranges(
            ids, bounds.take(word_idx), bounds[1:].take(word_idx)
        )
        return RaggedArray(
            encoded.values, encoded.offsets[np.searchsorted(starts, texts.offsets)]
        )

    def _encode_each(self, texts: RaggedArray) -> RaggedArray:
        encoded = [
            self.encode(text)
            for text in texts.to_binary().cast(pa.string()).to_pylist()
        ]
        ids = np.concatenate([np.empty(0, np.uint32), *encoded])
        return RaggedArray(ids, lengths_to_offsets(list(map(len, encoded))))

    def _encode_generally(self, text: str) -> np.ndarray:
        return np.array(
            self.general.value.encode(text, add_special_tokens=False).ids, np.uint32
        )


def load_encoder(
    spark: SparkSession, path: str | os.PathLike[str] | None = None
) -> Encoder:
    """Load a ``tokenizers`` JSON file, defaulting to :data:`DEFAULT_FILE` in ``$TOKENIZER_DIR``.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids about six times as fast.
    Anything else falls back to ``tokenizers``. The vocabulary is broadcast, so executors do not
    need a copy of the file; its size is independent of the data.
    """
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    general, fast = _build_tokenizers(file.read_text("utf-8"))
    return Encoder(
        *map(spark.sparkContext.broadcast, (general, fast, _token_bytes(fast)))
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return the positions of spaces guaranteed to follow a non-whitespace character."""
    spaces = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20)) + 1
    # Non-ASCII whitespace is two bytes with lead byte C2, or three with lead byte E1 to E3.
    lead2, lead3 = (data.take(spaces - offset, mode="clip") for offset in (2, 3))
    return spaces[(lead2 != 0xC2) & ((lead3 < 0xE1) | (lead3 > 0xE3))]


def _token_bytes(encoding: tiktoken.Encoding | None) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if per-word encoding is unsupported."""
    if encoding is None or any(" " in token for token in encoding.special_tokens_set):
        return None
    tokens = [
        *encoding.token_byte_values(),
        *map(str.encode, encoding.special_tokens_set),
    ]
    sizes = np.zeros(encoding.n_vocab, np.int32)
    sizes[list(map(encoding.encode_single_token, tokens))] = list(map(len, tokens))
    return sizes if np.count_nonzero(sizes) == len(tokens) else None


@functools.lru_cache(maxsize=2)
def _build_tokenizers(definition: str) -> tuple[Tokenizer, tiktoken.Encoding | None]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    if not _is_plain_byte_level(config) or not _ids_follow_merges(
        tokenizer, config["model"]
    ):
        return tokenizer, None

    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = {256 + index: byte for index, byte in enumerate(non_printable)}
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    merged = {left + right for left, right in config["model"]["merges"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in config["model"]["vocab"].items()
        if token in merged or (len(token) == 1 and token not in added_tokens)
    }
    if len(ranks) != 256 + len(merged):
        return tokenizer, None
    return tokenizer, tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    contents = sorted(token["content"] for token in added_tokens)
    return (
        config["normalizer"] is None
        and (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(map(str.startswith, contents[1:], contents))
    )


def _ids_follow_merges(tokenizer: Tokenizer, model: dict) -> bool:
    """Check that ids work as merge ranks: they follow merge order and all tokens are reachable."""
    merged = [left + right for left, right in model["merges"]]
    ids = [model["vocab"][token] for token in merged]
    tokenize = tokenizer.model.tokenize
    return ids == sorted(set(ids)) and all(
        len(tokenize(token)) == 1 for token in merged
    )
