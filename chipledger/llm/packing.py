"""Pack tokenized documents into training sequences with best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). A document is split only if it
exceeds the sequence length, into full-length pieces and one remainder. Pieces are hash-partitioned
into groups, each a representative sample of the corpus, and each group is packed independently,
longest piece first. Spark does the sorting, so a task streams its pieces and tracks only the free
space in each sequence.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chipledger.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from chipledger.llm.batches import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    map_texts,
)
from chipledger.llm.corpus import select_ids_and_texts, deduplicate_by_id
from chipledger.llm.tokenizer import Encoder

ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
# Encode in large chunks, since they contain a higher share of repeated words.
_ENCODE_CHUNK_BYTES = 8 << 20


class BestFitPacker:
    """Assigns each piece to the fullest open sequence it fits in, or opens a new sequence.

    Uses a segment tree with one leaf per amount of free space. Each node stores the maximum free
    space of any open sequence in its subtree, so a single descent finds the best fit.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece of the given length and return its sequence index and offset."""
        if self._tree[1] >= length:
            free_space = self._tightest_room(length)
            sequence_idx = self._with_room[free_space].pop()
            self._refresh(free_space)
        else:
            free_space = self._capacity
            sequence_idx = self._opened
            self._opened += 1
        if free_space > length:
            self._with_room.setdefault(free_space - length, []).append(sequence_idx)
            self._refresh(free_space - length)
        return sequence_idx, self._capacity - free_space

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._tree[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    group_docs: int = 16_384,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and assign every token to exactly one sequence.

    A null or empty text yields only ``end_id``. Identical texts are not deduplicated. Ties in piece
    length are broken by ``doc_id`` and ``start``, so the result does not depend on the input
    partitioning. Null ids, duplicate ids and extra columns are handled as described in
    :mod:`chipledger.llm`; an empty input returns no rows.

    Args:
        capacity: Maximum number of tokens per sequence.
        group_docs: Approximate number of documents per packing group.

    Returns:
        One row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``ids``
        (as :data:`ID_TYPE`), ``doc_tokens``, ``sequence_id`` and ``offset`` (contiguous from 0).
        Sequence ids are unique, with a few gaps among the highest.
    """
    if capacity < 1 or group_docs < 1:
        raise ValueError("capacity and group_docs must be positive")
    docs = deduplicate_by_id(docs)
    groups = max(1, -(-docs.count() // group_docs))
    # Token ids dominate the shuffle size, so use the narrowest dtype that can hold them all.
    shuffle_dtype = np.min_scalar_type(
        max(end_id, *encoder.general.value.get_vocab().values())
    )
    tokenize_fn = functools.partial(
        _tokenize_and_split, encoder, capacity, end_id, shuffle_dtype
    )
    sorted_pieces = (
        map_texts(
            select_ids_and_texts(docs), tokenize_fn, _PIECE_SCHEMA, _ENCODE_CHUNK_BYTES
        )
        .withColumn(
            "group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)).cast("int")
        )
        .repartitionById(groups, "group")
        .sortWithinPartitions("group", F.desc("length"), "doc_id", "start")
    )
    place_fn = functools.partial(_place_pieces, capacity, groups, shuffle_dtype)
    return map_batches(
        sorted_pieces, place_fn, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, *, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces from :func:`pack_documents` into ``sequence_id``, ``n_tokens`` and ``ids``.

    A sequence is padded to ``capacity`` unless its length is a power of two, since those can be
    batched by length without padding.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", F.col("ids").cast("string")))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_join(
            sorted_pieces.cast("array<struct<at: long, ids: string>>")["ids"], ""
        ).alias("ids"),
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    num_bytes = (padded_length * ID_TYPE.itemsize).cast("int")
    return sequences.withColumn(
        "ids", F.rpad(F.col("ids").cast("binary"), num_bytes, padding)
    )


def _tokenize_and_split(
    encoder: Encoder,
    capacity: int,
    end_id: int,
    narrow: np.dtype,
    rows: pa.RecordBatch,
    texts: RaggedArray,
) -> Columns:
    encoded = encoder.encode_all(texts)
    token_ids = np.insert(encoded.values.astype(narrow), encoded.offsets[1:], end_id)
    doc_tokens = encoded.lengths + 1
    piece_counts = -(-doc_tokens // capacity)
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    starts = capacity * concat_ranges(0, piece_counts)
    lengths = np.minimum(capacity, doc_tokens[doc_idx] - starts)
    pieces = RaggedArray(token_ids, lengths_to_offsets(lengths)).to_binary()
    return rows["doc_id"].take(doc_idx), starts, lengths, pieces, doc_tokens[doc_idx]


def _place_pieces(
    capacity: int, groups: int, narrow: np.dtype, batches: Batches
) -> Iterator[Columns]:
    current_group, packer = None, None
    for batch in split_batches(batches, "ids"):
        sequence_ids, offsets = [], []
        for group, length in zip(
            batch["group"].to_pylist(), batch["length"].to_pylist()
        ):
            if group != current_group:
                current_group = group
                packer = BestFitPacker(capacity)
            sequence_idx, offset = packer.place(length)
            sequence_ids.append(sequence_idx * groups + group)
            offsets.append(offset)
        id_bytes = RaggedArray.of_bytes(batch["ids"])
        token_ids = RaggedArray(
            id_bytes.values.view(narrow).astype(ID_TYPE),
            id_bytes.offsets // narrow.itemsize,
        )
        pieces = batch.set_column(
            batch.schema.get_field_index("ids"), "ids", token_ids.to_binary()
        )
        yield *pieces.drop_columns("group").columns, sequence_ids, offsets
