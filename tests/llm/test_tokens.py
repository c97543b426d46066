"""Test encoding, packing and token counts against ``tokenizers`` and reference implementations."""

import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from chipledger.llm import queries
from chipledger.llm.arrays import RaggedArray
from chipledger.llm.packing import (
    ID_TYPE,
    BestFitPacker,
    assemble_sequences,
    pack_documents,
)
from chipledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_suffix_sums,
)
from chipledger.llm.tokenizer import Encoder, load_encoder
from tests.llm.corpora import TEXTS_SCHEMA, make_edge_case_documents, generate_text
from tests.support.frames import (
    create_df,
    read_rows,
    collect_dicts,
    collect_sorted_tuples,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    " ",
    "'s",
    "'LL",
    "<|endoftext|>",
    "12",
    ".",
]
WORDS = [
    *EDGE_CASE_FRAGMENTS,
    " the",
    " é",
    "雲 ",
    "\u1680 ",
    "\u2003 ",
    "\u3000 ",
    "\x85  ",
    "\n  ",
]


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=6)).map("".join)
)
def test_fast_encoder_matches_reference_tokenizer(encoder, tokenizer, text):
    assert encoder.fast.value is not None
    assert encoder.encode(text).tolist() == encode_text(tokenizer, text)


def encode_batch(encoder, texts):
    encoded = encoder.encode_all(RaggedArray.of_bytes(pa.array(texts, pa.string())))
    return [encoded.row(i).tolist() for i in range(len(texts))]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(WORDS) | st.text(max_size=3)).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encode_batch(encoder, texts) == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_repeated_word_is_encoded_once(encoder, monkeypatch):
    encode, calls = Encoder.encode, []
    monkeypatch.setattr(
        Encoder, "encode", lambda self, text: calls.append(text) or encode(self, text)
    )
    encode_batch(encoder, ["so" + " on and" * 500] * 3)
    assert calls == ["so on and"]


@pytest.mark.parametrize("end_id", [1, 70_000])
def test_packing_preserves_token_ids_without_overflow(
    spark, encoder, tokenizer, end_id
):
    packed_df = pack_documents(
        create_df(spark, TEXTS_SCHEMA, [(1, "so on")]), encoder, end_id=end_id
    )
    expected = np.array([*encode_text(tokenizer, "so on"), end_id], ID_TYPE)
    assert collect_sorted_tuples(packed_df, "ids") == [(expected.tobytes(),)]


def test_falls_back_when_fast_encoder_fails(encoder, tokenizer):
    text = " " * 1_100_000 + "x"
    assert encoder.encode(text).tolist() == encode_text(tokenizer, text)


def test_custom_tokenizer_keeps_its_config_but_never_truncates(
    spark, tokenizer, tmp_path
):
    custom_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    custom_tokenizer.normalizer = normalizers.Lowercase()
    custom_tokenizer.enable_truncation(2)
    custom_tokenizer.save(str(tmp_path / "other.json"))
    encoded = load_encoder(spark, tmp_path / "other.json").encode("Four Words In All")
    assert encoded.tolist() == encode_text(tokenizer, "four words in all")


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(1, 20), st.lists(st.integers(0, 19)))
def test_places_each_chunk_in_best_fit_sequence(capacity, sizes):
    packer, sequence_lengths = BestFitPacker(capacity), []
    for length in (size % capacity + 1 for size in sizes):
        best_fit_length = max(
            (n for n in sequence_lengths if n + length <= capacity), default=0
        )
        sequence_id, offset = packer.place(length)
        sequence_lengths += [0] * (sequence_id == len(sequence_lengths))
        assert sequence_lengths[sequence_id] == offset == best_fit_length
        sequence_lengths[sequence_id] += length


def validate_and_group_sequences(chunks, capacity):
    """Group chunks by sequence in offset order, asserting they are contiguous and fit."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        sequence_chunks = sequences[chunk["sequence_id"]]
        assert chunk["offset"] == sum(
            previous["length"] for previous in sequence_chunks
        )
        assert chunk["offset"] + chunk["length"] <= capacity
        sequence_chunks.append(chunk)
    return sequences


def test_packing_round_trips_and_splits_only_long_documents(spark, encoder, tokenizer):
    texts = (
        [generate_text(i, i % 23) for i in range(200)]
        + [generate_text(1, 20_000)]
        + ["tie"] * 30
    )
    docs, texts_by_id = make_edge_case_documents(spark, [" a" * 63, " a" * 64, *texts])
    packed_df = pack_documents(docs, encoder, capacity=64, end_id=7, group_docs=80)
    chunks = sorted(
        collect_dicts(packed_df), key=lambda chunk: (chunk["doc_id"], chunk["start"])
    )

    restored = defaultdict(list)
    for chunk in chunks:
        assert chunk["start"] == len(restored[chunk["doc_id"]])
        assert chunk["length"] == min(64, chunk["doc_tokens"] - chunk["start"])
        restored[chunk["doc_id"]] += np.frombuffer(chunk["ids"], ID_TYPE).tolist()
    assert restored == {
        doc_id: [*encode_text(tokenizer, text), 7]
        for doc_id, text in texts_by_id.items()
    }

    expected = []
    for sequence_id, parts in sorted(validate_and_group_sequences(chunks, 64).items()):
        num_tokens = sum(part["length"] for part in parts)
        padding = np.full(
            0 if num_tokens.bit_count() == 1 else 64 - num_tokens, 9, ID_TYPE
        ).tobytes()
        expected.append(
            (sequence_id, num_tokens, b"".join(part["ids"] for part in parts) + padding)
        )
    assert (
        collect_sorted_tuples(assemble_sequences(packed_df, capacity=64, pad_id=9))
        == expected
    )

    repacked_df = pack_documents(
        docs.repartition(3), encoder, capacity=64, end_id=7, group_docs=80
    )
    assert collect_sorted_tuples(repacked_df) == [
        tuple(chunk.values()) for chunk in chunks
    ]


def test_power_of_two_length_sequence_is_not_padded(spark):
    chunks = [(length, 0, length, b"\xff" * 4 * length) for length in (1, 3, 4)]
    df = spark.createDataFrame(
        chunks, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = collect_sorted_tuples(assemble_sequences(df, capacity=8))
    assert [len(ids) // 4 for *_, ids in sequences] == [1, 8, 4]


def test_packing_query_is_near_optimal(spark, sample_dir, tokenizer):
    docs = read_rows(sample_dir, "documents")
    tokens_by_doc = {
        row["doc_id"]: [*encode_text(tokenizer, row["text"]), 1] for row in docs
    }
    chunks = collect_dicts(queries.best_fit_packing(spark, sample_dir))
    for chunk in chunks:
        expected_ids = tokens_by_doc[chunk["doc_id"]][chunk["start"] :][
            : chunk["length"]
        ]
        assert chunk["ids_crc32"] == zlib.crc32(
            np.array(expected_ids, ID_TYPE).tobytes()
        )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(chunk["length"] for chunk in chunks) == total_tokens
    assert len(validate_and_group_sequences(chunks, 2048)) <= 1.01 * math.ceil(
        total_tokens / 2048
    )


def expected_histogram(lengths):
    return [
        (
            limit,
            count,
            sum(length > limit for length in lengths),
            sum(length for length in lengths if length > limit),
            sum(min(length, limit) for length in lengths),
            sum(length <= limit for length in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for limit, count in sorted(Counter(lengths).items())
    ]


def test_length_histogram_counts_every_row(spark, encoder, tokenizer):
    docs, _ = make_edge_case_documents(
        spark, [generate_text(i, i % 9) for i in range(50)] + [generate_text(0, 30_000)]
    )
    lengths = [
        len(encode_text(tokenizer, text))
        for (text,) in collect_sorted_tuples(docs, "text")
    ]
    assert collect_sorted_tuples(length_histogram(docs, encoder)) == expected_histogram(
        lengths
    )


def test_computes_quantiles_and_truncated_totals_from_histogram(spark):
    lengths = sorted([0, 5, 5, 5, 9, 65_535, 65_536, 65_536, 70_000, 2**30] * 10)
    counts_df = spark.createDataFrame(
        list(Counter(lengths).items()), "n_tokens long, n_docs long"
    )
    histogram_df = with_suffix_sums(counts_df)
    assert collect_sorted_tuples(histogram_df) == expected_histogram(lengths)

    quantiles = [0, 0.1, 0.11, 0.5, 0.6, 0.99, 1]
    assert collect_sorted_tuples(length_quantiles(histogram_df, quantiles)) == [
        (q, lengths[max(1, math.ceil(Fraction(str(q)) * 100)) - 1]) for q in quantiles
    ]
    limits = [0, 5, 6, 2048, 65_536, 2**40]
    assert collect_sorted_tuples(truncated_totals(histogram_df, limits)) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]


def test_histogram_query_matches_reference_on_sample_data(spark, data_root, tokenizer):
    data_dir = str(data_root / "sf0.001")
    lengths = [
        len(encode_text(tokenizer, row["text"]))
        for row in read_rows(data_dir, "documents")
    ]
    assert collect_sorted_tuples(
        queries.token_length_histogram(spark, data_dir)
    ) == expected_histogram(lengths)


def test_empty_input(no_documents, encoder):
    assert collect_sorted_tuples(pack_documents(no_documents, encoder)) == []
    assert collect_sorted_tuples(length_histogram(no_documents, encoder)) == []
