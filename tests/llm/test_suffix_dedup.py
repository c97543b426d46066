"""Test suffix arrays against naive sorting, and substring deduplication against brute force."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from chipledger.llm import queries, suffix_dedup
from chipledger.llm.suffix_array import compute_lcp_array, suffix_array
from chipledger.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import make_edge_case_documents, generate_text, replace_words
from tests.support import frames
from tests.support.frames import read_rows, collect_sorted_tuples


def brute_force_suffix_dedup(texts, width):
    """Return (doc_id, byte count, removed span offsets, kept bytes) for each document."""
    seen_windows, results = set(), []
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen_windows:
                removed_mask[start : start + width] = True
            seen_windows.add(data[start : start + width])
        starts = np.flatnonzero(
            np.diff(removed_mask.astype(int), prepend=0) == 1
        ).tolist()
        results.append(
            (
                doc_id,
                len(data),
                starts,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def outcome(docs, **options):
    result_df = remove_repeated_bytes(docs, **options)
    return collect_sorted_tuples(
        result_df, "doc_id", "n_bytes", "removed_spans.start", "kept"
    )


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, b"\0" * 11]), min_size=1)
)
@example([b"\0" * 700])
def test_suffix_and_lcp_arrays_match_naive_sort(chunks):
    text = b"".join(chunks)
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    suffixes = [text[start:] for start in order]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected_lcp = [len(commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)]
    assert compute_lcp_array(data, order).tolist() == expected_lcp


def test_handles_duplicates_shared_passages_and_edge_cases(spark):
    text = generate_text(1, 300)
    passage = generate_text(2, 60)
    texts = [
        text,
        replace_words(text, 5, 1),
        text,
        *(
            f"{generate_text(i, 20)} {passage} {generate_text(-i, 20)}"
            for i in range(3, 9)
        ),
        generate_text(9, 40_000) + passage + generate_text(9, 500),
        "é" * 200_000,
        # Boundary cases: repeats of 99 and 100 bytes, and one that only matches across two documents.
        *(
            "a" + "0123456789" * 9 + "01234567" + suffix
            for suffix in ("", "", "!", "!")
        ),
        *(
            generate_text(10, 30)[:70],
            generate_text(10, 30)[70:140],
            generate_text(10, 30)[:140],
        ),
    ]
    docs, texts_by_id = make_edge_case_documents(spark, texts)
    assert outcome(docs) == brute_force_suffix_dedup(texts_by_id, 100)


@pytest.mark.parametrize(
    ("width", "crowd"), [(1, 10**6), (9, 10**6), (14, 3), (300, 10**6)]
)
def test_result_is_unaffected_by_small_shards_skewed_anchors_and_merge_chunks(
    spark, monkeypatch, width, crowd
):
    rng = random.Random(width)
    blocks = [
        "".join(rng.choices("ab\0", k=rng.randint(1, 2 * width))) for _ in range(12)
    ]
    texts = ["".join(rng.choices(blocks, k=rng.randint(0, 25))) for _ in range(60)]
    docs, texts_by_id = make_edge_case_documents(spark, texts)
    monkeypatch.setattr(suffix_dedup, "_MERGE_BYTES", 12 * width**2)
    with frames.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = outcome(docs, min_bytes=width, shard_bytes=8 * width, crowd=crowd)
    assert actual == brute_force_suffix_dedup(texts_by_id, width)


def test_empty_input(no_documents):
    assert outcome(no_documents) == []


def test_rejects_shard_smaller_than_two_windows(no_documents):
    with pytest.raises(ValueError, match="shard_bytes"):
        remove_repeated_bytes(no_documents, shard_bytes=150)


def test_query_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(data_dir, "documents")
    }
    assert collect_sorted_tuples(queries.suffix_array_dedup(spark, data_dir)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(starts),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, starts, kept_bytes in brute_force_suffix_dedup(texts, 100)
    ]
