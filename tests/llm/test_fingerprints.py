"""Tests that sketches recover exactly the paragraphs that differ between two texts."""

import re

import pytest
import xxhash
from pyspark.sql import functions as F

from chipledger.llm import fingerprints
from chipledger.llm.fingerprints import compare_versions
from chipledger.schemas import LONG, TEXT, struct
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.support.frames import create_df, get_executed_plan, collect_dicts

TEXT_PAIRS_SCHEMA = struct(doc_id=LONG, text=TEXT, other=TEXT)


def make_paragraphs(*numbers):
    return "\n".join(f"paragraph {number} é" for number in numbers)


def digests(text):
    line_hashes = (
        xxhash.xxh64(line.encode(), 42) for line in re.findall("[^\n]+", text or "")
    )
    return {
        int.from_bytes(line_hash.digest(), signed=True) for line_hash in line_hashes
    }


TEXT_PAIRS = [
    (make_paragraphs(1, 2, 3), make_paragraphs(1, 2, 3)),
    (make_paragraphs(1, 2, 3), make_paragraphs(1, 2, 3)),
    (make_paragraphs(1, 2, 3), make_paragraphs(3, 2, 2, 1) + "\n\n"),
    (make_paragraphs(1, 2, 3), make_paragraphs(1, 4)),
    (None, ""),
    (None, make_paragraphs(1)),
    ("one very long paragraph " * 50_000, None),
    (make_paragraphs(*range(5000)), make_paragraphs(*range(2, 5003))),
    (make_paragraphs(*range(2000)), make_paragraphs(*range(1000, 3000))),
    *(
        (make_paragraphs(*range(size)), make_paragraphs(*range(size // 3, 2 * size)))
        for size in range(5, 40)
    ),
]


@pytest.fixture(scope="module")
def compared(spark):
    pairs_df = create_df(
        spark, TEXT_PAIRS_SCHEMA, [(None, *pair) for pair in TEXT_PAIRS]
    )
    return compare_versions(
        pairs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(0))), "other"
    )


@pytest.fixture(scope="module")
def found(compared):
    return collect_dicts(compared)


def test_peeling_recovers_paragraph_diff_and_jaccard_similarity(found):
    assert [(row["text"], row["other"]) for row in found] == TEXT_PAIRS
    for row in found:
        old = digests(row["text"])
        new = digests(row["other"])
        difference = row["other_difference"]
        assert difference["removed"] == sorted(old - new)
        assert difference["added"] == sorted(new - old)
        assert difference["likeness"] == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row["fingerprint"] == row["other_fingerprint"]) == (old == new)


def test_only_large_diffs_are_retried_with_wider_sketch(found):
    assert [row["other_difference"]["width"] for row in found[7:9]] == [16, 1024]


def test_fingerprint_size_is_bounded(found):
    assert found[4]["fingerprint"] == "[]"
    assert max(row["fingerprint"].count(" ") for row in found) == 3 * 16 - 1


def test_stored_fingerprints_can_be_subtracted_without_source_texts(spark, found):
    pairs = [(row["fingerprint"], row["other_fingerprint"]) for row in found[:9]]
    fingerprints_df = spark.createDataFrame(pairs, "old string, new string")
    sketches = (
        fingerprints.deserialize_sketch(fingerprints_df[name])
        for name in fingerprints_df.columns
    )
    decoded_df = fingerprints_df.select(
        fingerprints.peel(fingerprints.subtract(*sketches)).alias("outcome")
    )
    rows = collect_dicts(decoded_df.select("outcome.*"))
    assert [row["complete"] for row in rows] == [True] * 8 + [False]
    assert rows[7]["added"] == sorted(digests(make_paragraphs(5000, 5001, 5002)))


def test_plan_has_no_python_udfs_or_shuffles(compared):
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(compared))


def test_empty_input_returns_no_rows(no_documents):
    assert collect_dicts(compare_versions(no_documents)) == []
