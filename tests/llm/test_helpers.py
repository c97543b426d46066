"""Tests for shared operator helpers: array utilities, word splitting, batching, scratch tables."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chipledger.llm import workspace
from chipledger.llm.arrays import RaggedArray, covered, hash_ranges
from chipledger.llm.batches import split_batches_by_group
from chipledger.llm.corpus import (
    attach_spans,
    merge_spans,
    deduplicate_by_id,
    remove_spans,
)
from chipledger.llm.words import DIGIT, classify, normalise_text, word_ranges
from chipledger.llm.workspace import (
    Workspace,
    broadcast_if_small,
    aggregate_for_skew_join,
)
from chipledger.sources.scratch import get_scratch_root
from tests.llm.corpora import TEXTS_SCHEMA, make_edge_case_documents
from tests.support import frames
from tests.support.frames import create_df, get_executed_plan, collect_sorted_tuples

many = settings(max_examples=200, deadline=None, database=None)


def to_ragged_bytes(texts):
    return RaggedArray.of_bytes(pa.array(["skipped", *texts]).slice(1))


@many
@given(
    st.lists(
        st.binary(max_size=20).map(lambda data: bytes(b % 2 for b in data)), min_size=1
    )
)
def test_range_hashes_are_equal_iff_bytes_are_equal(byte_strings):
    ragged = RaggedArray.of_bytes(pa.array(byte_strings))
    hashes = hash_ranges(
        ragged.values, ragged.offsets[:-1], ragged.offsets[1:]
    ).tolist()
    assert (
        len(set(zip(byte_strings, hashes)))
        == len(set(byte_strings))
        == len(set(hashes))
    )


@many
@given(st.lists(st.tuples(st.integers(0, 20), st.integers(1, 9))))
def test_overlapping_ranges_cover_their_union(ranges):
    starts, lengths = np.array(ranges, int).reshape(-1, 2).T
    expected = {i for start, length in ranges for i in range(start, start + length)}
    assert set(np.flatnonzero(covered(30, starts, starts + lengths))) == expected


@many
@given(st.lists(st.text("aZ9 .\nÉж٣́ 🐌", max_size=12), min_size=1))
def test_words_are_unicode_alphanumeric_runs(texts):
    expected = [regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts]
    characters = classify(to_ragged_bytes(texts))
    data = characters.lowered.values.tobytes()
    assert [
        data[start:end].decode() for start, end in zip(*word_ranges(characters))
    ] == sum(expected, [])
    normalised = (
        normalise_text(characters, DIGIT).to_binary().cast(pa.string()).to_pylist()
    )
    assert normalised == [" ".join(words) for words in expected]


def test_each_ideograph_is_a_word():
    starts, ends = word_ranges(classify(to_ragged_bytes(["雲の上。ok"])))
    assert list(zip(starts, ends)) == [(0, 3), (3, 6), (6, 9), (12, 14)]


@many
@given(st.lists(st.integers(0, 6)).map(sorted), st.integers(1, 5), st.integers(1, 9))
def test_groups_are_not_split_across_batches(keys, batch_rows, limit):
    table = pa.table(
        {"key": pa.array(keys, pa.int64()), "payload": pa.array([b"x"] * len(keys))}
    )
    batches = split_batches_by_group(
        iter(table.to_batches(batch_rows)), ["key"], "payload", limit
    )
    keys_per_batch = [batch["key"].to_pylist() for batch in batches]
    assert sum(keys_per_batch, []) == keys
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


def test_deduplicate_by_id_drops_duplicate_and_null_ids(spark):
    docs, expected_texts = make_edge_case_documents(spark, ["some text"])
    result_df = deduplicate_by_id(docs.withColumn("extra", F.create_map("id", "id")))
    assert result_df.columns == [*docs.columns, "extra"]
    assert {
        i: text or "" for i, text in collect_sorted_tuples(result_df, "doc_id", "text")
    } == expected_texts
    assert result_df.count() == len(expected_texts)


def test_texts_are_not_shuffled_when_ids_are_unique(spark):
    assert "Exchange" not in get_executed_plan(
        deduplicate_by_id(create_df(spark, TEXTS_SCHEMA, [(1, "a"), (2, "a")]))
    )


def test_overlapping_adjacent_and_nested_spans_are_merged_and_removed(spark):
    spans = [(1, 0, 1), (1, 3, 8), (1, 4, 5), (1, 8, 9), (1, 3, 8)]
    merged_df = merge_spans(
        spark.createDataFrame(spans, "doc_id long, start int, end int")
    )
    docs_with_spans = attach_spans(
        create_df(spark, TEXTS_SCHEMA, [(1, "é23456789"), (2, "whole")]), merged_df
    )
    assert collect_sorted_tuples(
        docs_with_spans.select(
            "doc_id", remove_spans(F.col("text")), "removed_spans.end"
        )
    ) == [
        (1, b"\xa929", [1, 9]),
        (2, b"whole", []),
    ]


def test_workspace_cleans_up_all_but_retained_tables_on_failure(spark):
    scratch_dir = Path(get_scratch_root(spark))
    existing_paths = set(scratch_dir.glob("*"))
    with pytest.raises(Exception, match="planned"), Workspace(spark) as ws:
        retained_df = ws.keep(ws.save(spark.range(3)).where("id > 0"))
        ws.save(spark.range(1).select(F.raise_error("planned").cast("int")))
    assert len(set(scratch_dir.glob("*")) - existing_paths) == 1
    assert collect_sorted_tuples(retained_df) == [(1,), (2,)]


def test_aggregate_for_skew_join_lets_aqe_split_skewed_partition(spark, no_broadcast):
    join_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 90_000, numPartitions=12).select(
        join_key, F.xxhash64("id").alias("value")
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with frames.settings(spark, low_skew_thresholds):
        joined_df = skewed_df.join(
            aggregate_for_skew_join(skewed_df, "key", F.min("value").alias("least")),
            "key",
        )
        assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_broadcasts_only_tables_within_size_limit(spark, no_broadcast, monkeypatch):
    arrays_df = spark.range(4).withColumn("listed", F.lit([1, 2]))
    monkeypatch.setattr(workspace, "BROADCAST_ENTRIES", 11)
    joined_dfs = (
        spark.range(9).join(broadcast_if_small(arrays_df, array_col), "id")
        for array_col in (None, "listed")
    )
    assert ["Broadcast" in get_executed_plan(df) for df in joined_dfs] == [True, False]


def test_other_modules_do_not_import_llm_package():
    package_dir = Path(__file__).parents[2] / "chipledger"
    non_llm_paths = [
        path for path in package_dir.rglob("*.py") if path.parent.name != "llm"
    ]
    assert [
        path for path in non_llm_paths if re.search(r"\bllm\b", path.read_text())
    ] == []
