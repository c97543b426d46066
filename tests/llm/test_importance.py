"""Test importance weights against a reference implementation, and the sampling distribution."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chipledger.llm import queries
from chipledger.llm.importance import fit_log_ratios, labelled_examples, resample
from tests.llm.corpora import TEXTS_SCHEMA, make_edge_case_documents, generate_text
from tests.support.frames import (
    create_df,
    read_rows,
    collect_dicts,
    collect_sorted_tuples,
)


def features(text):
    words = re.findall(r"\w+|[^\w\s]+", text)
    return [*words, *zip([None, *words], words)]


def test_weight_equals_target_to_raw_likelihood_ratio(spark):
    raw_texts = [
        "the cat sat.",
        "the cat ran",
        "BUY NOW!!! BUY NOW!!!",
        "the END!!!",
        "",
    ]
    raw_counts, target_counts = (
        Counter(sum(map(features, texts), [])) for texts in (raw_texts, raw_texts[:2])
    )

    def raw_probability(feature):
        return (raw_counts[feature] + 1) / (raw_counts.total() + 2**18)

    def target_mass(feature):
        expected_count = target_counts.total() * raw_probability(feature)
        return (
            raw_probability(feature)
            * (target_counts[feature] + 0.01)
            / (expected_count + 0.01)
        )

    def log_ratio(feature):
        total_mass = sum(map(target_mass, raw_counts)) + (
            2**18 - len(raw_counts)
        ) * target_mass("unseen")
        return math.log(target_mass(feature) / total_mass / raw_probability(feature))

    docs = create_df(spark, TEXTS_SCHEMA, enumerate(raw_texts))
    log_ratios = fit_log_ratios(
        docs.where("doc_id < 2"), docs, bucket_bits=18, pseudo_count=0.01
    )
    assert collect_sorted_tuples(
        resample(docs, log_ratios, share=0.4), "doc_id", "log_weight", "selected"
    ) == [
        (i, pytest.approx(sum(map(log_ratio, features(text)))), i < 2)
        for i, text in enumerate(raw_texts)
    ]


def test_documents_are_sampled_in_proportion_to_weight(spark):
    # All features have equal weight, so a one-word text is three times as likely as an empty one.
    log_ratios = np.full(4, math.log(3) / 2)
    text = F.when(F.col("id") % 2 == 0, "word").alias("text")
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), text)

    def sample_ids(df, seed):
        selected_df = resample(df, log_ratios, share=0.02, seed=seed).where("selected")
        return {doc_id for (doc_id,) in collect_sorted_tuples(selected_df, "doc_id")}

    samples = [
        sample_ids(docs, 0),
        sample_ids(docs.repartition(3), 0),
        sample_ids(docs, 1),
    ]
    assert len(samples[0]) == 2000
    assert np.mean([doc_id % 2 == 0 for doc_id in samples[0]]) == pytest.approx(
        0.75, abs=0.04
    )
    assert samples[0] == samples[1] and len(samples[0] & samples[2]) < 200


def test_edge_case_rows_are_ranked_and_empty_target_gives_uniform_weights(
    spark, no_documents
):
    docs, _ = make_edge_case_documents(
        spark, [generate_text(1, 30), generate_text(2, 100_000)]
    )
    rows = collect_dicts(resample(docs, fit_log_ratios(no_documents, docs), share=0.5))
    ranked_rows = sorted(rows, key=lambda row: row["rank"])
    assert [row["rank"] for row in ranked_rows] == list(range(1, 15))
    assert [row["selected"] for row in ranked_rows] == [True] * 7 + [False] * 7
    assert ranked_rows == sorted(ranked_rows, key=lambda row: -row["sample_key"])
    assert {row["log_weight"] for row in rows} == {0}


def test_empty_input_returns_no_rows(no_documents):
    log_ratios = fit_log_ratios(no_documents, no_documents)
    assert collect_dicts(resample(no_documents, log_ratios, share=1)) == []
    log_ratios = fit_log_ratios(no_documents, no_documents, [no_documents])
    assert collect_dicts(resample(no_documents, log_ratios, [1])) == []


def test_labelled_examples_are_bounded_subsets_of_labelled_documents(spark):
    docs = create_df(spark, TEXTS_SCHEMA, [(i, "text") for i in range(9)])
    rows = [
        (0, 1, 0),
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 0),
        (3, 1, 1),
        (4, None, 0),
        (None, 1, 0),
    ]
    labels_df = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    target_df, negative_dfs, prior_odds = labelled_examples(docs, labels_df)
    assert collect_sorted_tuples(target_df, "doc_id") == [(0,), (1,)]
    assert (
        [collect_sorted_tuples(df, "doc_id") for df in negative_dfs],
        prior_odds,
    ) == ([[(2,)], [(3,)]], [0.5, 0.5])
    assert labelled_examples(docs, labels_df, max_docs=1).target.count() == 1

    target_df, negative_dfs, prior_odds = labelled_examples(docs, labels_df.limit(0))
    unlabelled_result_df = resample(
        docs, fit_log_ratios(target_df, docs, negative_dfs), prior_odds
    )
    assert (
        collect_sorted_tuples(unlabelled_result_df, "fault_risk", "selected")
        == [(0, True)] * 9
    )


def test_few_toxic_words_are_detected_in_long_clean_text(spark):
    # "grumph" is a placeholder for a toxic word, and upper-case text simulates low-quality content.
    def make_text(doc_id):
        clean_text = generate_text(doc_id, 40 + 7 * doc_id)
        return {
            0: clean_text + " grumph" * (3 + doc_id // 20),
            1: clean_text.upper(),
        }.get(doc_id % 5, clean_text)

    docs = create_df(
        spark, TEXTS_SCHEMA, [*((i, make_text(i)) for i in range(200)), (None, None)]
    )
    train_df = docs.where("doc_id % 2 = 0")
    target_df, *negative_dfs = (
        train_df.where(f"doc_id % 5 {condition}") for condition in ("> 1", "= 1", "= 0")
    )
    result_df = resample(
        docs, fit_log_ratios(target_df, docs, negative_dfs), [1 / 3, 1 / 3]
    )
    rows_by_id = {row["doc_id"]: row for row in collect_dicts(result_df)}
    null_row = rows_by_id.pop(None)
    assert (null_row["log_weight"], null_row["fault_risk"]) == (0, pytest.approx(0.4))
    for doc_id, row in rows_by_id.items():
        assert row["selected"] == (row["fault_risk"] < 0.5) == (doc_id % 5 > 1)


def test_query_separates_held_out_documents_by_quality_and_toxicity(
    spark, data_root, tmp_path
):
    sf_dir = data_root / "sf0.1"
    (tmp_path / "documents.parquet").symlink_to(sf_dir / "documents.parquet")
    labels_df = spark.read.parquet(str(sf_dir / "labels.parquet"))
    labels_df.where("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    result_df = queries.importance_resampling(spark, str(tmp_path))
    selected_by_id = dict(collect_sorted_tuples(result_df, "doc_id", "selected"))

    def selection_rate(quality, toxic):
        held_out_rows = (
            row for row in read_rows(sf_dir, "labels") if row["doc_id"] % 3 == 0
        )
        matching_rows = (
            row
            for row in held_out_rows
            if (row["quality"], row["toxic"]) == (quality, toxic)
        )
        return np.mean([selected_by_id[row["doc_id"]] for row in matching_rows])

    assert selection_rate(quality=1, toxic=0) > 0.95
    assert selection_rate(quality=0, toxic=0) < 0.2
    assert selection_rate(quality=1, toxic=1) < 0.5
