"""Test cross-parsing against substring search, and language predictions against held-out labels."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chipledger.llm import queries
from chipledger.llm.automaton import SuffixAutomaton
from chipledger.llm.language_id import identify_languages, fit_language_models
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    TEXTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
)
from tests.support.frames import (
    create_df,
    read_rows,
    collect_dicts,
    collect_sorted_tuples,
)


def make_labelled_documents(spark, labelled_texts):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{"lang": lang, "text": text} for lang, text in labelled_texts],
    )


def predict_languages(spark, models, *texts):
    predictions_df = identify_languages(
        create_df(spark, TEXTS_SCHEMA, enumerate(texts)), models
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(predictions_df, "doc_id", "lang_pred", "score")
    ]


@pytest.fixture(scope="module")
def languages(spark):
    doc_counts = {"north": 300, "south": 20, "east": 3}
    valid_examples = [
        (lang, generate_text(i, 80, lang))
        for lang, count in doc_counts.items()
        for i in range(count)
    ]
    invalid_examples = [
        (None, "some text"),
        ("und", "more text"),
        ("mute", None),
        ("signs", "12 ?!"),
    ]
    return fit_language_models(
        make_labelled_documents(spark, valid_examples + invalid_examples)
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("abc", max_size=30), st.text("abcd", min_size=1, max_size=30))
def test_phrase_count_matches_greedy_longest_substring_parse(sample, text):
    expected_count, phrase = 0, "?"
    for character in text:
        phrase += character
        if phrase not in sample:
            expected_count = expected_count + 1
            phrase = character
    automaton = SuffixAutomaton.of(sample.encode())
    assert automaton.count_phrases(np.frombuffer(text.encode(), np.uint8)[:, None]) == [
        expected_count
    ]
    assert len(automaton.sources) <= 3 * len(sample)


def test_training_uses_bounded_sample_of_labelled_texts_with_letters(languages):
    assert [model.name for model in languages] == sorted(SYLLABLES)
    assert max(model.sample_bytes for model in languages) < 256 * 256 * 1.2


def test_classifies_unseen_texts_despite_class_imbalance(spark, languages):
    expected_langs = [lang for lang in SYLLABLES for _ in range(20)]
    texts = [
        generate_text(-1 - i, 8, lang).upper() for i, lang in enumerate(expected_langs)
    ]
    predictions = predict_languages(spark, languages, *texts)
    assert [lang for lang, _ in predictions] == expected_langs
    assert all(0.3 < score <= 1 for _, score in predictions)


def test_prediction_uses_full_text_and_unknown_languages_score_low(spark, languages):
    mixed_text = generate_text(1, 20_000, "north") + generate_text(1, 60_000, "south")
    (lang, _), (_, score) = predict_languages(
        spark, languages, mixed_text, "αβγδ εζηθ ικλμ " * 9
    )
    assert lang == "south" and score < 0.1


def test_every_edge_case_row_gets_a_prediction(spark, languages):
    docs, _ = make_edge_case_documents(spark, [generate_text(1, 30), "123 ́"])
    rows = collect_dicts(identify_languages(docs, languages))
    assert len(rows) == docs.count() and sorted(rows[0]) == sorted(docs.columns)
    for row in rows:
        has_letter = any(map(str.isalpha, row["text"] or ""))
        assert row["lang_pred"] in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row["score"] <= has_letter


def test_ties_are_broken_alphabetically(spark):
    tied_models = fit_language_models(
        make_labelled_documents(spark, [("b", "same words"), ("a", "same words")])
    )
    assert predict_languages(spark, tied_models, "words") == [("a", 0)]
    assert predict_languages(spark, tied_models[1:], "words") == [
        ("b", pytest.approx(0.8, abs=0.15))
    ]


def test_noisy_label_with_tiny_sample_is_not_predicted(spark):
    models = fit_language_models(
        make_labelled_documents(
            spark, [("north", generate_text(1, 80)), ("stray", "x")]
        )
    )
    ((lang, score),) = predict_languages(spark, models, generate_text(2, 80))
    assert lang == "north" and score > 0.3


def test_handles_missing_labels_and_empty_input(spark, no_documents, languages):
    assert fit_language_models(no_documents) == []
    assert predict_languages(spark, [], "words") == [("und", 0)]
    assert collect_dicts(identify_languages(no_documents, languages)) == []


def test_raises_when_label_count_exceeds_max_languages(spark):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_models(
            make_labelled_documents(spark, [(lang, "text") for lang in "abc"]),
            max_languages=2,
        )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    held_out_ids = [i for i in true_labels if zlib.crc32(str(i).encode()) % 5 == 0]
    predictions = collect_sorted_tuples(
        queries.cross_parsing_language_id(spark, sample_dir)
    )
    assert [doc_id for doc_id, is_held_out, *_ in predictions if is_held_out] == sorted(
        held_out_ids
    )
    assert (
        np.mean(
            [
                lang == true_labels[i]
                for i, is_held_out, lang, _ in predictions
                if is_held_out
            ]
        )
        > 0.98
    )

    corrupted_label = F.when(F.col("doc_id").isin(held_out_ids), "false").otherwise(
        F.col("lang")
    )
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").repartition(3)
    docs.withColumn("lang", corrupted_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert (
        collect_sorted_tuples(queries.cross_parsing_language_id(spark, str(tmp_path)))
        == predictions
    )
