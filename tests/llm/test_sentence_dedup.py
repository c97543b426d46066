"""Test sentence span deduplication against a brute-force scan of all spans."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chipledger.llm import queries
from chipledger.llm.sentence_dedup import SpanConfig, dedup_sentence_spans
from tests.llm.corpora import TEXTS_SCHEMA, make_edge_case_documents, generate_text
from tests.support.frames import create_df, read_rows, collect_sorted_tuples


def split_sentences(text):
    """Return the text before the first sentence, and the sentences with trailing separators."""
    boundaries = re.finditer(r"[.!?][\W_]*\s(?=[\W_]*[^\W_])", text), re.finditer(
        "[\n。！？]", text
    )
    offsets = sorted(
        {0, len(text), *(match.end() for matches in boundaries for match in matches)}
    )
    parts = [""]
    for start, end in zip(offsets, offsets[1:]):
        parts += [""] * bool(extract_words(text[start:end]))
        parts[-1] += text[start:end]
    return parts[0], parts[1:]


def extract_words(sentence):
    return tuple(re.findall(r"[^\W_]+", sentence.lower()))


def find_spans(sentences, config):
    def has_enough_words(bounds):
        span = sentences[slice(*bounds)]
        required_words = (
            config.min_words if len(span) >= config.sentences else config.enough_words
        )
        return sum(map(len, span)) >= required_words

    shortest_spans = set()
    for i in range(len(sentences)):
        forward = ((i, stop) for stop in range(i + 1, len(sentences) + 1))
        backward = ((start, i + 1) for start in range(i, -1, -1))
        shortest_spans.update(
            next(filter(has_enough_words, candidates), None)
            for candidates in (forward, backward)
        )
    return sorted(shortest_spans - {None})


def split_before_words(sentence):
    """Split the sentence before each word except the first."""
    offsets = [
        0,
        *(match.start() for match in re.finditer(r"[^\W_]+", sentence)),
        len(sentence),
    ]
    return [sentence[start:end] for start, end in zip([0, *offsets[2:]], offsets[2:])]


def find_words_in_repeated_windows(sentences, window_size, seen_windows):
    """Return the (sentence index, word index) positions to remove for repeated windows."""
    positions = [(i, j) for i, words in enumerate(sentences) for j in range(len(words))]
    words = [word for sentence in sentences for word in sentence]
    removed = set()
    for start in range(len(words) - window_size + 1):
        window = " ".join(words[start : start + window_size])
        if window in seen_windows:
            window_positions = positions[start : start + window_size]
            counts = Counter(i for i, _ in window_positions)
            removed.update(
                p
                for p in window_positions
                if counts[p[0]] >= min(5, len(sentences[p[0]]))
            )
        seen_windows.add(window)
    return removed


def brute_force_sentence_dedup(texts, config):
    seen_spans = set()
    seen_windows = set()
    results = []
    for doc_id, text in sorted(texts.items()):
        prefix, sentences = split_sentences(text)
        words, removed_sentences = [
            extract_words(sentence) for sentence in sentences
        ], set()
        for start, stop in find_spans(words, config):
            span = tuple(words[start:stop])
            removed_sentences.update(range(start, stop) if span in seen_spans else ())
            seen_spans.add(span)
        removed_words = find_words_in_repeated_windows(
            words, config.passage_words, seen_windows
        )
        kept_fragments = (
            fragment
            for i, sentence in enumerate(sentences)
            for j, fragment in enumerate(split_before_words(sentence))
            if i not in removed_sentences and (i, j) not in removed_words
        )
        results.append((doc_id, prefix + "".join(kept_fragments)))
    return results


@pytest.mark.parametrize(
    "rule", [SpanConfig(), SpanConfig(2, 1, 9), SpanConfig(9, 90, 90, 11)]
)
def test_removes_sentences_in_duplicate_spans(spark, rule):
    rng = random.Random(5)
    pool = [generate_text(i, 25) for i in range(5)]
    pool += ["Yes.", "No! 3.5 kg?", '"Quoted."', "...", "w " * 45]
    texts = [
        "".join(
            part + rng.choice([" ", "\n", "  \n\n"]) for part in rng.choices(pool, k=8)
        )
        for _ in range(60)
    ]
    long_text = generate_text(9, 100_000)
    docs, texts_by_id = make_edge_case_documents(
        spark, [*texts, texts[0].upper(), f"{long_text} {long_text[:900]}"]
    )
    result_df = dedup_sentence_spans(docs, rule)
    assert collect_sorted_tuples(
        result_df, "doc_id", "text"
    ) == brute_force_sentence_dedup(texts_by_id, rule)
    assert sorted(result_df.columns) == sorted(docs.columns)


def test_keeps_first_copy_of_shared_passage_and_all_incidental_repeats(spark):
    passage = generate_text("shared", 60) + "\n"
    texts = [
        f"{generate_text(i, 30)} Yes. No. Yes. {generate_text(-i, 30)} {i}\n{passage}End {i}."
        for i in range(1, 300)
    ]
    actual = collect_sorted_tuples(
        dedup_sentence_spans(create_df(spark, TEXTS_SCHEMA, enumerate(texts))),
        "doc_id",
        "text",
    )
    assert [text for _, text in actual] == [
        texts[0],
        *(t.replace(passage, "") for t in texts[1:]),
    ]


def test_removes_long_duplicate_passage_without_a_complete_sentence(spark):
    def make_words(prefix, count):
        return " ".join(f"{prefix}{i}" for i in range(count))

    passages = [
        f"{make_words('a', 25)}. {make_words('b', 26)}",
        make_words("c", 50),
        make_words("d", 49),
    ]
    texts = [f"Own{i} {passages[i % 3]} end{i}." for i in range(6)]
    actual = collect_sorted_tuples(
        dedup_sentence_spans(create_df(spark, TEXTS_SCHEMA, enumerate(texts))),
        "doc_id",
        "text",
    )
    assert [text for _, text in actual] == [
        *texts[:3],
        "Own3 end3.",
        "Own4 end4.",
        texts[5],
    ]


def test_replaces_invalid_utf8_bytes(spark):
    # Invalid UTF-8: a Latin-1 byte and a truncated multibyte character.
    invalid_text = F.lit(b"caf\xe9 \xe3\x80").cast("string")
    docs = spark.range(1).toDF("doc_id").withColumn("text", invalid_text)
    assert collect_sorted_tuples(dedup_sentence_spans(docs), "text") == [
        ("caf\ufffd \ufffd",)
    ]


def test_empty_input(no_documents):
    assert collect_sorted_tuples(dedup_sentence_spans(no_documents)) == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(sample_dir, "documents")
    }
    actual = collect_sorted_tuples(
        queries.sentence_span_dedup(spark, sample_dir), "doc_id", "text", "n_removed"
    )
    assert actual == [
        (doc_id, deduped_text, len(texts[doc_id].encode()) - len(deduped_text.encode()))
        for doc_id, deduped_text in brute_force_sentence_dedup(texts, SpanConfig())
    ]
