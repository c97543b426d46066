"""Per-stage and end-to-end tests for the corpus pipeline."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chipledger.llm.packing import ID_TYPE
from chipledger.sources.scratch import get_scratch_root
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    generate_text,
    replace_words,
)
from tests.support.frames import (
    create_arrow_table,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)

ITEM = generate_text("item", 30)
FOOTER = generate_text("footer", 6)
ORIGINAL = generate_text("original", 400)
CLEAN_TEXTS = {
    i: generate_text(i, 60, ["north", "south"][i % 2]) for i in range(40)
} | {40: generate_text(40, 9000)}
DIRTY_TEXTS = {
    100: None,
    101: "",
    102: "12 + 34 = 46",
    103: "αβγδ εζηθ ικλμ νξοπ",
    110: f"{generate_text(110, 50)}\n{FOOTER}",
    111: f"{generate_text(111, 50)}\n{FOOTER}",
    112: CLEAN_TEXTS[0],
    120: ORIGINAL,
    121: ORIGINAL.replace(". ", ".\n"),
    130: f"{generate_text(130, 50)} {ITEM}",
}


def make_document_row(doc_id, text):
    lang = ["north", "south"][doc_id % 2] if doc_id in CLEAN_TEXTS else None
    return doc_id, text, lang, None, len(text) if text else None


ROWS = [
    make_document_row(*row)
    for row in [
        *(CLEAN_TEXTS | DIRTY_TEXTS).items(),
        (1, CLEAN_TEXTS[1]),
        (None, generate_text(0, 9)),
    ]
]


def write_input(input_dir, rows):
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), input_dir / "documents.parquet"
    )
    pq.write_table(
        create_arrow_table(BENCHMARK_SCHEMA, [(1, ITEM)]),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    input_dir = write_input(tmp_path, [])
    rows, dropped_ids_by_stage = (
        collect_dicts(create_df(spark, DOCUMENTS_SCHEMA, ROWS)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        # Add a duplicate row, an all-null row and conflicting columns to every stage's input.
        docs = create_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[0], {}])
        result_df = stage(
            spark,
            docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(0))),
            input_dir,
        )
        assert result_df.dtypes == docs.dtypes
        input_ids, rows = {row["doc_id"] for row in rows}, collect_dicts(result_df)
        dropped_ids_by_stage[name] = input_ids - {row["doc_id"] for row in rows}
    assert dropped_ids_by_stage == {
        "language_id": {100, 101, 102, 103},
        "line_dedup": {112, None},
        "minhash_near_dedup": {121},
        "benchmark_decontamination": {130},
    }
    assert len(rows) == len(CLEAN_TEXTS) + 3
    assert all(row["n_chars"] == len(row["text"]) and row["lang"] for row in rows)


def test_keeps_documents_mixing_two_known_languages(spark):
    mixed_texts = [
        f"{generate_text(-1, 100, 'north')} {generate_text(-1, n, 'south')}"
        for n in range(80, 200, 9)
    ]
    rows = [
        make_document_row(*row)
        for row in [*CLEAN_TEXTS.items(), *enumerate(mixed_texts, start=200)]
    ]
    result_df = corpus_pipeline.keep_known_languages(
        spark, create_df(spark, DOCUMENTS_SCHEMA, rows), ""
    )
    assert result_df.count() == len(rows)


def test_packed_tokens_decode_to_cleaned_texts(spark, tokenizer, tmp_path):
    scratch_dir = Path(get_scratch_root(spark))
    existing_paths = set(scratch_dir.glob("*"))
    chunks_df = corpus_pipeline.run(spark, write_input(tmp_path, ROWS))
    token_ids_by_doc = {}
    for doc_id, _, chunk in collect_sorted_tuples(chunks_df, "doc_id", "start", "ids"):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(chunk, ID_TYPE).tolist()
        )
    expected = CLEAN_TEXTS | {
        110: DIRTY_TEXTS[110],
        111: generate_text(111, 50),
        120: ORIGINAL,
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected
    # Only the packed output and the small intermediate tables backing the stage results remain.
    assert len(set(scratch_dir.glob("*")) - existing_paths) <= 5


def test_near_duplicate_paragraphs_are_not_packed(spark, tokenizer, tmp_path):
    paragraphs = [generate_text(f"paragraph {i}", 60) for i in range(8)]
    # Synthetic near duplicate: replace three words in every paragraph except the first two.
    edited_paragraphs = [
        replace_words(text, 3 * (i >= 2), i) for i, text in enumerate(paragraphs)
    ]
    original = "\n".join(paragraphs)
    ending = generate_text("ending", 40)
    texts = CLEAN_TEXTS | {200: original, 201: "\n".join([*edited_paragraphs, ending])}
    input_dir = write_input(
        tmp_path, [make_document_row(*row) for row in texts.items()]
    )
    token_ids_by_doc = {}
    for doc_id, _, chunk in collect_sorted_tuples(
        corpus_pipeline.run(spark, input_dir), "doc_id", "start", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(chunk, ID_TYPE).tolist()
        )
    decoded_texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded_texts == texts | {201: ending}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert collect_dicts(corpus_pipeline.run(spark, write_input(tmp_path, []))) == []


@pytest.mark.parametrize("lang", [None, "und"])
def test_unlabelled_corpus_drops_only_texts_without_letters(spark, lang):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{"text": text, "lang": lang} for text in ("a", "1", None)],
    )
    assert collect_sorted_tuples(
        corpus_pipeline.keep_known_languages(spark, docs, ""), "text"
    ) == [("a",)]
